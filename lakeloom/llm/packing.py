"""Packing token ids of documents into sequences of equal capacity, by best fit.

1. Documents become pieces of token ids, none longer than a sequence.  Pieces and
   gaps are kept in order of size.  Pieces of one length are interchangeable, so each
   only needs its *rank* among them, which tasks number on their own.
2. Rounds go from the longest pieces to the shortest.  In a round all pieces of one length
   look for their successor, the smallest gap that holds them; where several want
   the same gap, their ranks say who gets it and who goes on to the next one.
   Pieces without a gap open new sequences.  Then the gaps are updated.
3. A round needs to know how many pieces and gaps there are of each size, not which.
   These counts, as many as a sequence has tokens, are all that leaves the tasks; the
   rounds turn them into a table of rank ranges, by which every piece finds its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, ship_package, stored
from lakeloom.llm.batches import text_blocks
from lakeloom.llm.token_files import END_ID, read_tokenizer, token_table

CAPACITY = 1024
PIECE_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
    ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()),
])
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, part int, nth bigint"


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter than ``capacity``."""
    start, end = 0, (n_tokens - 1) % capacity + 1
    while start < n_tokens:
        yield start, end - start
        start, end = end, end + capacity


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text); ``nth`` numbers those of one length in a task ``part``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, seen = token_table(shared.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], np.int32).tobytes()
        for batch in batches:
            for block in text_blocks(batch):
                rows = []
                for doc_id, ids in zip(block.column("doc_id").to_pylist(), table.ids([t or "" for t in block.column("text").to_pylist()]), strict=True):
                    ids = memoryview(ids + end)
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECE_ARROW, strict=True)], schema=PIECE_ARROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECE_SCHEMA)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as rows of rank ranges.

    A row (length, first_rank, ranks, first_sequence, per_sequence, offset) says: these
    ranks lie side by side in consecutive sequences, so many in each, from ``offset`` on.
    """
    places: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: runs of sequences (first, how many)
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        updated: list[tuple[int, int, int]] = []
        for free in [*sorted(size for size in gaps if size >= length), None]:
            while rank < total and (free is None or gaps[free]):
                each = (free or capacity) // length
                wanted = -(-(total - rank) // each)
                first, there = gaps[free].pop() if free else (opened, wanted)
                if free is None:
                    opened += wanted
                used = min(there, wanted)
                ranks = min(used * each, total - rank)
                places.append((length, rank, ranks, first, each, capacity - (free or capacity)))
                filled, rest = divmod(ranks, each)
                updated.append(((free or capacity) - each * length, first, filled))
                if rest:
                    updated.append(((free or capacity) - rest * length, first + filled, 1))
                if there > used:
                    gaps[free].append((first + used, there - used))
                rank += ranks
        for free, first, many in updated:
            if free and many:
                gaps[free].append((first, many))
        gaps = defaultdict(list, {size: runs for size, runs in gaps.items() if runs})
    return places


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, the place of each of ``pieces`` (length, part, nth) among those of its length."""
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = F.sum("many").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("base"))
    return pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth")).drop("base")


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (length, part, nth, ...)."""
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length at most
    schema = "_length int, first_rank bigint, ranks bigint, first_sequence bigint, each bigint, first_offset bigint"
    places = spark.createDataFrame(best_fit(counts, capacity), schema)
    within = (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("ranks"))
    nth = F.col("rank") - F.col("first_rank")
    # The table's size depends on the capacity alone, however many pieces there are.
    return ranked(pieces).join(F.broadcast(places), within).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Each document ends with ``end_id``; a null or empty text has that id alone.  Only documents
    longer than a sequence are cut.  Returns per piece doc_id, piece, start (its document's ids before
    it), length, ids_crc32 (of its ids as little-endian 32-bit integers), sequence_id and offset,
    its place there.  Rows that repeat a doc_id or whole document are packed each for itself, null ids
    stay null, other columns are left out, and an empty table gives no rows.
    """
    pieces = stored(docs.sparkSession, token_pieces(docs, tokenizer, capacity, end_id), "packing_pieces")
    return placed(pieces, capacity).drop("part", "nth")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's ids lie in packed sequences."""
    packed = pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_tokenizer())
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
