"""Token-id files: documents as Simple-8b words, in ascending order of their id.

The files are Parquet, so Spark's committer decides which attempt of a task
counts.  A row is a *pack*: the ids of consecutive documents.

================  ==========================================================
``part, pack``    position of the pack: packs sort by these two
``words``         Simple-8b words, little-endian
``block_words``   first word of every 1,024 ids, 32-bit little-endian
``escapes``       values wider than 60 bits, little-endian
``doc_ids``       the pack's documents
``n_tokens``      ids of each of them, with its end id
``start``         ids before the pack in the same part
================  ==========================================================
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, run_dir, ship_package
from lakeloom.llm import simple8b
from lakeloom.llm.batches import text_blocks
from lakeloom.llm.chunk_table import ChunkTable

END_ID = 2
PACK_SCHEMA = (
    "part int, pack int, words binary, block_words binary, escapes binary,"
    " doc_ids array<bigint>, n_tokens array<bigint>, start bigint"
)
#: Unicode white space, by which byte-level pre-tokenisation splits.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A split never runs from one of these letters into one of these marks or digits.
LETTER, MARK = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", r"!-@\[-`{-~"
#: The first alternative is the usual case; the others would find the same, but more slowly.
CHUNK = f" [a-z]++(?= )|[{SPACE}]*+(?:[{LETTER}]++(?=[{MARK}])|[^{SPACE}]++)|[{SPACE}]++"


@lru_cache(maxsize=1)
def token_table(definition: str) -> ChunkTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    # Bytes of each id: a byte-level vocabulary writes every byte as one character.
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = [len(piece) for piece in vocabulary]

    def encode(chunks: list[str]) -> list[bytes]:
        # Chunks that start with white space and end without can stand side by side:
        # encoded together they cost less, and their bytes tell the ids apart.
        alone = [i for i, chunk in enumerate(chunks) if chunk[0] not in " \n" or chunk[-1].isspace()]
        apart = set(alone)
        together = [i for i in range(len(chunks)) if i not in apart]
        out: list[bytes] = [b""] * len(chunks)
        for i, found in zip(alone, tokenizer.encode_batch_fast([chunks[i] for i in alone], add_special_tokens=False), strict=True):
            out[i] = np.array(found.ids, np.int32).tobytes()
        groups = [together[i : i + 200] for i in range(0, len(together), 200)]
        encoded = tokenizer.encode_batch_fast(["".join([chunks[i] for i in group]) for group in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded, strict=True):
            ids = np.array(found.ids, np.int32)
            ends = np.cumsum([len(chunks[i].encode()) for i in group])
            stops = (np.searchsorted(np.cumsum(widths[ids]), ends) + 1) * 4
            packed, start = ids.tobytes(), 0
            for i, stop in zip(group, stops.tolist(), strict=True):
                out[i] = packed[start:stop]
                start = stop
        return out

    return ChunkTable(re.compile(CHUNK), re.compile(f"[^{SPACE}](?=[{SPACE}])"), encode, generation=400_000, whole=added)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids under ``path``.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer whose split
    pattern attaches white space to what follows it.  The string of a special token
    in a text becomes that token's id, as the tokenizer does by default.  Each document ends with ``end_id``; a null or
    empty text has that id alone.  Documents are range-partitioned by id, nulls
    first; repeated ids stay apart and come in order of their text.  Rows that
    are equal throughout are dealt out by position, so that no id, however
    often repeated, fills one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, pack, start = token_table(shared.value), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], np.int32).tobytes()
        for batch in batches:
            for block in text_blocks(batch):
                packed = [ids + end for ids in table.ids([t or "" for t in block.column("text").to_pylist()])]
                counts = [len(p) // 4 for p in packed]
                words, offsets, escapes = simple8b.encode(np.frombuffer(b"".join(packed), np.uint32))
                row = {
                    "part": part, "pack": pack, "words": words.astype("<u8").tobytes(), "block_words": offsets.astype("<i4").tobytes(),
                    "escapes": escapes.astype("<u8").tobytes(), "doc_ids": block.column("doc_id").to_pylist(), "n_tokens": counts, "start": start,
                }
                yield pa.RecordBatch.from_pylist([row], schema=PACK_ARROW)
                pack, start = pack + 1, start + sum(counts)

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_text"), F.monotonically_increasing_id().alias("_row"))
        .repartitionByRange("doc_id", "_text", "_row")
        .sortWithinPartitions("doc_id", "_text", "_row")
        .select("doc_id", "text")
        .mapInArrow(run, PACK_SCHEMA)
        .write.parquet(path)
    )


PACK_ARROW = pa.schema([
    ("part", pa.int32()), ("pack", pa.int32()), ("words", pa.binary()), ("block_words", pa.binary()), ("escapes", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("start", pa.int64()),
])


def document_ids(pack: dict) -> list[np.ndarray]:
    """The ids of each document of one pack, as unsigned 32-bit integers."""
    ids = simple8b.decode(np.frombuffer(pack["words"], "<u8"), np.frombuffer(pack["escapes"], "<u8")).astype("<u4")
    return np.split(ids, np.cumsum(pack["n_tokens"])[:-1]) if pack["n_tokens"] else []


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files under ``path`` into one row per document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own,
    and ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                counts = np.array(pack["n_tokens"], np.int64)
                sums = [zlib.crc32(ids.tobytes()) for ids in document_ids(pack)]
                columns = [pa.array([pack["part"]] * len(counts), pa.int32()), pa.array(pack["doc_ids"], pa.int64()), pa.array(pack["start"] + np.cumsum(counts) - counts), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"])

    packs = spark.read.schema(PACK_SCHEMA).parquet(path)
    # One row per part, as many as the writing job had tasks.
    sizes = packs.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    rows = packs.mapInArrow(run, "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(bases, "part").select("doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition; by default the 50,257-id byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token-id files and return what the files hold."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_tokenizer(), path)
    return read_index(spark, path)
