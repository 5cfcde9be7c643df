"""SentencePiece encoding and decoding of whole documents."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.context import read_table, ship_package
from lakeloom.llm.batches import release, text_blocks
from lakeloom.llm.chunk_table import ChunkTable

MARKER = "▁"


@lru_cache(maxsize=1)
def _codec(model: bytes):
    """The library's processor and a chunk table for it, kept by the Python worker."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    lone_marker = np.array([processor.piece_to_id(MARKER)], np.int32).tobytes()

    def encode(chunks: list[str]) -> list[bytes]:
        # The library puts one marker before what it encodes: the chunk's own first space.
        found = processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
        return [lone_marker if chunk == " " else np.array(ids, np.int32).tobytes() for chunk, ids in zip(chunks, found, strict=True)]

    return processor, ChunkTable(re.compile(" +[^ ]*"), re.compile("[^ ](?= )"), encode)


def check_model(model: bytes) -> None:
    """Raise ``ValueError`` unless chunks can be encoded apart under ``model``.

    They can if no piece holds a marker after another character, and if the
    model leaves white space and characters as they are.
    """
    processor, _ = _codec(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or MARKER not in pieces:
        raise ValueError("pieces of this model run across white space")
    if processor.encode(" a  ａ ", out_type=str)[0][:1] != MARKER or processor.decode(processor.encode(" a  ａ ")) != " a  ａ ":
        raise ValueError("this model rewrites text before it encodes")


def encode_decode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded_text`` to ``docs``.

    Ids equal those of the library's ``encode`` on the whole text, without begin
    or end ids; the decoded text is the library's ``decode`` of them.  A null or
    empty text has no ids and decodes to an empty text.  Existing columns named
    ``token_ids`` or ``decoded_text`` are replaced, all others pass through;
    repeated rows stay repeated.  There is no shuffle: each task cuts its texts at
    white space and encodes each distinct marked word once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    check_model(model)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop("token_ids", "decoded_text")
    schema = T.StructType([*kept.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded_text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, table = _codec(shared.value)
        for batch in batches:
            for block in text_blocks(batch, text):
                texts = [(t or "").replace(MARKER, " ") for t in block.column(text).to_pylist()]
                packed = table.ids([" " + t if t else "" for t in texts])
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                flat = np.frombuffer(b"".join(packed), np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                decoded = [processor.decode(np.frombuffer(p, np.int32).tolist()) if p else "" for p in packed]
                yield pa.RecordBatch.from_arrays([*block.columns, ids, pa.array(decoded, pa.string())], names=[*block.schema.names, "token_ids", "decoded_text"])
        del processor, table
        release(_codec)

    return kept.mapInArrow(run, schema)


def digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the 32,000-piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    return digests(encode_decode(docs.select("doc_id", "text"), read_model(model_path)))


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests show that both are exact."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
