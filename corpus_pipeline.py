"""From raw documents to token ids, stage by stage.

Each stage works on all that the one before it kept, and its result is written
before the next one starts, so a failed run can go on from the last written
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.context import read_table, run_dir
from lakeloom.llm import language_id, mixing, near_duplicates, quality, sentencepiece_codec


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and fill in missing languages.

    Without any labelled document there is nothing to learn from, and languages stay missing.
    """
    written = docs.where(language_id.has_letter("text"))
    samples = language_id.language_samples(written)
    if not samples:
        return written
    return language_id.identify(written, samples).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    verdicts = quality.judge(docs.select("text", "lang", "source", F.col("doc_id"), F.xxhash64("text").alias("text_key")))
    dropped = verdicts.where(~F.col("kept")).select("doc_id", "text_key").distinct()
    return _without(docs, dropped)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    groups = near_duplicates.near_duplicates(docs)
    firsts = _without(docs, groups.where(~F.col("kept")).select("doc_id", "text_key").distinct())
    return firsts.withColumn("_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_key"]).drop("_key")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources have their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mixture."""
    encoded = sentencepiece_codec.encode_decode(docs.select("doc_id", "lang", "source", "text"), sentencepiece_codec.read_model())
    return encoded.select("doc_id", "lang", "source", "token_ids")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text are in ``dropped``."""
    names = dropped.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(names, same, "left_anti")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus_{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
