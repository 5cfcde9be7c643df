"""Streaming ingest of landed trip lines into the raw trip table.

The stream reads batches of landed lines (the shape of ``trip_csv_lines``:
file_name, line_no, line), each holding whole files.  Lines are parsed
exactly as the batch ingest parses them and appended to a Parquet table by
Spark's file sink, whose commit log together with the checkpoint makes every
landed batch count exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.sources import landed_lines

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def parsed_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    lines = reader.parquet(landing_dir)
    return landed_lines.parse_lines(lines, keep=("file_name",))


def ingest_available(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Append every newly landed batch to the raw table, then stop."""
    q = (
        parsed_stream(spark, landing_dir)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def raw_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended rows; only batches the sink committed are visible."""
    return spark.read.parquet(table_dir)
