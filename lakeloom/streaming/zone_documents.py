"""Streaming tessellation of zone documents as they land.

Each micro-batch of documents is flattened, decoded and tessellated with the
batch job, and its chips are written to a folder named after the batch id.
A batch replayed after a restart overwrites its own folder, so the chip
table never holds a document twice; the checkpoint records which documents
have been taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.plans import zones
from lakeloom.sources import geojson

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def _chip_writer(chips_dir: str, res: int):
    def write(batch: DataFrame, epoch: int) -> None:
        decoded = zones.decoded_zones(geojson.features(batch))
        zones.zone_cells(decoded, res).write.mode("overwrite").parquet(f"{chips_dir}/batch={epoch}")

    return write


def tessellate_available(
    spark: SparkSession, source_dir: str, chips_dir: str, checkpoint_dir: str, res: int = 9
) -> None:
    """Tessellate every newly landed document batch, then stop."""
    docs = spark.readStream.schema(DOCUMENT_SCHEMA).option("recursiveFileLookup", "true").parquet(source_dir)
    q = (
        docs.writeStream.foreachBatch(_chip_writer(chips_dir, res))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def chips(spark: SparkSession, chips_dir: str) -> DataFrame:
    return spark.read.parquet(chips_dir).select(*zones.CELL_COLUMNS)
