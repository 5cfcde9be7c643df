"""Streaming form of the daily passengers report.

Rows may arrive in any order, days late: the report keeps one running
(sum, count) per vendor and day of the month in the state store, with no
watermark, so no late row is dropped; the state is bounded by vendors times
days in the month.  Every trigger writes the small report from the complete state
into a folder of its own, named by the batch; a trigger replayed after a restart
writes the same folder.  A report is one file, which appears whole when its
task is committed.  Readers take the newest one, so there is a report at all times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import calendar
from lakeloom.sources.trips import TRIP_SCHEMA


def _report_writer(report_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        # The file is written after a shuffle: without one, its task would also hold the state of all partitions.
        batch.select(
            "Vendor",
            "Pickup_Date",
            F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("Average_Passengers"),
        ).repartition(1).write.mode("overwrite").parquet(f"{report_dir}/batch={epoch}")

    return write


def update_available(
    spark: SparkSession, source_dir: str, report_dir: str, checkpoint_dir: str, year: int = 2019, month: int = 12
) -> None:
    """Fold every newly arrived trip batch into the report, then stop."""
    rows = spark.readStream.schema(TRIP_SCHEMA).option("recursiveFileLookup", "true").parquet(source_dir)
    state = (
        rows.where(calendar.in_month("Pickup_DateTime", year, month) & F.col("Vendor").isNotNull())
        .select("Vendor", calendar.utc_date("Pickup_DateTime").alias("Pickup_Date"), "Passenger_Count")
        .groupBy("Vendor", "Pickup_Date")
        .agg(F.sum("Passenger_Count").cast("double").alias("_s"), F.count("Passenger_Count").alias("_n"))
    )
    q = (
        state.writeStream.outputMode("complete")
        .foreachBatch(_report_writer(report_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The report of the newest batch that was committed."""
    done = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(report_dir)
    newest = done.select(F.max(F.regexp_extract("path", r"/batch=(\d+)/", 1).cast("long"))).first()[0]
    return spark.read.parquet(f"{report_dir}/batch={newest}").orderBy("Vendor", "Pickup_Date")
