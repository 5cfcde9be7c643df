"""Trip jobs: clean a month, daily and monthly reports, duplicates, previews.

All reports aggregate with ``groupBy().agg()``: Spark computes partial
aggregates before the shuffle, so a vendor holding a large share of the rows
costs one partial row per task, not a hot reducer.  The month filter is a
literal half-open range and reaches the Parquet scan as pushed bounds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import context
from lakeloom.functions import calendar
from lakeloom.sources import catalog
from lakeloom.sources.trips import CLEANED_COLUMNS, TRIP_NAMES

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- operators


def clean_month(raw: DataFrame, year: int = 2019, month: int = 12) -> DataFrame:
    """Keep one UTC calendar month and project the cleaned columns.

    Nothing else is removed: repeats, null vendors, zero passengers and
    negative durations stay.
    """
    return raw.where(calendar.in_month("Pickup_DateTime", year, month)).select(
        F.col("Vendor"),
        calendar.utc_date("Pickup_DateTime").alias("Pickup_Date"),
        F.col("Passenger_Count"),
        F.col("Trip_Distance"),
        calendar.duration_seconds("Pickup_DateTime", "Dropoff_DateTime").alias("Duration"),
        F.col("Tip_Amount"),
    )


def daily_passengers(cleaned: DataFrame) -> DataFrame:
    """Average passengers per exact-text vendor and pickup day, sorted."""
    return (
        cleaned.where(F.col("Vendor").isNotNull())
        .groupBy("Vendor", "Pickup_Date")
        .agg(F.avg("Passenger_Count").alias("Average_Passengers"))
        .orderBy("Vendor", "Pickup_Date")
    )


def daily_measures(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.where(F.col("Vendor").isNotNull())
        .groupBy("Vendor", "Pickup_Date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("Passenger_Count").alias("Average_Passengers"),
            F.avg("Trip_Distance").alias("Average_Distance"),
            F.avg("Duration").alias("Average_Duration"),
            F.sum("Tip_Amount").alias("Total_Tip"),
        )
    )


def monthly_passengers(raw: DataFrame) -> DataFrame:
    """Trips and average passengers per vendor and UTC pickup month, all months."""
    return (
        raw.where(F.col("Vendor").isNotNull() & F.col("Pickup_DateTime").isNotNull())
        .groupBy(
            "Vendor",
            calendar.utc_year("Pickup_DateTime").alias("Pickup_Year"),
            calendar.utc_month("Pickup_DateTime").alias("Pickup_Month"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("Passenger_Count").alias("Average_Passengers"),
        )
    )


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in all 18 columns (nulls equal), with their size."""
    return (
        raw.groupBy(*TRIP_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duration_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 duration per vendor and day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    work is partial-aggregated like any other aggregate; its rank error is
    1/accuracy of the group size.
    """
    return (
        cleaned.where(F.col("Vendor").isNotNull() & F.col("Duration").isNotNull())
        .groupBy("Vendor", "Pickup_Date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("Duration", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "Vendor",
            "Pickup_Date",
            "trips",
            F.col("q")[0].cast("bigint").alias("Duration_p50"),
            F.col("q")[1].cast("bigint").alias("Duration_p90"),
        )
    )


def preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` raw rows; the limit stops the scan early."""
    return raw.select(*TRIP_NAMES).limit(n)


# ---------------------------------------------------------------- writers


def write_cleaned(spark: SparkSession, cleaned: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the cleaned table's rows, keeping its location, and count them."""
    catalog.create_external_table(
        spark, table, cleaned.schema, location, comment="Trips of one month, cleaned"
    )
    out = catalog.overwrite_merge_schema(spark, cleaned, table)
    n = catalog.row_count(spark, table).first()["NumberOfRecords"]
    log.info("cleaned table %s: NumberOfRecords=%d", table, n)
    return out


def replace_month(
    spark: SparkSession, raw: DataFrame, table: str, year: int, month: int
) -> DataFrame:
    """Re-clean one month into a table partitioned by pickup year and month.

    Only that month's partition is rewritten, and emptied if the month has no
    trips any more; re-running gives the same table.
    """
    return catalog.replace_partition(spark, clean_month(raw, year, month), table, {"Pickup_Year": year, "Pickup_Month": month})


def clean_all_months(raw: DataFrame) -> DataFrame:
    """Every raw row with a pickup, cleaned, tagged with its UTC year and month."""
    return raw.where(F.col("Pickup_DateTime").isNotNull()).select(
        F.col("Vendor"),
        calendar.utc_date("Pickup_DateTime").alias("Pickup_Date"),
        F.col("Passenger_Count"),
        F.col("Trip_Distance"),
        calendar.duration_seconds("Pickup_DateTime", "Dropoff_DateTime").alias("Duration"),
        F.col("Tip_Amount"),
        calendar.utc_year("Pickup_DateTime").alias("Pickup_Year"),
        calendar.utc_month("Pickup_DateTime").alias("Pickup_Month"),
    )


# ---------------------------------------------------------------- jobs


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.read_table(spark, tables_dir, "trip_records")


def daily_passengers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: December 2019 average passengers per vendor and day."""
    return daily_passengers(clean_month(trip_records(spark, tables_dir), 2019, 12))


def daily_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_measures(clean_month(trip_records(spark, tables_dir), 2019, 12))


def monthly_passengers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_passengers(trip_records(spark, tables_dir))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(trip_records(spark, tables_dir))


def duration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_quantiles(clean_month(trip_records(spark, tables_dir), 2019, 12))


def preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return preview(trip_records(spark, tables_dir), n)


def row_count_job(spark: SparkSession, tables_dir: str, table: str = "trip_records") -> DataFrame:
    """Count a table named at run time; the name is a bound parameter."""
    view = f"ll_{table}"
    context.read_table(spark, tables_dir, table).createOrReplaceTempView(view)
    return catalog.row_count(spark, view)


def clean_month_job(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 12) -> DataFrame:
    """Write the cleaned month to an external table and return its rows."""
    where = context.run_dir(spark, "trips_clean")
    schema = context.run_schema("trips")
    catalog.create_schema(spark, schema, f"{where}/schema")
    cleaned = clean_month(trip_records(spark, tables_dir), year, month)
    return write_cleaned(spark, cleaned, f"{schema}.trips_cleaned", f"{where}/trips_cleaned")


def month_replace_job(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 12) -> DataFrame:
    """Fill a partitioned cleaned table with every month, then re-clean one month."""
    where = context.run_dir(spark, "trips_month_replace")
    schema = context.run_schema("trips")
    catalog.create_schema(spark, schema, f"{where}/schema")
    raw = trip_records(spark, tables_dir)
    every = clean_all_months(raw)
    table = f"{schema}.trips_by_month"
    catalog.create_external_table(
        spark, table, every.schema, f"{where}/trips_by_month",
        comment="Cleaned trips by pickup month", partition_by=["Pickup_Year", "Pickup_Month"],
    )
    every.write.insertInto(table, overwrite=True)
    replace_month(spark, raw, table, year, month)
    return spark.table(table)


def overwrite_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw table, then overwrite it with the wider cleaned month."""
    where = context.run_dir(spark, "raw_overwrite_merge")
    schema = context.run_schema("trips")
    catalog.create_schema(spark, schema, f"{where}/schema")
    table = f"{schema}.trips_raw"
    raw = trip_records(spark, tables_dir)
    catalog.overwrite_merge_schema(
        spark, raw.select(*TRIP_NAMES), table, location=f"{where}/trips_raw", comment="Raw trips"
    )
    return catalog.overwrite_merge_schema(spark, clean_month(raw, 2019, 12), table)


__all__ = [
    "CLEANED_COLUMNS",
    "clean_month",
    "daily_passengers",
    "daily_measures",
    "monthly_passengers",
    "exact_duplicates",
    "duration_quantiles",
    "preview",
]


# ---------------------------------------------------------------- check queries in DuckDB SQL

# Flagship report over ``trip_records``.
DAILY_PASSENGERS_SQL = """
SELECT Vendor, CAST(timezone('UTC', Pickup_DateTime) AS DATE) AS Pickup_Date,
       AVG(Passenger_Count) AS Average_Passengers
FROM trip_records
WHERE Pickup_DateTime >= TIMESTAMPTZ '2019-12-01 00:00:00+00'
  AND Pickup_DateTime < TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND Vendor IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""

# Daily measures per vendor for December 2019.
DAILY_MEASURES_SQL = """
SELECT Vendor, CAST(timezone('UTC', Pickup_DateTime) AS DATE) AS Pickup_Date,
       COUNT(*) AS trips,
       AVG(Passenger_Count) AS Average_Passengers,
       AVG(Trip_Distance) AS Average_Distance,
       AVG(CAST(floor(epoch(Dropoff_DateTime)) AS BIGINT) - CAST(floor(epoch(Pickup_DateTime)) AS BIGINT)) AS Average_Duration,
       SUM(Tip_Amount) AS Total_Tip
FROM trip_records
WHERE Pickup_DateTime >= TIMESTAMPTZ '2019-12-01 00:00:00+00'
  AND Pickup_DateTime < TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND Vendor IS NOT NULL
GROUP BY 1, 2
"""

# Trips and average passengers per vendor and UTC pickup month.
MONTHLY_PASSENGERS_SQL = """
SELECT Vendor,
       CAST(year(timezone('UTC', Pickup_DateTime)) AS INTEGER) AS Pickup_Year,
       CAST(month(timezone('UTC', Pickup_DateTime)) AS INTEGER) AS Pickup_Month,
       COUNT(*) AS trips, AVG(Passenger_Count) AS Average_Passengers
FROM trip_records
WHERE Vendor IS NOT NULL AND Pickup_DateTime IS NOT NULL
GROUP BY 1, 2, 3
"""

# Groups of fully equal raw rows; GROUP BY treats nulls as equal.
EXACT_DUPLICATES_SQL = """
SELECT *, COUNT(*) AS copies FROM trip_records
GROUP BY ALL HAVING COUNT(*) > 1
"""
