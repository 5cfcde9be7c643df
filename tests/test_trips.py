import contextlib
import io
from datetime import timezone

from pyspark.sql import types as T

from lakeloom.plans import trips
from conftest import rounded

UTC = timezone.utc


def test_month_filter_reaches_parquet_scan(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        trips.daily_passengers_job(spark, sf001).explain("formatted")
    plan = buf.getvalue()
    assert "GreaterThanOrEqual(Pickup_DateTime" in plan and "LessThan(Pickup_DateTime" in plan
    assert "ReadSchema: struct<Vendor:string,Pickup_DateTime:timestamp,Passenger_Count:int>" in plan


def test_daily_passengers_matches_duckdb(spark, sf001, duck):
    got = trips.daily_passengers_job(spark, sf001).collect()
    want = duck.execute(trips.DAILY_PASSENGERS_SQL).fetchall()
    assert rounded(got) == rounded(want)
    assert [(r.Vendor, r.Pickup_Date) for r in got] == sorted((r.Vendor, r.Pickup_Date) for r in got)


def test_measures_and_monthly_match_duckdb(spark, sf001, duck):
    assert rounded(trips.daily_measures_job(spark, sf001).collect()) == rounded(
        duck.execute(trips.DAILY_MEASURES_SQL).fetchall()
    )
    assert rounded(trips.monthly_passengers_job(spark, sf001).collect()) == rounded(
        duck.execute(trips.MONTHLY_PASSENGERS_SQL).fetchall()
    )


def test_preview_and_row_count(spark, sf001):
    assert len(trips.preview_job(spark, sf001, 5).collect()) == 5
    n = trips.row_count_job(spark, sf001).first()["NumberOfRecords"]
    assert n == spark.read.parquet(f"{sf001}/trip_records.parquet").count()
