import uuid

import pytest
from pyspark.sql import functions as F
from lakeloom.plans import trips


def test_month_replace_touches_only_that_month(spark, sf001):
    out = trips.month_replace_job(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/trip_records.parquet").where(F.col("Pickup_DateTime").isNotNull())
    assert out.count() == raw.count()
    again = out.where("Pickup_Year = 2019 AND Pickup_Month = 12").count()
    assert again == trips.clean_month(raw, 2019, 12).count()
