"""Re-cleaned months, skipped files and pickups in zones, on rows with known answers."""

import math
import os
import uuid

import numpy as np
from lakeloom.streaming import trip_report


def partition_files(where):
    return {d: sorted(f for f in os.listdir(f"{where}/{d}") if f.endswith(".parquet")) for d in
            (os.path.relpath(root, where) for root, _, files in os.walk(where) if "Pickup_Month" in root and files)}


SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
HOLE = [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]
NEIGHBOUR = [[4.0, 0.0], [6.0, 0.0], [5.0, 4.0], [4.0, 0.0]]


def test_report_reads_newest_committed_batch(spark, tmp_path):
    for batch, mean in ((2, 1.0), (10, 2.0)):
        spark.createDataFrame([("A", "2019-12-01", mean)], "Vendor string, Pickup_Date string, Average_Passengers double").write.parquet(f"{tmp_path}/batch={batch}")
    (tmp_path / "batch=11").mkdir()
    assert [r.Average_Passengers for r in trip_report.report(spark, str(tmp_path)).collect()] == [2.0]
