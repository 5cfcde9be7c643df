"""Trip files by header, zone flows and table removal, on rows with known answers."""

import gzip
import os

import pytest
from lakeloom.sources.own_tables import OwnTables


def test_removing_a_table_takes_its_files_only(spark):
    tables = OwnTables(spark, "removal_test")
    for name in ("trips", "trips_kept"):
        tables.write(name, spark.range(3))
    for _ in range(2):  # the second removal finds nothing and changes nothing
        tables.remove("trips")
        assert (tables.row_count("trips"), tables.folder_exists("trips")) == (None, False)
        assert (tables.row_count("trips_kept"), tables.folder_exists("trips_kept")) == (3, True)
    tables.remove("trips_kept")
