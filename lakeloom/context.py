"""Where jobs keep the files they write.

Jobs that write tables, side tables or streaming checkpoints need a folder
that every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; we use it, and fall back to the session's
warehouse folder, which is shared storage by Spark's own definition.
Every run takes a fresh sub-folder so that concurrent runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder this library writes under."""
    sc = spark.sparkContext
    base = None
    try:
        base = sc.getCheckpointDir()
    except Exception:
        base = None
    if not base:
        base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/lakeloom"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def run_schema(job: str) -> str:
    """A fresh catalog schema name for one run of ``job``."""
    return f"ll_{job}_{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one of the project's Parquet tables from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, once per application.

    Jobs with Python stages import ``lakeloom`` inside tasks.  The package is
    zipped beside the driver's other scratch files and handed to ``addPyFile``;
    Spark's own file service then brings it to every executor, also to those
    that join later, whatever kind of storage the cluster uses.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="lakeloom-")) / "lakeloom.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The copy outlives the loss of any executor and cuts the lineage, so steps
    that need a result more than once neither recompute nor cache it.
    """
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
