"""External tables that a run creates and may remove again with their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom import context
from lakeloom.sources import catalog


class OwnTables:
    """External tables in one fresh folder, each with a sub-folder of its own.

    ``DROP TABLE`` leaves an external table's files behind.  ``remove`` deletes
    them too, but only in the folder that this object made for that table, so
    no other table's files can go, whatever its name.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.schema = spark, context.run_dir(spark, job), context.run_schema(job)
        self.made: dict[str, str] = {}
        catalog.create_schema(spark, self.schema, f"{self.root}/schema")

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the external table ``table``."""
        location = f"{self.root}/{table}"
        if self._folder_exists(location) and table not in self.made:
            raise ValueError(f"{location} exists already")
        self.made[table] = location
        return catalog.overwrite_merge_schema(self.spark, rows, self.name(table), location=location)

    def remove(self, table: str) -> None:
        """Drop ``table`` and delete its folder; a table already gone is no error."""
        catalog.drop_table(self.spark, self.name(table))
        location = self.made.pop(table, None)
        if location:
            files, path = self._files(location)
            files.delete(path, True)

    def row_count(self, table: str) -> int | None:
        """Rows of ``table``, or None if it does not exist."""
        if not catalog.table_exists(self.spark, self.name(table)):
            return None
        return catalog.row_count(self.spark, self.name(table)).first()["NumberOfRecords"]

    def folder_exists(self, table: str) -> bool:
        return self._folder_exists(f"{self.root}/{table}")

    def _files(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def _folder_exists(self, location: str) -> bool:
        files, path = self._files(location)
        return files.exists(path)
