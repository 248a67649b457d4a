"""Read and publish Parquet tables in a Spark catalog database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import MissingInputError, OutputExistsError
from reelmart.schemas import quoted
from reelmart.sources.filesystem import (
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    qualify_path,
    is_complete,
)
from reelmart.sources.frames import write_with_metrics

SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class Warehouse:
    """A database that stores each table in its own directory under ``location``.

    Without a persistent metastore, tables from earlier sessions are discovered by their directories.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = qualify_path(spark, location)
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{escaped_location}'"
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table is fully written, and if so register it in the catalog as needed."""
        if not is_complete(self.spark, self._folder(name)):
            return False
        if not self.spark.catalog.tableExists(self.full_name(name)):
            self.spark.catalog.createTable(
                self.full_name(name), self._folder(name), "parquet"
            )
        return True

    def require(self, names: Sequence[str]) -> None:
        """Raise :class:`MissingInputError` listing all missing tables, if there are any."""
        missing_tables = [name for name in names if not self.has(name)]
        if missing_tables:
            raise MissingInputError(
                f"missing tables: {', '.join(missing_tables)}; run load first"
            )

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        self.require([name])
        return self.spark.table(self.full_name(name))

    def save(
        self,
        df: DataFrame,
        name: str,
        if_exists: str = "replace",
        sort_by: Sequence[str] = (),
    ) -> int:
        """Write ``df`` to a table and return the number of rows written.

        ``if_exists`` is ``replace``, ``append`` or ``fail``. Sorting files by a key lets lookups
        on that key skip most Parquet pages.
        """
        if if_exists not in SAVE_MODES:
            raise ValueError(f"if_exists must be one of {', '.join(SAVE_MODES)}")
        # Partial output from an interrupted write is treated as a missing table and overwritten.
        table_exists = if_exists != "replace" and self.has(name)
        if table_exists and if_exists == "fail":
            raise OutputExistsError(f"the table {name} already exists")
        output_df = df.sortWithinPartitions(*sort_by) if sort_by else df
        mode = SAVE_MODES[if_exists if table_exists else "replace"]

        def write_table(observed_df: DataFrame) -> None:
            writer = observed_df.write.options(
                path=self._folder(name), **SUCCESS_MARKER_OPTIONS, **COMPRESSION_OPTIONS
            )
            writer.saveAsTable(self.full_name(name), "parquet", mode)

        return write_with_metrics(write_table, output_df, stored="count(*)")["stored"]

    def _folder(self, name: str) -> str:
        return f"{self.location}/{name}"
