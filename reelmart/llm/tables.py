"""Read corpus tables from a directory that holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.filesystem import require_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with all its columns.

    ``documents`` has at least ``doc_id, text``, ``labels`` has ``doc_id, quality``, ``benchmark``
    has ``item_id, text`` and ``pages`` has ``page_id, url``.
    """
    path = f"{data_dir}/{name}.parquet"
    require_path(spark, path, f"{name} rows")
    return spark.read.parquet(path)
