"""Read the raw input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import RAW_TABLES, to_ddl
from reelmart.sources.filesystem import require_path


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of :data:`reelmart.schemas.RAW_TABLES` from ``data_dir``."""
    return read_raw_rows(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_raw_rows(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the declared schema of the raw table ``table_name``."""
    require_path(spark, path, f"{table_name} rows")
    return spark.read.schema(to_ddl(RAW_TABLES[table_name])).parquet(path)


def stream_raw_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files for the raw table ``table_name`` as they arrive in ``landing_dir``."""
    reader = spark.readStream.schema(to_ddl(RAW_TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
