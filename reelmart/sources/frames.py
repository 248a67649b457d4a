"""Create in-memory DataFrames, and collect write metrics without an extra pass over the data."""

from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from reelmart.schemas import Schema, to_ddl, quoted


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small local DataFrame, e.g. of job results, that can be read without Spark tasks."""
    spark_schema = DataType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    select_exprs = (
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*select_exprs).where("false")


def write_with_metrics(
    write_fn: Callable[[DataFrame], Any], rows: DataFrame, /, **metrics: str
) -> dict[str, Any]:
    """Write ``rows`` with ``write_fn`` and return the named SQL aggregates observed on the write."""
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in metrics.items())
        )
    )
    return observation.get
