"""Select and rank rows by an explicit sort order, which should always end in a tie-breaker."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, nullifzero

Order = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Spark plans this as a partial ``WindowGroupLimit``: every map task keeps one row per key before
    the shuffle, so a hot key does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_row_number(
    summary_df: DataFrame,
    order: Order,
    within: Sequence[str] = (),
    name: str = "sort_position",
) -> DataFrame:
    """Add a 1-based row number to a summary, partitioned by the ``within`` columns.

    Each group is sorted in one task, which suits aggregates by genre, decade or band. Use
    :mod:`reelmart.operators.ordered` for groups that grow with the data.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return summary_df.withColumn(name, row_number.cast("bigint"))


def head_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows. They end up in a single task, so keep ``limit`` small."""
    return df.orderBy(*order).limit(limit)


def top_k(
    df: DataFrame, order: Order, k: int, name: str = "sort_position"
) -> DataFrame:
    """Return the first ``k`` rows using :func:`head_rows`, with 1-based row numbers."""
    return with_row_number(head_rows(df, order, k), order, name=name)


def label_order(column: str, labels: Sequence[str]) -> Column:
    """Return a sort key that follows the order of ``labels`` and puts other values last."""
    return nullifzero(array_position(lit(list(labels)), col(column))).asc_nulls_last()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
