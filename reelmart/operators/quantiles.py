"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, percentile, struct

from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.skew import KeySplit
from reelmart.schemas import quoted


def exact_quantiles(
    split: KeySplit,
    measures: Mapping[str, str],
    quantile: float,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key with linearly interpolated quantiles and any ``extra_aggs``.

    ``measures`` maps each output name to its input column; nulls are ignored. Spark's
    ``percentile`` holds a group's values in memory, so it is used only for non-hot keys. Quantiles
    for hot keys are computed from a distributed histogram.
    """
    keys = split.keys
    percentiles = [
        percentile(column, quantile).alias(name) for name, column in measures.items()
    ]
    ordinary_stats_df = split.ordinary.groupBy(*keys).agg(*extra_aggs, *percentiles)
    if split.hot is None:
        return ordinary_stats_df
    hot_df = split.hot.withColumn("_group", struct(*keys))
    hot_agg_df = hot_df.groupBy("_group", *keys).agg(
        count("*").alias("_rows"), *extra_aggs
    )
    hot_stats_df = hot_agg_df.join(
        _histogram_quantiles(hot_df, measures, quantile), "_group", "left"
    )
    return ordinary_stats_df.unionByName(hot_stats_df.drop("_group", "_rows"))


def _histogram_quantiles(
    df: DataFrame, measures: Mapping[str, str], quantile: float
) -> DataFrame:
    """Interpolate each quantile between its two bounding values, found from cumulative counts."""
    values_sql = ", ".join(f"double({quoted(column)})" for column in measures.values())
    histogram_df = (
        df.selectExpr("_group", f"posexplode(array({values_sql})) AS (measure, value)")
        .filter("value IS NOT NULL")
        .groupBy("_group", "measure", "value")
        .count()
    )
    cumulative_df = (
        OrderedGroups.all_large(histogram_df, ["_group", "measure"], ["value"])
        .running_sum("passed", col("count"))
        .total("size", col("count"))
        .rows()
    )
    bounds_df = (
        cumulative_df.withColumn("place", (col("size") - 1) * quantile)
        .groupBy("_group", "measure", "place")
        .agg(
            expr("min(value) FILTER (WHERE passed > floor(place)) AS low"),
            expr("min(value) FILTER (WHERE passed > ceil(place)) AS high"),
        )
    )
    interpolation_sql = "IF(low = high, low, (ceil(place) - place) * low + (place - floor(place)) * high)"
    return bounds_df.groupBy("_group").agg(
        *(
            expr(
                f"max({interpolation_sql}) FILTER (WHERE measure = {index}) AS {quoted(name)}"
            )
            for index, name in enumerate(measures)
        )
    )
