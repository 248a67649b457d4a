"""Generic data quality metrics for any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit, map_from_arrays, when

from reelmart.functions.numbers import NUMERIC_TYPES, parse_number
from reelmart.operators.ranking import with_row_number
from reelmart.schemas import Schema, quoted


def profile_table(
    raw_df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    missing_values: Sequence[str] = ("",),
) -> DataFrame:
    """Report a table's shape and how often each string column is null or in ``missing_values``.

    Returns one row per column, ranked by descending missing count. ``missing_percent`` is rounded
    half to even at two decimal places, and is null for an empty table.
    """
    null_counts_sql = ", ".join(f"count_if({quoted(name)} IS NULL)" for name in columns)
    counts_df = raw_df.replace(list(missing_values), None, list(columns)).selectExpr(
        "count(*) AS row_count", f"array({null_counts_sql}) AS gaps"
    )
    exploded_counts = explode(map_from_arrays(lit(list(columns)), "gaps"))
    column_counts_df = counts_df.select(
        "row_count", exploded_counts.alias("column_name", "missing_count")
    )
    percent_sql = (
        "bround(try_divide(CAST(100 * missing_count AS decimal(20, 0)), row_count), 2)"
    )
    profile_df = column_counts_df.select(
        lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        expr(f"{len(columns)}L AS column_count"),
        "missing_count",
        expr(f"double({percent_sql}) AS missing_percent"),
    )
    return with_row_number(profile_df, [desc("missing_count"), "column_name"])


def audit_coercion(
    raw_df: DataFrame,
    table_name: str,
    schema: Schema,
    missing_values: Sequence[str] = ("",),
) -> DataFrame:
    """Report the results of lenient parsing for each numeric column in ``schema``.

    Each value counts as missing, parsed or rejected. ``top_rejected`` is the most frequent rejected
    string, or the smallest on a tie. Strings are grouped first, so each is parsed only once.
    """
    numeric_cols = [name for name, dtype in schema.items() if dtype in NUMERIC_TYPES]
    integer_cols = [name for name in numeric_cols if schema[name] == "bigint"]
    value_counts_df = (
        raw_df.unpivot([], numeric_cols, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    # Zero-count placeholder rows keep every column in the report when the table is empty.
    placeholders_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(numeric_cols)).alias("column_name"), expr("0L AS count")
    )
    parsed_value = when(
        col("column_name").isin(integer_cols), parse_number("text", "bigint")
    ).otherwise(parse_number("text", "double"))
    parsed_df = (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .replace(list(missing_values), None, "text")
        .withColumn("value", parsed_value)
        .withColumn("rejected", expr("text IS NOT NULL AND value IS NULL"))
    )
    return parsed_df.groupBy(lit(table_name).alias("table_name"), "column_name").agg(
        expr("sum(IF(text IS NULL, count, 0)) AS missing_count"),
        expr("sum(IF(value IS NOT NULL, count, 0)) AS parsed_count"),
        expr("sum(IF(rejected, count, 0)) AS rejected_count"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr(
            "min_by(text, struct(-count, text)) FILTER (WHERE rejected) AS top_rejected"
        ),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Keys containing nulls are ignored."""
    key_counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(expr("count(*) AS row_count"))
    )
    return key_counts_df.filter("row_count > 1")
