"""Additive rating and vote aggregates (tallies), used to derive all published counts and means.

Because tallies are additive, a table can be pre-aggregated before its genres are exploded, and
stored tallies can be updated incrementally.

Ratings are summed in fixed point, as integer ticks of 0.0001 plus a decimal remainder for ratings
with more than four decimal places. Both sums are exact, and means use decimal division. Means are
therefore independent of row order, and those that are equal as decimals tie exactly when ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from reelmart.functions.bands import Bands

_TICKS_PER_POINT = "1e4"
_RATING_TICKS_EXPR = f"rint(average_rating * {_TICKS_PER_POINT})"
_RATING_REMAINDER_EXPR = f"average_rating::decimal(37, 20) - ({_RATING_TICKS_EXPR}::decimal(21, 0) * 0.0001)::decimal(21, 4)"
_TALLY_EXPRS = {
    "title_count": "1",
    "rated_count": "int(average_rating IS NOT NULL)",
    "rating_ticks": _RATING_TICKS_EXPR,
    "rating_rest": f"IF(average_rating = {_RATING_TICKS_EXPR} / {_TICKS_PER_POINT}, NULL, {_RATING_REMAINDER_EXPR})",
    "voted_count": "int(num_votes IS NOT NULL)",
    "votes_sum": "double(num_votes)",
}

# Sums are stored as decimals so that retracting a value of any size leaves no rounding error.
STORED_TALLY_SCHEMA = {
    "title_count": "bigint",
    "rated_count": "bigint",
    "rating_ticks": "decimal(38, 0)",
    "rating_rest": "decimal(38, 20)",
    "voted_count": "bigint",
    "votes_sum": "decimal(38, 0)",
}


def tally_aggregates() -> list[Column]:
    """Return the tally aggregate expressions over ``average_rating`` and ``num_votes``."""
    # High-precision decimal arithmetic is slow; the filter skips it for nearly all rows.
    filters = {
        "rating_rest": f"FILTER (WHERE average_rating != {_RATING_TICKS_EXPR} / {_TICKS_PER_POINT})"
    }
    return [
        F.expr(f"sum({expr}) {filters.get(name, '')} AS {name}")
        for name, expr in _TALLY_EXPRS.items()
    ]


def tally(titles_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate title rows into one tally per key."""
    return titles_df.groupBy(*keys).agg(*tally_aggregates())


def signed_tally(changes_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate changes into storable tallies. A ``sign`` of 1 adds a row, and -1 retracts it."""
    return changes_df.groupBy(*keys).agg(
        *(
            F.expr(
                f"sum(CAST(IF(sign > 0, {expr}, -{expr}) AS {STORED_TALLY_SCHEMA[name]})) AS {name}"
            )
            for name, expr in _TALLY_EXPRS.items()
        )
    )


def merge_tallies(tallies_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum tallies by key."""
    return tallies_df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _TALLY_EXPRS)
    )


def _exact_mean(suffix: str) -> str:
    """Return SQL for the mean rating to 20 decimal places; null if ratings sum to 10^17 or more."""
    scaled_ticks_sql = f"try_cast(rating_ticks{suffix} AS decimal(21, 0)) * 0.0001"
    total_sql = f"({scaled_ticks_sql})::decimal(21, 4) + zeroifnull(rating_rest{suffix}::decimal(36, 20))"
    return f"try_divide({total_sql}, rated_count{suffix})"


def mean_of(column: str) -> str:
    """Return SQL to average a small set of doubles, exact for values with few decimal places."""
    return f"double(round(avg(({column})::decimal(36, 18)), 15))"


def with_means(tallies_df: DataFrame, suffix: str = "") -> DataFrame:
    """Add unweighted ``mean_rating`` and ``mean_votes``, which are null if there are no values."""
    approx_rating_sql = f"try_divide(double(rating_ticks{suffix}), {_TICKS_PER_POINT} * rated_count{suffix})"
    rating_sql = f"coalesce(double({_exact_mean(suffix)}), {approx_rating_sql})"
    votes_sql = f"try_divide(double(votes_sum{suffix}), voted_count{suffix})"
    return tallies_df.withColumns(
        {
            f"mean_rating{suffix}": F.expr(rating_sql),
            f"mean_votes{suffix}": F.expr(votes_sql),
        }
    )


def compare_subset(grouped_tallies: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Compare each group with the subset of its tallies where ``in_subset`` is true.

    Totals and means are suffixed ``_full`` for the group and ``_hc`` (high confidence) for the
    subset. ``abs_diff`` is the absolute difference between the two mean ratings.
    """
    predicates = {"_full": "true", "_hc": "in_subset"}
    totals = [
        F.expr(f"coalesce(sum(IF({predicate}, {name}, NULL)), 0) AS {name}{suffix}")
        for suffix, predicate in predicates.items()
        for name in _TALLY_EXPRS
    ]
    comparison_df = with_means(
        with_means(grouped_tallies.agg(*totals, *extra_aggs), "_full"), "_hc"
    )
    exact_diff_sql = f"double({_exact_mean('_full')} - {_exact_mean('_hc')})"
    return comparison_df.selectExpr(
        "*",
        f"abs(nvl({exact_diff_sql}, mean_rating_full - mean_rating_hc)) AS abs_diff",
    )


def fill_missing_bands(
    summary_df: DataFrame,
    bands: Bands,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    having: str = "true",
) -> DataFrame:
    """Return one labelled row per key and band, including empty bands.

    ``summary_df`` has one row per key and ``sort_position``, which is null for rows outside all
    bands. An empty band has a ``title_count`` of 0 and null for other measures. Keys that fail the
    aggregate condition ``having`` are dropped, and an empty input produces no rows.
    """
    band_map_sql = f"""map_from_entries(
        collect_list(struct(sort_position, struct({", ".join(measures)})))
            FILTER (WHERE sort_position IS NOT NULL))"""
    band_maps_df = summary_df.groupBy(F.expr("true AS present"), *keys).agg(
        F.expr(f"{band_map_sql} AS by_band"), F.expr(f"{having} AS wanted")
    )
    labelled_df = band_maps_df.filter("wanted").select(
        *keys, "by_band", posexplode(lit(list(bands.labels))).alias("place", bands.name)
    )
    filled_df = labelled_df.selectExpr(
        *keys,
        bands.name,
        *(f"by_band[place + 1].{name} AS {name}" for name in measures),
        "bigint(place + 1) AS sort_position",
    )
    return (
        filled_df.fillna(0, "title_count") if "title_count" in measures else filled_df
    )
