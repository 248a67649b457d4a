"""Check whether results for the full catalog also hold for its high-confidence subset.

Ratings based on few votes are noisy. Each comparison computes metrics in a single pass for both
the ``full`` catalog and its high-confidence (``hc``) rows, those with at least ``min_votes`` votes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    lit,
    posexplode,
    when,
)

from reelmart.catalog.facets import (
    MIN_VOTES,
    Catalog,
    TallyCube,
    compare_by_facet,
    flag_high_confidence,
    filter_rated_with_value,
)
from reelmart.functions.bands import CATALOG_RUNTIME_BANDS, CATALOG_VOTE_BANDS, Bands
from reelmart.functions.numbers import decade_of
from reelmart.functions.text import parse_genre_tags
from reelmart.operators.ranking import union_by_name, with_row_number
from reelmart.operators.tallies import (
    merge_tallies,
    compare_subset,
    fill_missing_bands,
    mean_of,
    tally,
)

MIN_GENRE_TITLES = 30

_COMPARISON_COLUMNS = ("mean_rating_full", "mean_rating_hc", "abs_diff")
_COMPARISON_MEANS = tuple(map(mean_of, _COMPARISON_COLUMNS))


@dataclass(frozen=True)
class AnalysisSettings:
    """Minimum vote and title counts, and the tolerances for flagging a metric as changed."""

    min_votes: int = MIN_VOTES
    min_genre_titles: int = MIN_GENRE_TITLES
    min_decade_genre_titles: int = 20
    rating_tolerance: float = 0.2
    votes_band_tolerance: float = 0.15
    correlation_tolerance: float = 0.1
    rank_shift_tolerance: int = 3


def filter_high_confidence(catalog: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Keep rows with at least ``min_votes`` votes."""
    return (
        flag_high_confidence(catalog, min_votes).filter("in_subset").drop("in_subset")
    )


def compare_subsets(catalog: Catalog, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one row per set with its row count and means. The count includes unrated rows."""
    subset_labels = {"_full": "full", "_hc": f"numVotes>={min_votes}"}
    stack_args = ", ".join(
        f"'{label}', title_count{suffix}, mean_rating{suffix}, mean_votes{suffix}"
        for suffix, label in subset_labels.items()
    )
    return compare_by_facet(catalog, "overall", min_votes).selectExpr(
        f"stack(2, {stack_args}) AS (subset, row_count, mean_rating, mean_votes)"
    )


def compare_genres(
    catalog: Catalog, min_votes: int = MIN_VOTES, min_titles: int = MIN_GENRE_TITLES
) -> DataFrame:
    """Compare the mean rating of each genre with at least ``min_titles`` rows in both sets."""
    genres = compare_by_facet(catalog, "genre", min_votes)
    eligible_genres = genres.filter(col("title_count_hc") >= max(min_titles, 1))
    order = [desc("mean_rating_full"), "genre"]
    return with_row_number(eligible_genres.select("genre", *_COMPARISON_COLUMNS), order)


def compare_decades(catalog: Catalog, min_votes: int = MIN_VOTES) -> DataFrame:
    """Compare the mean rating of each decade with at least one high-confidence row."""
    comparison = compare_by_facet(catalog, "decade", min_votes)
    return comparison.filter("title_count_hc > 0").select(
        "decade", *_COMPARISON_COLUMNS
    )


def compare_bands(
    catalog: Catalog, bands: Bands, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Compare the mean rating of every band. Return no rows if no high-confidence row qualifies."""
    comparison = compare_by_facet(catalog, bands, min_votes)
    return fill_missing_bands(
        comparison, bands, _COMPARISON_COLUMNS, having="sum(title_count_hc) > 0"
    )


def compute_runtime_rating_corr(
    catalog: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return one row with the Pearson correlation of runtime and rating for both sets.

    The correlation is null if either variable is constant, a case where Spark's ``corr`` fails.
    """
    pairs = flag_high_confidence(
        filter_rated_with_value(catalog, "runtime_minutes"), min_votes
    ).selectExpr(
        "runtime_minutes AS x_full",
        "average_rating AS y_full",
        "IF(in_subset, runtime_minutes, NULL) AS x_hc",
        "IF(in_subset, average_rating, NULL) AS y_hc",
    )

    def build_pearson_sql(x: str, y: str) -> str:
        corr_expr = (
            f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {corr_expr}, NULL)"

    return pairs.selectExpr(
        "count(x_full) AS pairs_full",
        "count(x_hc) AS pairs_hc",
        f"{build_pearson_sql('x_full', 'y_full')} AS corr_full",
        f"{build_pearson_sql('x_hc', 'y_hc')} AS corr_hc",
    ).selectExpr("*", "abs(corr_full - corr_hc) AS abs_diff")


def compute_genre_rank_shift(
    catalog: Catalog,
    min_votes: int = MIN_VOTES,
    min_titles: int = MIN_GENRE_TITLES,
    top: int = 10,
) -> DataFrame:
    """Return the absolute rank difference for genres in the ``top`` by rating in both sets."""
    genres = compare_by_facet(catalog, "genre", min_votes)
    for suffix in ("full", "hc"):
        score = when(
            col(f"title_count_{suffix}") >= min_titles, col(f"mean_rating_{suffix}")
        )
        order = [desc_nulls_last(f"score_{suffix}"), "genre"]
        genres = with_row_number(
            genres.withColumn(f"score_{suffix}", score), order, name=f"rank_{suffix}"
        )
    top_in_both = genres.dropna(subset=["score_full", "score_hc"]).filter(
        greatest("rank_full", "rank_hc") <= top
    )
    return top_in_both.selectExpr(
        "genre", "rank_full", "rank_hc", "abs(rank_full - rank_hc) AS rank_shift"
    )


def _build_metric_row(
    name: str,
    comparison: DataFrame,
    tolerance: float,
    values: Sequence[str] = _COMPARISON_MEANS,
) -> DataFrame:
    full_expr, hc_expr, diff_expr = values
    return comparison.selectExpr(
        f"'{name}' AS metric",
        f"double({full_expr}) AS full_value",
        f"double({hc_expr}) AS hc_value",
        f"double({diff_expr}) AS abs_diff",
        f"double('{tolerance}') AS threshold",
    )


def summarize_robustness(
    catalog: DataFrame,
    settings: AnalysisSettings = AnalysisSettings(),
    cube: TallyCube | None = None,
) -> DataFrame:
    """Summarize the comparisons as seven metrics, flagging differences that exceed the tolerance.

    Grouped metrics are unweighted means over their groups, with nulls ignored separately for each
    of the three values. The catalog is scanned once for the correlation, and a second time unless
    a precomputed ``cube`` is provided.
    """
    min_votes = settings.min_votes
    min_titles = settings.min_genre_titles
    cube = cube or TallyCube.of(catalog, min_votes)
    by_genre = compare_genres(cube, min_votes, min_titles)
    by_decade = compare_decades(cube, min_votes)
    by_runtime = compare_bands(cube, CATALOG_RUNTIME_BANDS, min_votes)
    by_votes = compare_bands(cube, CATALOG_VOTE_BANDS, min_votes)
    overall = compare_by_facet(cube, "overall", min_votes)
    metrics = [
        _build_metric_row(
            "overall_mean_rating_diff", overall, settings.rating_tolerance
        ),
        _build_metric_row("genre_mean_abs_diff", by_genre, settings.rating_tolerance),
        _build_metric_row("decade_mean_abs_diff", by_decade, settings.rating_tolerance),
        _build_metric_row(
            "runtime_bin_mean_abs_diff", by_runtime, settings.rating_tolerance
        ),
        _build_metric_row(
            "votes_bin_mean_abs_diff", by_votes, settings.votes_band_tolerance
        ),
        _build_metric_row(
            "runtime_rating_corr_diff",
            compute_runtime_rating_corr(catalog, min_votes),
            settings.correlation_tolerance,
            values=("corr_full", "corr_hc", "abs_diff"),
        ),
        _build_metric_row(
            "genre_top10_rank_shift_max",
            compute_genre_rank_shift(cube, min_votes, min_titles),
            settings.rank_shift_tolerance,
            values=("0", "0", "max(rank_shift)"),
        ),
    ]
    return union_by_name(metrics).selectExpr(
        "*", "coalesce(abs_diff > threshold, false) AS changed_flag"
    )


def sweep_vote_thresholds(
    catalog: DataFrame,
    thresholds: Sequence[int] = CATALOG_VOTE_BANDS.edges[1:-1],
    settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Run the overall, genre and decade comparisons for each minimum vote count in ``thresholds``.

    The catalog is aggregated once, by the number of thresholds each row meets. Only that small
    aggregate is replicated per threshold.
    """
    sorted_thresholds = sorted({int(threshold) for threshold in thresholds})
    thresholds_met_expr = " + ".join(
        f"int(coalesce(num_votes, 0) >= {threshold})" for threshold in sorted_thresholds
    )
    exploded_thresholds = posexplode(
        lit(sorted_thresholds).cast("array<bigint>")
    ).alias("place", "min_votes")
    keyed = catalog.withColumns(
        {"reached": expr(thresholds_met_expr), "decade": decade_of("start_year")}
    )
    facets_expr = """inline(concat(
        array(struct('overall' AS facet, '' AS label)),
        array(struct('decade' AS facet, string(decade) AS label)),
        transform(coalesce(tags, array()), tag -> struct('genre' AS facet, tag AS label))))"""
    faceted = (
        tally(keyed, "genres", "decade", "reached")
        .withColumn("tags", parse_genre_tags("genres"))
        .selectExpr("*", facets_expr)
        .filter("label IS NOT NULL")
    )
    comparison = compare_subset(
        merge_tallies(faceted, "facet", "label", "reached")
        .select("*", exploded_thresholds)
        .selectExpr("*", "place < reached AS in_subset")
        .groupBy("min_votes", "facet", "label")
    )
    # Placeholder rows keep every threshold in the result when the catalog is empty.
    placeholders = catalog.sparkSession.range(1, numPartitions=1).select(
        exploded_thresholds
    )
    facet_conditions = {
        facet: f"facet = '{facet}'" for facet in ("overall", "genre", "decade")
    }
    facet_conditions["genre"] += f" AND rated_count_hc >= {settings.min_genre_titles}"
    mean_diffs = (
        expr(mean_of(f"IF({condition}, abs_diff, NULL)")).alias(f"{facet}_abs_diff")
        for facet, condition in facet_conditions.items()
    )
    hc_row_count = expr("sum(IF(facet = 'overall', title_count_hc, 0)) AS hc_rows")
    by_threshold = (
        union_by_name([comparison, placeholders])
        .groupBy("min_votes")
        .agg(hc_row_count, *mean_diffs)
    )
    max_diff = greatest("overall_abs_diff", "genre_abs_diff", "decade_abs_diff")
    exceeds_tolerance = coalesce(max_diff > settings.rating_tolerance, lit(False))
    return by_threshold.withColumn("changed_flag", exceeds_tolerance)


def build_catalog_rollup(catalog: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Compare both sets by title type and decade, with subtotals for each and a grand total.

    ``group_level`` distinguishes subtotal rows from groups whose type or decade is null.
    """
    keyed = flag_high_confidence(catalog, min_votes).withColumn(
        "decade", decade_of("start_year")
    )
    group_level = expr(
        "array('type_decade', 'type', 'decade', 'total')[grouping_id()] AS group_level"
    )
    aggregates = tally(keyed, "title_type", "decade", "in_subset")
    return compare_subset(
        aggregates.cube("title_type", "decade"), group_level
    ).selectExpr(
        "group_level",
        "title_type",
        "decade",
        "title_count_full AS row_count",
        "rated_count_full AS rated_count",
        "title_count_hc AS hc_count",
        "mean_rating_full",
        "mean_rating_hc",
    )
