"""Check that estimates are within their stated error bounds of exact, brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmart.catalog.bootstrap import bootstrap_genre_ranks
from reelmart.catalog.raking import compute_raking_weights
from reelmart.queries import catalog, lists
from reelmart.queries.definitions import with_dependencies
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_rows_equal, data_dir, create_df, run_sql


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return data_dir("sf0.01")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


def run_reference_sql(folder, query):
    return run_sql(folder, with_dependencies(query))[1]


def assert_within_one_percent_of_rank(estimate, values, percentile):
    values = sorted(value for value in values if value is not None)
    if not values:
        assert estimate is None
        return
    min_rank = max(1, math.floor(len(values) * (percentile - 1) / 100))
    max_rank = min(len(values), math.ceil(len(values) * (percentile + 1) / 100) + 1)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_winner_thresholds_are_within_tolerance(spark, folder):
    query = "SELECT crawl_id, list(average_rating), list(num_votes) FROM list_clean GROUP BY 1"
    estimates = lists.approx_winner_thresholds(spark, folder).collect()
    pairs = zip(
        sorted(estimates), sorted(run_reference_sql(folder, query)), strict=True
    )
    for row, (crawl_id, ratings, votes) in pairs:
        non_null_counts = (
            len(values) - values.count(None) for values in (ratings, votes)
        )
        assert row[:3] == (crawl_id, *non_null_counts)
        assert_within_one_percent_of_rank(row.rating_threshold, ratings, 75)
        assert_within_one_percent_of_rank(row.votes_threshold, votes, 75)


def test_approx_genre_quantiles_are_within_tolerance(spark, folder):
    measures = ("average_rating", "num_votes", "runtime_minutes")
    query = (
        f"SELECT unnest($tags(genres)), {', '.join(measures)} FROM catalog_clean_merge"
    )
    values_by_group = defaultdict(list)
    for genre, *measure_values in run_reference_sql(folder, query):
        for measure, value in zip(measures, measure_values):
            if value is not None:
                values_by_group[genre, measure].append(value)
    estimates = catalog.approx_genre_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(values_by_group, 4)
    for row in estimates:
        assert row.value_count == len(values_by_group[row[:2]])
        assert_within_one_percent_of_rank(
            row.estimate, values_by_group[row[:2]], row.quantile_percent
        )


def test_approx_genre_penetration_is_within_tolerance(spark, folder):
    query = """
        SELECT genre, count(*), count(DISTINCT tconst), coalesce(any_value(full_count), 0)
        FROM (SELECT DISTINCT crawl_id, tconst, unnest($known_tags(genres)) AS genre
              FROM cohort_enrich)
        LEFT JOIN catalog_genre_titles USING (genre)
        GROUP BY genre"""
    estimates = lists.approx_genre_penetration(spark, folder).collect()
    pairs = zip(
        sorted(estimates), sorted(run_reference_sql(folder, query)), strict=True
    )
    for row, (genre, listing_count, listed_titles, full_count) in pairs:
        assert (row.genre, row.listing_count) == (genre, listing_count)
        assert (row.listed_titles, row.full_count) == pytest.approx(
            (listed_titles, full_count), rel=0.05
        )
        assert row.penetration_ratio == (
            row.listed_titles / row.full_count if full_count else None
        )


def test_bootstrap_matches_multinomial_resampling(spark, folder):
    titles = run_reference_sql(
        folder, "SELECT $tags(genres), average_rating FROM catalog_rows"
    )
    rated_titles = [(tags, rating) for tags, rating in titles if rating is not None]
    summary_query = "SELECT genre, title_count, mean_rating FROM genre_summary WHERE title_count >= 30"
    estimates = sorted(catalog.genre_rank_bootstrap(spark, folder).collect())
    assert_rows_equal(
        [row[:3] for row in estimates], run_reference_sql(folder, summary_query)
    )

    genre_counts = np.array(
        [
            [(tags or []).count(row.genre) for row in estimates]
            for tags, _ in rated_titles
        ]
    )
    ratings = np.array([[rating] for _, rating in rated_titles])
    draws = np.random.default_rng(0).multinomial(
        len(rated_titles), [1 / len(rated_titles)] * len(rated_titles), 1000
    )
    means = (draws @ (genre_counts * ratings)) / (draws @ genre_counts.astype(float))
    expected_shares = ((-means).argsort(kind="stable").argsort() < 10).mean(axis=0)
    assert [row.top_ten_share for row in estimates] == pytest.approx(
        expected_shares, abs=0.1
    )


def test_bootstrap_breaks_ties_by_name_and_is_independent_of_partitioning(spark):
    rows = (
        [("B", 7.1, 1)] * 40
        + [("A", 7.1, 1)] * 50
        + [("C", 7 + n / 150, 1) for n in range(31)]
    )
    titles_df = create_df(
        spark, "genres string, average_rating double, num_votes bigint", rows
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            bootstrap_genre_ranks(
                titles_df.repartition(num_partitions), top=1
            ).collect()
        )
        for num_partitions in (1, 3)
    )
    assert_rows_equal(single_partition_rows, multi_partition_rows)
    share_a, share_b, share_c = (row.top_ten_share for row in single_partition_rows)
    assert (
        share_b == 0 and 0.3 < share_a < 0.7 and share_a + share_c == pytest.approx(1)
    )


def assert_marginals_match(cells):
    assert cells
    for dimension in ("title_type", "decade"):
        target_totals = Counter()
        weighted_totals = Counter()
        for cell in cells:
            target_totals[cell[dimension]] += cell.full_count
            weighted_totals[cell[dimension]] += cell.weight * cell.hc_count
        assert dict(weighted_totals) == pytest.approx(dict(target_totals), rel=1e-9)


def test_raking_weights_are_multiplicative_and_match_both_marginals(spark, folder):
    cells = catalog.hc_raking_weights(spark, folder).collect()
    query = """
        SELECT title_type, decade, count(average_rating), count(hc_rating), avg(hc_rating)
        FROM catalog_rows WHERE title_type NOTNULL AND decade NOTNULL
        GROUP BY ALL HAVING count(hc_rating) > 0"""
    assert_rows_equal([cell[:5] for cell in cells], run_reference_sql(folder, query))
    assert_marginals_match(cells)
    factors = list({value for cell in cells for value in cell[:2]})
    design_matrix = np.array(
        [[factor in cell[:2] for factor in factors] for cell in cells], float
    )
    log_weights = np.log([cell.weight for cell in cells])
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_weights)[
        0
    ] == pytest.approx(log_weights, abs=1e-9)


@pytest.mark.parametrize(
    "cells",
    [
        [
            ("a", 10, 2, 1),
            ("a", 20, 5, 1),
            ("b", 10, 9, 1),
            ("b", 20, 1, 1),
            ("c", 0, 3, 2),
        ],
        # Two large cells are connected by a single row with a high vote count.
        [("a", 1990, 90_000, 50_000), ("a", 2000, 40, 1), ("b", 2000, 300_000, 50_000)],
    ],
)
def test_raking_converges_on_weakly_coupled_cells(spark, cells):
    cell_counts_df = create_df(
        spark, "title_type string, start_year bigint, titles bigint, hc bigint", cells
    )
    titles_df = cell_counts_df.selectExpr(
        "*", "explode(sequence(1, titles)) AS n"
    ).selectExpr("*", "7D AS average_rating", "IF(n <= hc, 1000L, 5L) AS num_votes")
    assert_marginals_match(compute_raking_weights(titles_df).collect())
    assert compute_raking_weights(titles_df.filter("num_votes < 10")).collect() == []
