"""Unit tests on small inputs with manually calculated expected results."""

import csv
import io

import pytest

from reelmart.catalog import robustness, summaries
from reelmart.catalog.search import search_titles
from reelmart.lists import cleaning, genres, winners
from reelmart.lists import summaries as list_summaries
from reelmart.lists.cohorts import enrich_cohorts, prepare_cohorts
from reelmart.operators.cleaning import conform_columns
from reelmart.operators.skew import split_hot_keys
from reelmart.queries.lists import list_files_conform
from reelmart.schemas import (
    CATALOG_SCHEMA,
    FILE_HEADERS,
    LINE_NUMBER_FIELD,
    LIST_FIELDS,
    RANKED_LIST,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    create_raw_df,
    load_raw_records,
)


@pytest.fixture(scope="module")
def titles(spark):
    schema = """tconst string, start_year bigint, runtime_minutes bigint, genres string,
        average_rating double, num_votes bigint"""
    rows = [
        ("tt1", 1994, 60, "Drama,Crime", 9.0, 2000),
        ("tt2", 1999, 61, "Drama, Drama,", 7.0, 1000),
        ("tt3", 2000, 0, "Comedy", 5.0, 10),
        ("tt4", None, 10000, "Unknown", 6.0, 999),
        ("tt5", 2005, None, None, 8.0, None),
        ("tt6", 2010, 90, "Comedy", None, None),
    ]
    return conform_columns(create_df(spark, schema, rows), CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def cohort(titles):
    list_df = titles.selectExpr("*", "1 AS crawl_id", "start_year AS release_year")
    return prepare_cohorts(conform_columns(list_df, RANKED_LIST))


def test_catalog_genre_summary_counts_rated_tag_occurrences(titles):
    assert_rows_equal(
        summaries.genre_summary(titles),
        [
            ("Crime", 1, 9.0, 2000.0, 1),
            ("Drama", 3, 23 / 3, 4000 / 3, 2),
            ("Unknown", 1, 6.0, 999.0, 3),
            ("Comedy", 1, 5.0, 10.0, 4),
        ],
    )


def test_cohort_genre_structure_counts_distinct_titles_including_unrated(cohort):
    assert_rows_equal(
        genres.genre_structure(genres.genre_tallies(cohort, "decade")).drop("crawl_id"),
        [
            ("Comedy", 2, 5.0, 10.0, 1),
            ("Drama", 2, 23 / 3, 4000 / 3, 2),
            ("Crime", 1, 9.0, 2e3, 3),
        ],
    )


def test_decade_genre_pivot_fills_missing_cells_with_zero(cohort):
    cells_df = genres.decade_genre_cells(genres.genre_tallies(cohort, "decade"))
    pivoted_df = genres.pivot_decade_genres(cells_df, ["Drama", "Comedy", "No. 1"])
    assert pivoted_df.columns == ["crawl_id", "decade", "Drama", "Comedy", "No. 1"]
    assert_rows_equal(
        pivoted_df, [(1, 1990, 2, 0, 0), (1, 2000, 0, 1, 0), (1, 2010, 0, 1, 0)]
    )


def test_genre_penetration_and_bias_use_different_baselines(titles, cohort):
    penetration_df = genres.compute_genre_penetration(cohort, titles).select(
        "penetration_ratio"
    )
    assert_rows_equal(penetration_df, [(1.0,)] * 3)
    structure_df = genres.genre_structure(genres.genre_tallies(cohort))
    bias_df = genres.genre_bias(structure_df, summaries.genre_summary(titles))
    expected_ratios = [("Comedy", 2.0), ("Crime", 1.0), ("Drama", 2 / 3)]
    assert_rows_equal(bias_df.select("genre", "cohort_to_full_ratio"), expected_ratios)


def test_genre_penetration_is_empty_when_catalog_has_no_known_genres(titles, cohort):
    assert genres.compute_genre_penetration(
        cohort, titles.filter("genres = 'Unknown'")
    ).isEmpty()


def test_only_cohort_bins_include_runtimes_above_9999(titles, cohort):
    def collect_counts(summary_df):
        return [
            row.title_count for row in summary_df.orderBy("sort_position").collect()
        ]

    def compute_runtime_bins(df):
        return list_summaries.runtime_bins(list_summaries.period_tallies(df))

    assert collect_counts(summaries.runtime_bin_summary(titles)) == [
        2,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert collect_counts(compute_runtime_bins(cohort)) == [2, 1, 0, 0, 0, 0, 1]
    assert (
        collect_counts(summaries.runtime_bin_summary(titles.filter("tconst = 'tt4'")))
        == [0] * 7
    )
    assert collect_counts(compute_runtime_bins(cohort.filter("tconst = 'tt6'"))) == []
    unrated = split_hot_keys(cohort.filter("tconst = 'tt6'"), ["crawl_id"])
    assert collect_counts(list_summaries.summarize_vote_bands(unrated)) == [0] * 6


def test_robustness_metric_values_ignore_nulls_independently(titles):
    metrics = {
        row.metric: row[1:] for row in robustness.summarize_robustness(titles).collect()
    }
    assert metrics["overall_mean_rating_diff"] == (7.0, 8.0, 1.0, 0.2, True)
    assert metrics["votes_bin_mean_abs_diff"] == (
        pytest.approx(20.5 / 3),
        8.0,
        0.25,
        0.15,
        True,
    )
    assert metrics["genre_mean_abs_diff"] == (None, None, None, 0.2, False)
    assert metrics["genre_top10_rank_shift_max"] == (0.0, 0.0, None, 3.0, False)


def test_correlation_is_null_for_constant_rating(titles):
    constant_df = titles.drop("average_rating").selectExpr(
        "*", "7.1d AS average_rating"
    )
    assert_rows_equal(
        robustness.compute_runtime_rating_corr(constant_df), [(5, 2, None, None, None)]
    )


def test_core_winners_meet_both_interpolated_thresholds(cohort):
    assert_rows_equal(winners.compute_winner_thresholds(cohort), [(1, 8.0, 1250.0)])
    assert_rows_equal(
        winners.build_core_profile(winners.flag_core_winners(cohort)).drop("crawl_id"),
        [
            ("core_winners", True, 1, 9.0, 2000.0, 60.0, 1994.0, 1),
            ("others", False, 5, 6.5, 2009 / 3, 2537.75, 2003.5, 2),
        ],
    )


def test_search_uses_inclusive_bounds_and_sorts_null_votes_last(titles):
    result_df = search_titles(titles, min_rating=7.0, max_rating=9.0).select(
        "list_rank", "tconst"
    )
    assert_rows_equal(result_df, [(1, "tt1"), (2, "tt2"), (3, "tt5")])


def test_enrichment_applies_source_precedence_per_column(spark, titles):
    row = {
        "crawl_id": 1,
        "release_year": "1980",
        "genres": "War",
        "average_rating": "1.0",
    }
    staged_df = create_raw_df(
        spark,
        "list_rows",
        [row | {"tconst": title_id} for title_id in ("tt1", "tt5", "tt9")],
    )
    enriched_df = enrich_cohorts(cleaning.list_members(staged_df), titles)
    assert_rows_equal(
        enriched_df.select("tconst", "decade", "genres", "average_rating", "num_votes"),
        [
            ("tt1", 1990, "Drama,Crime", 1.0, 2000),
            ("tt5", 2000, "War", 1.0, None),
            ("tt9", 1980, "War", 1.0, None),
        ],
    )


def test_clean_lists_handles_dirty_input_and_is_idempotent(spark):
    # Synthetic CSV with deliberately invalid and duplicate records.
    lines = [
        "rank,tconst,title,extra",
        '3," tt2 ",Later,x',
        "1,tt1,,x",
        '2,tt2,"  Earlier ",x',
    ]
    lines += ["oops,tt3,Unranked,x", "4,nm5,Wrong prefix,x", "5,,No id,x"]
    files_df = create_df(
        spark, "crawl_id bigint, csv_text string", [(1, "\n".join(lines))]
    )
    staged_df = cleaning.stage_list_files(files_df)
    cleaned_df = cleaning.clean_lists(staged_df)
    expected = [(1, "tt1", ""), (2, "tt2", "Earlier"), (3, "tt3", "Unranked")]
    assert_rows_equal(cleaned_df.select("list_rank", "tconst", "title"), expected)
    assert_rows_equal(
        cleaning.audit_cleaning(staged_df, cleaned_df), [(1, 6, 3, 3, *[3] * 7)]
    )
    assert_rows_equal(cleaning.clean_lists(cleaned_df), cleaned_df)


def test_conform_list_files_handles_empty_and_malformed_csv(spark):
    texts = [
        None,
        "",
        "tconst\n",
        'title,title,tconst\n\na,b,tt1,surplus\r\n""\nshort\\',
    ]
    files_df = create_df(spark, "crawl_id bigint, csv_text string", enumerate(texts))
    records_df = cleaning.conform_list_files(files_df).select(
        "record_no", "title", "tconst", "list_rank"
    )
    assert_rows_equal(
        records_df,
        [(1, "a", "tt1", None), (2, None, None, None), (3, "short\\", None, None)],
    )


def test_parsed_sample_list_files_match_stdlib_csv_reader(spark):
    folder, staged_rows = data_dir("sf0.01"), []
    for file in load_raw_records(folder, "list_files"):
        text = (file["csv_text"] or "").encode().decode("utf-8-sig")
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        for record_no, record in enumerate(records, start=1):
            fields = dict(reversed(list(zip(header, record))))
            values = (fields.get(FILE_HEADERS.get(name, name)) for name in LIST_FIELDS)
            staged_rows.append((file["crawl_id"], record_no, *values))
    schema = {"crawl_id": "bigint"} | LINE_NUMBER_FIELD | LIST_FIELDS
    expected_df = conform_columns(
        create_raw_df(spark, "list_rows", staged_rows), schema
    )
    assert_rows_equal(list_files_conform(spark, folder), expected_df)
