"""End-to-end query tests on small synthetic inputs with manually calculated expected results."""

import json
from urllib.parse import parse_qsl

import pytest

from reelmart.queries import catalog, crawls, jobs, lists, quality, streams, updates
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_search_response,
    write_raw_tables,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on raw tables, numbering dict rows in input order."""

    def run_query(query, **tables):
        numbered_tables = {
            name: [
                {"line_no": n} | row if isinstance(row, dict) else row
                for n, row in enumerate(rows)
            ]
            for name, rows in tables.items()
        }
        return query(spark, write_raw_tables(tmp_path, **numbered_tables))

    return run_query


def make_dump_tables(*titles):
    """Build both dump tables from ``genres, rating, votes, year, type``; trailing fields are optional."""
    columns = ("genres", "average_rating", "num_votes", "start_year", "title_type")
    rows = [
        {"tconst": f"tt{n}"} | dict(zip(columns, title))
        for n, title in enumerate(titles, 1)
    ]
    return {"title_basics": rows, "title_ratings": rows}


def make_ranked_list(crawl_id, *titles):
    """Build list rows, ranked in input order, from ``id|genres|year|rating|votes|runtime`` strings."""
    columns = (
        "tconst",
        "genres",
        "release_year",
        "average_rating",
        "num_votes",
        "runtime_minutes",
    )
    return [
        {"crawl_id": crawl_id, "list_rank": str(10 * index)}
        | dict(zip(columns, title.split("|")))
        for index, title in enumerate(titles)
    ]


def test_equal_decimal_means_rank_as_ties(ask):
    ratings = {
        "A": ("7.00002", "7.00002"),
        "B": ("7.00001", "7.00003"),
        "C": ("6.00002", "8.00002"),
        "D": ("5.00001", "9.00003"),
        "E": ("7.00002", "7.000020000001"),
    }
    titles = [(genre, rating) for genre, pair in ratings.items() for rating in pair]
    top_genres = (
        ask(catalog.top_rated_genres, **make_dump_tables(*titles))
        .orderBy("sort_position")
        .collect()
    )
    assert [row.genre for row in top_genres] == ["E", "A", "B", "C", "D"]
    assert {row.mean_rating for row in top_genres[1:]} == {7.00002}


@pytest.mark.parametrize("low, high", [("6.8", "7.2"), ("7.8", "8.2")])
def test_difference_equal_to_tolerance_is_not_flagged(ask, low, high):
    years = ("1980", "1990", "2000")
    tables = make_dump_tables(
        *(
            ("A", *rating_votes, year)
            for rating_votes in ((low, "10"), (high, "1000"))
            for year in years
        )
    )
    sweep = {
        row[0]: row[1:]
        for row in ask(catalog.robustness_threshold_sweep, **tables).collect()
    }
    assert sweep[10] == (6, 0, None, 0, False)
    assert sweep[50] == sweep[1000] == (3, 0.2, None, 0.2, False)
    assert sweep[5000] == (0, None, None, None, False) and len(sweep) == 10
    assert not any(
        row.changed_flag for row in ask(jobs.catalog_analysis, **tables).collect()
    )


def test_threshold_sweep_flags_genre_only_difference(ask):
    titles = [("A", "9", "50"), ("A", "7", "1"), ("B", "5", "50"), ("B", "7", "1")] * 30
    sweep_df = ask(catalog.robustness_threshold_sweep, **make_dump_tables(*titles))
    assert_rows_equal(
        sweep_df.filter("min_votes = 50"), [(50, 60, 0.0, 1.0, None, True)]
    )


def test_decade_top_genres_apply_tiebreakers_in_order(ask):
    groups = [
        ("A", "6", "1981", 21),
        ("B", "7", "1989", 20),
        ("C", "9", "1980", 19),
        ("A", "6", "1990", 20),
        ("B", "7", "1990", 20),
        ("b", "7", "2000", 20),
        ("B", "7", "2000", 20),
        ("A", "7", "2010", 20),
        ("B", "7", "2010", 21),
        ("Z,Z", "5", "2020", 1),
        ("A", "9", "2020", 1),
        ("A", None, "2020", 5),
    ]
    tables = make_dump_tables(
        *(
            (tag, rating, None, year)
            for tag, rating, year, n in groups
            for _ in range(n)
        )
    )
    common_rows = [(1990, "B", 20, 7.0), (2000, "B", 20, 7.0), (2010, "B", 21, 7.0)]
    by_count_df = ask(catalog.decade_top_genre_by_count, **tables)
    assert_rows_equal(
        by_count_df, [(1980, "A", 21, 6.0), *common_rows, (2020, "Z", 2, 5.0)]
    )
    assert_rows_equal(
        ask(catalog.decade_top_genre_by_rating, **tables),
        [(1980, "B", 20, 7.0), *common_rows],
    )


def test_rollup_distinguishes_null_groups_from_subtotals(ask):
    tables = make_dump_tables(
        (None, "8", "1000", "1999", "movie"),
        (None, "6", "999", None, "movie"),
        (None, None, "2000"),
    )
    assert_rows_equal(
        ask(catalog.catalog_rollup, **tables),
        [
            ("type_decade", "movie", 1990, 1, 1, 1, 8.0, 8.0),
            ("type_decade", "movie", None, 1, 1, 0, 6.0, None),
            ("type_decade", None, None, 1, 0, 1, None, None),
            ("type", "movie", None, 2, 2, 1, 7.0, 8.0),
            ("type", None, None, 1, 0, 1, None, None),
            ("decade", None, 1990, 1, 1, 1, 8.0, 8.0),
            ("decade", None, None, 2, 1, 1, 6.0, None),
            ("total", None, None, 3, 2, 2, 7.0, 8.0),
        ],
    )


def test_duplicate_ids_cause_join_fanout_and_key_violations(ask):
    text_fields = dict.fromkeys(
        ["title_type", "primary_title", "original_title", "genres"], "x"
    )
    base_row = text_fields | dict.fromkeys(
        ["is_adult", "start_year", "end_year", "runtime_minutes"], "1"
    )
    basics = [
        base_row | {"tconst": title_id} for title_id in ("tt1", "tt2", "\\N", None)
    ]
    basics.append(base_row | {"tconst": "tt1", "genres": "", "end_year": "1.5"})
    rating = {"average_rating": "7", "num_votes": "7"}
    ratings = [
        rating | {"tconst": title_id}
        for title_id in ("tt1", "tt1", "tt1", "tt1 ", "", "")
    ]
    list_rows = [
        {"crawl_id": 12, "list_rank": rank}
        for rank in ("7", "7.0", "8", "x", "x", None, None)
    ]
    tables = {"title_basics": basics, "title_ratings": ratings, "list_rows": list_rows}
    expected_counts = {"left": (7, [0, 4, 0, 0]), "inner": (6, [0, 3, 0, 0])}
    assert_rows_equal(
        ask(quality.merge_audit, **tables),
        [
            (
                join_type,
                threshold,
                3,
                4,
                1,
                joined_count,
                dropped_count,
                joined_count - dropped_count,
            )
            for join_type, (joined_count, dropped_counts) in expected_counts.items()
            for threshold, dropped_count in enumerate(dropped_counts)
        ],
    )
    assert_rows_equal(
        ask(quality.key_violations, **tables),
        [("catalog", "tt1", 6), ("list_rows", "12/7", 2)],
    )


def test_coercion_audit_counts_missing_valid_and_invalid_values(ask):
    values = [None, "", "\\N", " 7 ", "-2", "7.5", "x", "x", " y", " y"]
    rows = [
        {"crawl_id": 1, "average_rating": value, "num_votes": value} for value in values
    ]
    audit = ask(quality.coercion_audit, title_ratings=rows, list_rows=rows).collect()
    by_column = {row[:2]: row[2:] for row in audit}
    assert by_column["title_ratings", "average_rating"] == (3, 3, 4, -2, 7.5, " y")
    assert by_column["title_ratings", "num_votes"] == (3, 2, 5, -2, 7, " y")
    assert by_column["list_rows", "num_votes"] == (2, 2, 6, -2, 7, " y")
    assert (
        by_column["title_basics", "is_adult"] == (0, 0, 0, None, None, None)
        and len(audit) == 11
    )


def test_rank_changes_compare_against_previous_non_empty_crawl(ask):
    start_hours = {3: 0, 9: 1, 1: 2, 2: 2}
    runs = [
        (crawl_id, 5, make_timestamp(hour)) for crawl_id, hour in start_hours.items()
    ]
    runs.append((4, None, make_timestamp(3)))
    rows = make_ranked_list(3, "tt1", "tt2", "tt3", "tt4") + make_ranked_list(
        1, "tt2", "tt1", "tt3", "tt5"
    )
    rows += (
        make_ranked_list(2, "tt5")
        + make_ranked_list(4, "tt1")
        + make_ranked_list(9, "no id")
    )
    assert_rows_equal(
        ask(lists.list_rank_changes, list_rows=rows, crawl_runs=runs),
        [
            (1, "tt1", 3, 2, 1, -1, "down"),
            (1, "tt2", 3, 1, 2, 1, "up"),
            (1, "tt3", 3, 3, 3, 0, "same"),
            (1, "tt4", 3, None, 4, None, "left"),
            (1, "tt5", 3, 4, None, None, "entered"),
            (2, "tt5", 1, 1, 4, 3, "up"),
            *(
                (2, f"tt{n}", 1, None, rank, None, "left")
                for rank, n in enumerate((2, 1, 3), 1)
            ),
        ],
    )


def test_leaderboard_sorts_by_list_count_wins_rank_and_id(ask):
    rows = make_ranked_list(1, "tt9", "tt1", "tt2|||9|9") + make_ranked_list(
        2, "tt10", "tt1", "tt3"
    )
    assert_rows_equal(
        ask(lists.title_list_presence, list_rows=rows),
        [
            ("tt1", 2, 0, 2, 1, 2.0, 1),
            ("tt2", 1, 1, 3, 1, 3.0, 2),
            ("tt10", 1, 0, 1, 2, 1.0, 3),
            ("tt9", 1, 0, 1, 1, 1.0, 4),
            ("tt3", 1, 0, 3, 2, 3.0, 5),
        ],
    )


def test_consensus_score_boosts_title_that_outranks_top_title_of_another_list(ask):
    # Each iteration halves the distance of the two list strengths from 1/4 and -1/4.
    strength = (1 - 2**-9) / 4
    scores_df = ask(
        lists.list_consensus_scores,
        list_rows=make_ranked_list(1, "tt1", "tt2") + make_ranked_list(2, "tt2", "tt3"),
    )
    assert_rows_equal(
        scores_df,
        [("tt1", 1, 1 + strength), ("tt2", 2, 0.75), ("tt3", 1, 0.5 - strength)],
    )


def test_reconciliation_does_not_count_missing_values_as_conflicts(ask):
    tables = make_dump_tables(
        ("A,B", "7", None, "1990"),
        ("A", "8", None, "1990"),
        ("Unknown", None, None, None),
    )
    rows = make_ranked_list(
        1, "tt1|B, A,A|1991|7.5||90", "tt2|a|1990|6.5", "tt3|A|1990|5", "tt4|A"
    )
    reconciled_df = ask(
        quality.list_catalog_reconcile,
        list_rows=rows + make_ranked_list(2, "tt1"),
        **tables,
    )
    assert_rows_equal(
        reconciled_df, [(1, 4, 1, 1, 0, 1, 1.0), (2, 1, 0, 0, 0, 0, None)]
    )


def test_hotspots_break_ties_by_rating_then_name(ask):
    rows = make_ranked_list(
        1, "tt1|A,A,A|1980|9", "tt2|B|1980", "tt3|B|1989", "tt4|A|1990", "tt5|B|1990|1"
    )
    rows += make_ranked_list(
        2, "tt1|b,B|2000|7", "tt2|A|2000|6", "tt3|C||9", "tt4|Unknown|2010|9"
    )
    assert_rows_equal(
        ask(lists.cohort_decade_genre_hotspots, list_rows=rows),
        [
            (1, 1980, "B", 2, None, 1),
            (1, 1990, "B", 1, 1.0, 2),
            (2, 2000, "B", 1, 7.0, 1),
        ],
    )


def test_trends_cover_top_six_genres_across_decades_from_all_genres(ask):
    rows = make_ranked_list(
        1, "tt1|A,B,C,D,E,Z|1990", "tt2|Z|1995", "tt3|F|2000", "tt4|F", "tt5||2010"
    )
    assert_rows_equal(
        ask(lists.cohort_top_genre_trends, list_rows=rows),
        [
            (1, genre, decade, rank, count)
            for rank, genre in enumerate("ZABCDE", 1)
            for decade, count in ((1990, 1 + (genre == "Z")), (2000, 0))
        ],
    )


def test_long_profile_omits_runtime_rows_for_cohorts_without_runtimes(ask):
    rows = make_ranked_list(1, "tt1|||9|90", "tt2|||5|10|100") + make_ranked_list(
        2, "tt1"
    )
    assert_rows_equal(
        ask(lists.cohort_core_profile_long, list_rows=rows),
        [
            (1, "core_winners", "averageRating", 9.0),
            (1, "core_winners", "numVotes", 90.0),
            (1, "core_winners", "runtimeMinutes", None),
            (1, "others", "averageRating", 5.0),
            (1, "others", "numVotes", 10.0),
            (1, "others", "runtimeMinutes", 100.0),
            (2, "others", "averageRating", None),
            (2, "others", "numVotes", None),
        ],
    )


def test_search_coverage_uses_crawl_rating_range(ask):
    tables = make_dump_tables(
        (None, "8", "5"), (None, "10", "9"), (None, "9", None), (None, "7.9", "9"), ()
    )
    rating_ranges = {
        2: (7.9, float("nan")),
        3: (9.0, 8.0),
        4: (9.0, 9.0),
        5: (9.0, None),
    }
    runs = [
        {"crawl_id": crawl_id, "min_rating": min_rating, "max_rating": max_rating}
        for crawl_id, (min_rating, max_rating) in rating_ranges.items()
    ]
    rows = (
        make_ranked_list(1, "tt2|||7", "tt4|||8", "tt5")
        + make_ranked_list(2, "tt1")
        + make_ranked_list(3, "tt1|||8.5")
    )
    rows += make_ranked_list(4, "tt3") + make_ranked_list(5, "tt2")
    assert_rows_equal(
        ask(lists.list_search_coverage, list_rows=rows, crawl_runs=runs, **tables),
        [
            (1, 3, 1, 3, 1, 1 / 3, "tt1"),
            (2, 1, 0, 4, 1, 0.25, "tt2"),
            (3, 1, 1, 0, 0, None, None),
            (4, 1, 0, 1, 1, 1.0, None),
            (5, 1, 0, 2, 1, 0.5, "tt3"),
        ],
    )


def test_rating_history_creates_new_version_on_each_change(ask):
    readings = [
        (1, "7.0", 0),
        (2, "7", 1),
        (3, "9", 2),
        (4, "8", 2),
        (5, "x", 3),
        (6, "7", 4),
    ]
    rows = [
        (update_id, "tt1", rating, "10", make_timestamp(hour), make_timestamp(9 - hour))
        for update_id, rating, hour in readings
    ]
    assert_rows_equal(
        ask(updates.rating_history, rating_updates=rows * 2),
        [
            ("tt1", 1, 7.0, 10, make_timestamp(0), make_timestamp(2), 2),
            ("tt1", 2, 8.0, 10, make_timestamp(2), make_timestamp(4), 1),
            ("tt1", 3, 7.0, 10, make_timestamp(4), None, 1),
        ],
    )


def test_crawl_health_counts_deduplicated_pages_per_hourly_window(ask):
    pages = [
        (
            1,
            1,
            make_timestamp(0),
            None,
            make_search_response(["tt1", "no id"], more=False),
        ),
        (1, 2, make_timestamp(0.99), None, make_search_response(["tt2", "tt2"])),
        (2, 1, make_timestamp(0.5), None, '{"errors": []}'),
        (2, 2, make_timestamp(1), None, None),
    ]
    health_df = ask(streams.stream_crawl_health, api_pages=pages * 2)
    assert_rows_equal(
        health_df,
        [(make_timestamp(0), 3, 2, 1, 3, 1), (make_timestamp(1), 1, 1, 1, 0, 0)],
    )


def test_builds_crawl_fetch_summary_and_next_page_request(ask):
    pages = [
        (
            crawl_id,
            3,
            make_timestamp(0),
            None,
            make_search_response(["tt1"], "c&1", crawl_id != 3),
        )
        for crawl_id in (1, 2, 3)
    ]
    runs = [
        {
            "crawl_id": 1,
            "start_url": "http://a.example/x?operationName=Find",
            "page_size": 7,
        },
        {"crawl_id": 2, "start_url": "no url", "row_limit": 1},
    ]
    request_defaults = ("https://api.titles.example/", "AdvancedTitleSearch", "default")
    assert_rows_equal(
        ask(crawls.crawl_fetch_summary, api_pages=pages, crawl_runs=runs),
        [
            (
                1,
                "http://a.example/x",
                "Find",
                "default",
                True,
                7,
                1000,
                1,
                1,
                1,
                "unfinished",
            ),
            (2, None, None, None, True, 50, 1, 1, 1, 1, "limit"),
            (3, *request_defaults, False, 50, 1000, 1, 1, 1, "last_page"),
        ],
    )
    [request] = ask(
        crawls.crawl_next_requests, api_pages=pages, crawl_runs=runs
    ).collect()
    endpoint, _, query_string = request.request_url.partition("?")
    assert (request.crawl_id, request.next_page_no, endpoint) == (
        1,
        4,
        "http://a.example/x",
    )
    assert json.loads(dict(parse_qsl(query_string))["variables"]) == {
        "first": 7,
        "after": "c&1",
    }


def test_parses_and_validates_deeply_nested_json(ask):
    def nest_json(inner, depth):
        return '{"a":[' * depth + inner + "]}" * depth

    payload = '{"data":' + nest_json(make_search_response(["tt1"]), 6_000) + "}"
    pages = [
        (1, n, make_timestamp(0), None, text)
        for n, text in enumerate([payload, payload[:-1], payload + "]"])
    ]
    connections_df = ask(crawls.page_connections, api_pages=pages).select(
        "page_no", "status", "edge_count"
    )
    assert_rows_equal(
        connections_df,
        [(0, "found", 1), (1, "unreadable", None), (2, "unreadable", None)],
    )

    valid_fragments = ['"]\\"{"', "-1.5e3, true, {}, [ ]"]
    invalid_fragments = ["01", "1,", "{1:2}", "NaN", '"\\x"', "1 2", "\x02"]
    extensions = (
        '{"x":'
        + nest_json("1", 750)
        + ',"persistedQuery":{"y":[[1]],"sha256Hash":"h]"}}'
    )
    url = f"http://a/?extensions={extensions}&variables="
    runs = [
        {"crawl_id": n, "start_url": url + nest_json(inner, 750)}
        for n, inner in enumerate(valid_fragments + invalid_fragments)
    ]
    parsed_df = ask(crawls.request_url_parse, crawl_runs=runs).select(
        "crawl_id", "is_valid", "query_hash"
    )
    assert_rows_equal(
        parsed_df, [(n, n < 2, "h]" if n < 2 else None) for n in range(len(runs))]
    )
