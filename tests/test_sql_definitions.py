"""Check that each query with a SQL definition matches the DuckDB result for that SQL."""

import inspect

import pytest

from reelmart.queries import catalog, crawls, jobs, lists, quality, streams, updates
from reelmart.queries.definitions import has_sql, build_sql, with_dependencies
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, data_dir, run_sql, write_raw_tables


def collect_query_params(*modules):
    return [
        pytest.param(query, id=name)
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and has_sql(name)
    ]


def assert_query_matches_sql(spark, query, folder):
    assert_matches_sql(
        query(spark, folder).drop("export_path"), folder, build_sql(query.__name__)
    )


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query", collect_query_params(catalog, quality, crawls, lists, jobs)
)
def test_matches_sql_on_sample_tables(spark, query):
    assert_query_matches_sql(spark, query, data_dir("sf0.01"))


@pytest.mark.parametrize(
    "query", collect_query_params(catalog, quality, crawls, lists, updates, streams)
)
def test_matches_sql_on_edge_case_tables_with_hot_keys(
    spark, hot_keys, odd_tables, query
):
    assert_query_matches_sql(spark, query, odd_tables)


@pytest.mark.parametrize(
    "query",
    [
        catalog.subset_comparison,
        catalog.catalog_rollup,
        catalog.runtime_bin_summary,
        catalog.votes_bin_compare,
        catalog.robustness_threshold_sweep,
        quality.dump_profile,
        quality.coercion_audit,
        quality.merge_audit,
        crawls.crawl_cursor_chain,
        lists.list_search_coverage,
        jobs.catalog_analysis,
        jobs.mart_reconcile,
        jobs.run_all_stages,
        updates.decade_mart_refresh,
        streams.stream_daily_ratings,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_tables, query):
    assert_query_matches_sql(spark, query, empty_tables)


@pytest.mark.parametrize(
    "query",
    [
        jobs.catalog_clean_merge,
        jobs.crawl_collect,
        jobs.list_clean,
        jobs.mart_reconcile,
    ],
)
def test_file_round_trip_preserves_edge_case_values(spark, odd_tables, query):
    assert_query_matches_sql(spark, query, odd_tables)


def test_manifest_row_counts_match_sql_definitions(spark):
    folder = data_dir("sf0.001")
    rows = jobs.run_manifest(spark, folder).collect()
    assert len(rows) == 20
    assert (
        len({(row.dataset, row.path) for row in rows})
        == len({row.path for row in rows})
        == 17
    )
    fixed_counts = {
        "preview": 5,
        "profile": None,
        "sample_pages": None,
        "schema_hints": None,
    }
    query_by_dataset = {
        "catalog": "catalog_clean_merge",
        "staged_lists": "crawl_collect",
        "cleaned_lists": "list_clean",
        "recommendations": "cohort_analysis_enriched",
    }
    count_exprs = (
        f'(SELECT count(*) FROM {query_by_dataset.get(name, name)}) AS "{name}"'
        for name in {row.dataset for row in rows} - set(fixed_counts)
    )
    dependency_overrides = (
        "-- read staged_rows as collected_rows\n-- read cohorts as cohort_enrich\n"
    )
    datasets, [row_counts] = run_sql(
        folder,
        with_dependencies(f"{dependency_overrides}SELECT {', '.join(count_exprs)}"),
    )
    assert {(row.dataset, row.row_count) for row in rows} == {
        *fixed_counts.items(),
        *zip(datasets, row_counts),
    }
