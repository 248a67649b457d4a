"""Tests for shuffle counts and storage formats. All data is synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.crawls import collect
from reelmart.lists.cleaning import clean_lists
from reelmart.plans import layout, load
from reelmart.plans.cohort_job import analyze_cohorts
from reelmart.plans.manifest import trace_run
from reelmart.plans.workspace import Workspace
from reelmart.sources import saved_pages
from tests import support


def shuffles(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def create_cleaned_lists(spark):
    fields = ("Title", "Movie", "1999", "90", "Drama,War", "7.5", "100")
    rows = [
        (crawl_id, n, str(n), f"tt{n}", *fields)
        for crawl_id in (1, 2)
        for n in range(3)
    ]
    return clean_lists(support.create_raw_df(spark, "list_rows", rows))


@pytest.fixture(scope="module")
def analyzed(spark, tmp_path_factory):
    class ShuffleCountingWorkspace(Workspace):
        shuffles = {}

        def write(self, dataset, df):
            self.shuffles[dataset.folder] = shuffles(df)
            return super().write(dataset, df)

    workspace = ShuffleCountingWorkspace(spark, str(tmp_path_factory.mktemp("cohorts")))
    workspace.store(layout.CLEANED_LISTS, create_cleaned_lists(spark))
    analyze_cohorts(workspace)
    return workspace


def test_cleaning_shuffles_unskewed_lists_once(spark):
    assert shuffles(create_cleaned_lists(spark)) == 1


def test_aggregating_unskewed_lists_does_not_shuffle(spark, analyzed):
    marts = [
        layout.DECADE_RATING,
        layout.RUNTIME_BINS,
        layout.GENRE_STRUCTURE,
        layout.DECADE_GENRE_HOTSPOTS,
        layout.TOP_GENRE_TRENDS,
    ]
    assert [analyzed.shuffles[mart.folder] for mart in marts] == [0] * len(marts)
    assert spark.sql("SHOW TABLES LIKE 'reelmart_checkpoint*'").isEmpty()


def test_cohorts_are_stored_as_gzipped_csv_and_counted_in_run_trace(analyzed):
    part_files = Path(analyzed.path(layout.COHORTS.folder)).glob("*.csv.gz")
    lines = [
        line
        for part_file in part_files
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ]
    assert lines[0].decode().split(",") == list(layout.COHORTS.schema)
    assert analyzed.read(layout.COHORTS).count() == 6
    assert {usage.dataset: usage.row_count for usage in trace_run(analyzed)}[
        "cohort_enrich"
    ] == 6


def test_published_tables_use_zstd_compression(spark, tmp_path):
    Workspace(spark, str(tmp_path)).warehouse().save(spark.range(0, 9, 1, 1), "numbers")
    [part_file] = tmp_path.glob("warehouse/numbers/*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_uniqueness_check_staging_files_use_zstd_compression(analyzed, monkeypatch):
    input_files, check_unique = [], load.check_unique

    def record_input_files(warehouse, table, df, appending):
        input_files.extend(df.inputFiles())
        check_unique(warehouse, table, df, appending)

    monkeypatch.setattr(load, "check_unique", record_input_files)
    assert load.load(analyzed, "stage2", with_marts=False) == {"stage2_top1000": 6}
    assert input_files and all(path.endswith(".zstd.parquet") for path in input_files)


def test_page_archives_are_compressed_and_split_into_part_files(spark, tmp_path):
    payload = support.make_search_response(f"tt{n}" for n in range(20))
    rows = [(1, page_no, payload) for page_no in range(2500)]
    pages_df = support.create_df(
        spark, "crawl_id bigint, page_no bigint, payload string", rows
    )
    saved_pages.write_page_archives(pages_df.coalesce(1), str(tmp_path / "pages"))
    file_sizes = [
        part_file.stat().st_size for part_file in tmp_path.glob("pages/part-*")
    ]
    assert len(file_sizes) == 3 and sum(file_sizes) < len(rows) * len(payload) / 5
    support.assert_rows_equal(
        saved_pages.read_page_archives(spark, str(tmp_path / "pages")), rows
    )


def test_ranking_shuffles_unskewed_crawl_items_once(spark):
    page = (
        1,
        1,
        support.make_timestamp(1),
        None,
        support.make_search_response(["tt2", "tt1", "tt2"]),
    )
    parsed_df = collect.parse_pages_for_storage(
        support.create_raw_df(spark, "api_pages", [page])
    )
    bounds_df = support.create_df(
        spark, "crawl_id bigint, last_page bigint, row_limit bigint", [(1, 1, 9)]
    )
    lists_df = collect.build_ranked_lists(parsed_df, bounds_df.hint("broadcast"))
    assert shuffles(lists_df) == 1
    support.assert_rows_equal(
        lists_df.select("list_rank", "tconst"), [(1, "tt2"), (2, "tt1")]
    )
