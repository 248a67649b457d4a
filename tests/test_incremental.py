"""Tests for incremental and streaming jobs with replayed input, late data and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.catalog.merge import deduplicate_basics, deduplicate_ratings
from reelmart.lists.cleaning import clean_lists, stage_list_files
from reelmart.operators.batches import split_by_arrival
from reelmart.plans import updates
from reelmart.plans.append import append_dumps
from reelmart.plans.decade_versions import refresh_decade_mart
from reelmart.plans.load import TITLES
from reelmart.plans.workspace import Workspace
from reelmart.queries.definitions import build_sql
from reelmart.queries.inputs import Inputs
from reelmart.queries.streams import stream_list_clean
from reelmart.schemas import CATALOG_SCHEMA, RATINGS_SCHEMA
from reelmart.sources.keyed_table import KeyedTable
from reelmart.streaming.crawls import CrawlCollector
from reelmart.streaming.dumps import DumpIngester
from reelmart.streaming.ratings import DailyRatings, GenreMart
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    make_date,
    make_timestamp,
    create_raw_df,
    make_search_response,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(spark, write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3))


def test_late_and_replayed_dumps_do_not_overwrite_newer_rows(spark, inputs, tmp_path):
    table = updates.open_title_table(spark, str(tmp_path))
    lines_df = inputs.title_lines()
    newer_df = lines_df.filter(lines_df.dump_date > make_date(1))
    older_df = lines_df.filter(lines_df.dump_date <= make_date(8))
    for batch_df in (newer_df, older_df):
        updates.initialize_table(table, inputs.titles())
        updates.upsert_dump_lines(
            table, batch_df, deduplicate_ratings(inputs.ratings())
        )
    changes_df = updates.classify_changes(table, CATALOG_SCHEMA, "line_id").select(
        *CATALOG_SCHEMA, "change_type"
    )
    assert_matches_sql(changes_df, inputs.data_dir, build_sql("catalog_upsert"))


def test_replayed_readings_write_no_data_files(spark, inputs, tmp_path):
    table = updates.open_ratings_table(spark, str(tmp_path))
    updates.initialize_table(table, deduplicate_ratings(inputs.ratings()))
    updates.upsert_readings(table, inputs.readings())
    updates.upsert_readings(table, inputs.readings().filter("update_id < 150"))
    assert table.next_version() == 3 and not list(
        tmp_path.glob("changes=2/**/*.parquet")
    )
    changes_df = updates.classify_changes(table, RATINGS_SCHEMA, "update_id").drop(
        "update_id"
    )
    assert_matches_sql(changes_df, inputs.data_dir, build_sql("ratings_upsert"))


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic dump lines, three of which are deliberately malformed.
    raw_lines = [
        "tt1" + "\tx" * 8 + "\r",
        "tt2\tcut",
        "\\N" + "\t" * 8,
        "tconst\theader",
        "",
    ]
    lines_df = create_raw_df(
        spark,
        "basics_lines",
        [(n, make_date(1), line) for n, line in enumerate(raw_lines)] * 2,
    )
    updates.ingest_dump_lines(lines_df, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "titles")).select("tconst", "genres"),
        [("tt1", "x")],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "raw_line", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(raw_lines[1], "field_count"), (raw_lines[2], "no_id")]
    )


def test_rejected_dump_appends_no_rows_and_does_not_block_later_dumps(
    spark, inputs, tmp_path
):
    warehouse = Workspace(spark, str(tmp_path)).warehouse()
    warehouse.save(inputs.titles(), TITLES.name)
    outcomes = append_dumps(warehouse, inputs.title_lines())
    assert [outcome.dump_date for outcome in outcomes if outcome.appended] == [
        make_date(20),
        make_date(22),
    ]
    appended_df = warehouse.table(TITLES.name).exceptAll(inputs.titles())
    assert_rows_equal(
        appended_df.select("tconst", "average_rating"), [("tt60", None), ("tt61", None)]
    )
    assert warehouse.table(TITLES.name).count() == outcomes[-1].table_rows


def test_refreshing_a_date_replaces_only_its_version(inputs, tmp_path):
    path = str(tmp_path / "mart")
    lines_df = inputs.title_lines()
    basics_df = deduplicate_basics(inputs.basics())
    ratings_df = deduplicate_ratings(inputs.ratings())
    initial_rows = refresh_decade_mart(path, basics_df, ratings_df, lines_df).collect()
    assert_rows_equal(
        refresh_decade_mart(path, basics_df, ratings_df, lines_df, [make_date(8)]),
        initial_rows,
    )
    refreshed_df = refresh_decade_mart(
        path, basics_df, ratings_df.filter("false"), lines_df, [make_date(8)]
    )
    assert_rows_equal(
        refreshed_df, [row for row in initial_rows if row.dump_date != make_date(8)]
    )


@pytest.mark.parametrize(
    "name, make_job, arrival",
    [
        (
            "stream_daily_ratings",
            lambda inputs, path: DailyRatings(inputs.spark, path),
            "received_at",
        ),
        (
            "stream_dump_ingest",
            lambda inputs, path: DumpIngester(inputs.spark, path),
            "dump_date",
        ),
        (
            "stream_genre_mart",
            lambda inputs, path: GenreMart(inputs.spark, path, inputs.titles()),
            "received_at",
        ),
    ],
)
def test_stream_recovers_from_post_write_failure_without_loss_or_duplicates(
    inputs, tmp_path, monkeypatch, name, make_job, arrival
):
    def fail_after_upsert(self, df, version):
        original_upsert(self, df, version)
        if not self.path.endswith("quarantine"):
            raise OSError("power lost")

    original_upsert = KeyedTable.upsert
    job = make_job(inputs, str(tmp_path))
    raw_df = inputs.raw(job.raw_table)
    job.backfill(split_by_arrival(raw_df, arrival, 2)[1:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power lost"
    ):
        patch.setattr(KeyedTable, "upsert", fail_after_upsert)
        job.backfill([raw_df])

    restarted_job = make_job(inputs, str(tmp_path))
    restarted_job.catch_up(f"{tmp_path}/inbox")
    assert_matches_sql(
        restarted_job.result().drop("line_id"), inputs.data_dir, build_sql(name)
    )


def test_late_pages_update_ranks_and_retract_titles(spark, tmp_path):
    def ingest_page(page_no, payload):
        page_df = create_raw_df(
            spark, "api_pages", [(1, page_no, make_timestamp(0), None, payload)] * 2
        )
        return [
            row.tconst for row in job.backfill([page_df]).orderBy("list_rank").collect()
        ]

    job = CrawlCollector(spark, str(tmp_path), create_raw_df(spark, "crawl_runs", []))
    assert ingest_page(3, make_search_response(["tt5", "tt1", "tt6"])) == [
        "tt5",
        "tt1",
        "tt6",
    ]
    assert ingest_page(1, make_search_response(["tt1", "tt2"])) == [
        "tt1",
        "tt2",
        "tt5",
        "tt6",
    ]
    assert ingest_page(2, make_search_response(["tt3"], more=False)) == [
        "tt1",
        "tt2",
        "tt3",
    ]


def test_skips_pages_after_crawl_end_or_row_limit(spark, tmp_path):
    def ingest_pages(page_no, has_next_by_crawl):
        pages = [
            (
                crawl_id,
                page_no,
                make_timestamp(0),
                None,
                make_search_response(["tt1"], more=has_next_by_crawl[crawl_id]),
            )
            for crawl_id in has_next_by_crawl
        ]
        return job.backfill([create_raw_df(spark, "api_pages", pages)]).select(
            "crawl_id", "page_no"
        )

    runs_df = create_raw_df(spark, "crawl_runs", [{"crawl_id": 1, "row_limit": 1}])
    job = CrawlCollector(spark, str(tmp_path), runs_df)
    assert_rows_equal(ingest_pages(2, {1: True, 2: False}), [(1, 2), (2, 2)])
    assert_rows_equal(ingest_pages(3, {1: True, 2: True}), [(1, 2), (2, 2)])
    assert job.pages.next_version() == job.lists.next_version() == 2


def test_uses_rocksdb_state_store_regardless_of_session_config(spark, inputs, tmp_path):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    inbox_path = str(tmp_path / "inbox")
    inputs.raw("basics_lines").write.parquet(inbox_path)
    DumpIngester(spark, str(tmp_path)).catch_up(inbox_path)
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(config_key)


def test_streaming_list_cleaning_matches_batch(spark):
    files_df = Inputs(spark, data_dir("sf0.01")).raw("list_files")
    assert_rows_equal(
        stream_list_clean(spark, data_dir("sf0.01")),
        clean_lists(stage_list_files(files_df)),
    )
