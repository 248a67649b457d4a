"""Queries that backfill a streaming job from a raw table and return its final table.

The raw table is replayed in several micro-batches, in backfill order (newest first). The job stops
and restarts between batches.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog.merge import deduplicate_ratings
from reelmart.operators.batches import split_by_arrival
from reelmart.queries.inputs import Inputs
from reelmart.sources.scratch import new_scratch_path
from reelmart.streaming.crawls import CrawlCollector, CrawlHealthMonitor
from reelmart.streaming.dumps import DumpIngester
from reelmart.streaming.job import StreamJob
from reelmart.streaming.lists import ListCleaner
from reelmart.streaming.ratings import DailyRatings, GenreMart, HighConfidenceEntries

_MICRO_BATCH_COUNT = 3
_ARRIVAL_COLUMNS = {
    "api_pages": "fetched_at",
    "basics_lines": "dump_date",
    "list_files": "landed_at",
    "rating_updates": "received_at",
}


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    raw_df = Inputs(job.spark, data_dir).raw(job.raw_table)
    batches = split_by_arrival(
        raw_df, _ARRIVAL_COLUMNS[job.raw_table], _MICRO_BATCH_COUNT
    )
    return job.backfill(reversed(batches))


def stream_crawl_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each crawl's ranked list as its pages arrive."""
    runs_df = Inputs(spark, data_dir).raw("crawl_runs")
    lists_df = _backfill(
        CrawlCollector(spark, new_scratch_path(spark, "stream"), runs_df), data_dir
    )
    return lists_df.selectExpr(
        "crawl_id",
        "list_rank",
        "tconst",
        "page_no",
        "title",
        "average_rating",
        "num_votes",
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of pages, failed responses and invalid edges from the search API."""
    return _backfill(
        CrawlHealthMonitor(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and clean each staged CSV list as it arrives."""
    return _backfill(ListCleaner(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the later dumps and return the latest version of each title."""
    return _backfill(
        DumpIngester(spark, new_scratch_path(spark, "stream")), data_dir
    ).drop("line_id")


def stream_genre_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre mart and its high-confidence counterpart from each title's latest reading."""
    titles_df = Inputs(spark, data_dir).titles()
    return _backfill(
        GenreMart(spark, new_scratch_path(spark, "stream"), titles_df), data_dir
    )


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day rating and vote count per title and day."""
    return _backfill(DailyRatings(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_hc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each title first reaches the high-confidence vote threshold."""
    ratings_df = deduplicate_ratings(Inputs(spark, data_dir).ratings())
    return _backfill(
        HighConfidenceEntries(spark, new_scratch_path(spark, "stream"), ratings_df),
        data_dir,
    )
