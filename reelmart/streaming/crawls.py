"""Streaming jobs that ingest saved search result pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmart.crawls.collect import (
    build_ranked_lists,
    get_crawl_bounds,
    get_crawl_outcomes,
)
from reelmart.crawls.pages import (
    PAGE_KEY,
    PARSED_PAGE_SCHEMA,
    deduplicate_pages,
    parse_pages,
)
from reelmart.operators.skew import lookup_join
from reelmart.schemas import RANKED_LIST
from reelmart.sources.scratch import checkpoint
from reelmart.streaming.job import StreamJob

_HOURLY_COUNTS = {
    "page_count": "count(page_no)",
    "crawl_count": "count_if(page_no IS NULL)",
    "failed_pages": "count_if(page_no IS NOT NULL AND failed)",
    "item_count": "sum(IF(page_no IS NULL, 0, item_count))",
    "skipped_edges": "sum(IF(page_no IS NULL, 0, skipped_edges))",
}


class CrawlCollector(StreamJob):
    """Maintains each crawl's ranked list, handling late, duplicate and out-of-order pages.

    A late page can shift all subsequent ranks or invalidate entire pages. The job therefore stores
    the parsed pages, recomputes the crawls affected by each batch, and writes only changed rows.

    A late page can only move a crawl's stop or limit earlier. Pages past that point can never
    affect the result, so they are dropped without triggering a recomputation.
    """

    raw_table = "api_pages"

    def __init__(self, spark: SparkSession, folder: str, runs: DataFrame):
        super().__init__(spark, folder)
        self.runs = runs
        self.pages = self._table("pages", PARSED_PAGE_SCHEMA, list(PAGE_KEY))
        self.lists = self._table(
            "lists", RANKED_LIST | PAGE_KEY, ["crawl_id", "list_rank"]
        )
        self.stops = self._table(
            "stops", {"crawl_id": "bigint", "last_page": "bigint"}, ["crawl_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_pages(stream_df).selectExpr(*PARSED_PAGE_SCHEMA)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        stops_df = self.stops.read_matching(
            batch_df.select("crawl_id").distinct(), before=version
        )
        in_range_df = lookup_join(batch_df, stops_df, ["crawl_id"]).filter(
            "nvl(page_no < last_page, true)"
        )
        deduplicated_df = checkpoint(deduplicate_pages(in_range_df))
        if deduplicated_df.isEmpty():
            return
        self.pages.upsert(deduplicated_df, version)
        affected_crawls_df = checkpoint(deduplicated_df.select("crawl_id").distinct())
        pages_df = checkpoint(self.pages.read_matching(affected_crawls_df))
        bounds_df = checkpoint(get_crawl_bounds(pages_df, self.runs))
        new_lists_df = checkpoint(build_ranked_lists(pages_df, bounds_df))
        stored_lists_df = self.lists.read_matching(affected_crawls_df, before=version)
        self.lists.replace_rows(stored_lists_df, new_lists_df, version)
        outcomes_df = get_crawl_outcomes(bounds_df, new_lists_df)
        self.stops.upsert(outcomes_df.filter("stop_reason != 'unfinished'"), version)

    def result(self) -> DataFrame:
        return self.lists.read()


class CrawlHealthMonitor(StreamJob):
    """Counts pages, crawls, failed responses, items and skipped edges per fetch hour."""

    raw_table = "api_pages"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {"hour_start": "timestamp_ntz"} | dict.fromkeys(
            _HOURLY_COUNTS, "bigint"
        )
        self.hours = self._table("hours", schema, ["hour_start"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Streaming queries don't support distinct counts. Instead, each page emits an extra row
        # with a null page number, and deduplication leaves one such row per crawl and hour.
        pages_and_crawls_df = parse_pages(stream_df, detail="ids").selectExpr(
            "timestampadd(HOUR, hour(fetched_at), date(fetched_at)::timestamp_ntz) AS hour_start",
            "crawl_id",
            "explode(array(page_no, NULL)) AS page_no",
            "status != 'found' AS failed",
            "size(items) AS item_count",
            "coalesce(edge_count, 0) - size(items) AS skipped_edges",
        )
        return (
            pages_and_crawls_df.dropDuplicates(["hour_start", *PAGE_KEY])
            .groupBy("hour_start")
            .agg(
                *(
                    expr(f"{agg_expr} AS {name}")
                    for name, agg_expr in _HOURLY_COUNTS.items()
                )
            )
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.hours.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.hours.read()
