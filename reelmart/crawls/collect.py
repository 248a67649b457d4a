"""Replay the crawler's pagination rules over the saved pages of all crawls in one batch.

A crawl consumes its pages in order, up to and including the first that has no items, has no cursor
or is marked as the last page. It keeps the first occurrence of each title, up to ``row_limit``.

These functions scan the deduplicated parsed pages and their :func:`get_crawl_bounds` output more
than once, so pass materialized DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmart.crawls.pages import (
    PARSED_PAGE_SCHEMA,
    deduplicate_pages,
    explode_page_items,
    parse_pages,
)
from reelmart.crawls.requests import DEFAULT_SEARCH, with_requests, with_settings
from reelmart.crawls.responses import Detail
from reelmart.functions.text import build_title_url
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.ranking import first_per_key
from reelmart.operators.skew import lookup_join, split_hot_keys
from reelmart.schemas import RANKED_LIST
from reelmart.sources.scratch import checkpoint

_ITEM_ORDER = ("page_no", "edge_no")


def parse_pages_for_storage(pages: DataFrame, detail: Detail = "fields") -> DataFrame:
    """Parse, deduplicate and checkpoint saved pages for reuse by the other functions."""
    return checkpoint(
        deduplicate_pages(parse_pages(pages, detail).selectExpr(*PARSED_PAGE_SCHEMA))
    )


def get_crawl_bounds(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each crawl's settings, ``first_page`` and last usable page (``last_page``)."""
    page_stop_sql = """CASE
        WHEN size(items.edge_no) = 0 THEN 'no_rows'
        WHEN end_cursor IS NULL THEN 'no_cursor'
        WHEN NOT has_next_page THEN 'last_page' END"""
    stop_filter = "FILTER (WHERE page_stop IS NOT NULL)"
    bounds = (
        parsed.withColumn("page_stop", expr(page_stop_sql))
        .groupBy("crawl_id")
        .agg(
            expr("count(*) AS pages_saved"),
            expr("min(page_no) AS first_page"),
            expr(f"coalesce(min(page_no) {stop_filter}, max(page_no)) AS last_page"),
            expr(
                f"coalesce(min_by(page_stop, page_no) {stop_filter}, 'unfinished') AS stop_reason"
            ),
            expr("max_by(end_cursor, page_no) AS newest_cursor"),
        )
    )
    return with_settings(bounds, runs)


def build_ranked_lists(parsed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Build each crawl's ranked list, with the ``page_no`` on which each title was first seen."""
    limits = bounds.select("crawl_id", "last_page", "row_limit")
    crawl_items = split_hot_keys(explode_page_items(parsed), ["crawl_id"]).lookup(
        limits, "inner"
    )
    in_bounds = crawl_items.transform(
        lambda df: df.filter("page_no <= last_page")
    ).gather()
    deduped = in_bounds.transform(
        lambda df: first_per_key(df, ["crawl_id", "tconst"], _ITEM_ORDER)
    )
    ordered = OrderedGroups.of(deduped, _ITEM_ORDER)
    ranked = ordered.row_number("list_rank").rows().filter("list_rank <= row_limit")
    return ranked.withColumn("title_url", build_title_url("tconst")).selectExpr(
        *RANKED_LIST, "page_no"
    )


def get_crawl_outcomes(bounds: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Return each crawl's title count, stop reason and the ``last_page`` that it consumed.

    ``ranked_lists`` is the output of :func:`build_ranked_lists`. ``stop_reason`` is ``no_rows``,
    ``limit``, ``no_cursor``, ``last_page``, or ``unfinished`` if the saved pages run out first.
    """
    list_stats = ranked_lists.groupBy("crawl_id").agg(
        expr("count(*) AS rows_written"), expr("max(page_no) AS last_listed_page")
    )
    return (
        bounds.join(list_stats, "crawl_id", "left")
        .fillna(0, "rows_written")
        .selectExpr(
            "crawl_id",
            "row_limit AS limit_requested",
            "pages_saved",
            "rows_written",
            "IF(rows_written >= row_limit, 'limit', stop_reason) AS stop_reason",
            "IF(rows_written >= row_limit, last_listed_page, last_page) AS last_page",
        )
    )


def audit_crawls(
    parsed: DataFrame, bounds: DataFrame, ranked_lists: DataFrame
) -> DataFrame:
    """Return :func:`get_crawl_outcomes` with a count of consumed pages instead of ``last_page``."""
    outcomes = get_crawl_outcomes(bounds, ranked_lists)
    joined = lookup_join(
        parsed.select("crawl_id", "page_no"), outcomes, ["crawl_id"], "inner"
    )
    return (
        joined.groupBy(
            "crawl_id", "limit_requested", "pages_saved", "rows_written", "stop_reason"
        )
        .agg(expr("count_if(page_no <= last_page) AS pages_fetched"))
        .selectExpr(
            "crawl_id",
            "limit_requested",
            "pages_saved",
            "pages_fetched",
            "rows_written",
            "stop_reason",
        )
    )


def summarize_fetches(audit: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join each crawl's request parameters to its :func:`audit_crawls` row."""
    request_params = with_requests(bounds).select(
        "crawl_id",
        "endpoint",
        "operation_name",
        "query_hash",
        "uses_start_url",
        "page_size",
    )
    return request_params.join(audit, "crawl_id")


def sample_pages(pages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return each crawl's first saved page, without sorting or shuffling all payloads.

    There are very few distinct first page numbers, so the first semi join filters out nearly every
    page before the shuffle.
    """
    first_page_keys = bounds.selectExpr("crawl_id", "first_page AS page_no")
    page_numbers = checkpoint(first_page_keys.select("page_no").distinct())
    candidates = pages.join(page_numbers, "page_no", "semi")
    return deduplicate_pages(
        candidates.join(first_page_keys, first_page_keys.columns, "semi")
    )


def get_resume_points(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the next request's parameters for each crawl that has not met a stop condition."""
    title_ids = parsed.selectExpr("crawl_id", "explode(items.tconst) AS tconst")
    counts = title_ids.groupBy("crawl_id").agg(
        expr("count(DISTINCT tconst) AS rows_written")
    )
    unfinished = get_crawl_bounds(parsed, runs).filter("stop_reason = 'unfinished'")
    return (
        unfinished.join(counts, "crawl_id")
        .filter("rows_written < row_limit")
        .selectExpr(
            "crawl_id",
            "last_page + 1 AS next_page_no",
            "newest_cursor AS after_cursor",
            "row_limit - rows_written AS rows_missing",
            "uses_start_url",
            "page_size",
            *DEFAULT_SEARCH,
        )
    )
