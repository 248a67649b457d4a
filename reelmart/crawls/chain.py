"""Trace pagination cursor chains to detect retried or unreachable pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmart.crawls.pages import PAGE_KEY, deduplicate_pages, parse_pages
from reelmart.crawls.requests import parse_request_urls
from reelmart.functions.urls import extract_json_string
from reelmart.operators.forest import forest_depths
from reelmart.operators.ranking import union_by_name
from reelmart.operators.skew import split_hot_keys
from reelmart.sources.scratch import checkpoint, stores_result


def extract_cursor_links(pages: DataFrame) -> DataFrame:
    """Return each distinct page's request cursor (``asks``) and next-page cursor (``gives``).

    ``is_start`` flags pages with a valid URL and no request cursor. ``gives`` is null for a last
    page.
    """
    parsed = parse_request_urls(parse_pages(pages, detail="ids"), "request_url")
    links = parsed.withColumn(
        "asks", extract_json_string("variables_json", "$.after")
    ).selectExpr(
        *PAGE_KEY,
        "asks",
        "is_valid AND asks IS NULL AS is_start",
        "IF(NOT has_next_page, NULL, end_cursor) AS gives",
    )
    return deduplicate_pages(links)


@stores_result
def chain_depths(links: DataFrame) -> DataFrame:
    """Count the pages on the shortest path from a start page to each page; null if unreachable.

    A page is ``in_order`` if that depth equals its page number. Chains may branch, merge and
    contain cycles.

    Breadth-first search would take one pass per page of the longest crawl. Instead, each cursor is
    assigned one parent page, initially the earliest that returned it. This forms a forest, whose
    depths are cheap to compute. Cursors are then reassigned to shallower parents until convergence,
    at which point the depths are minimal. Typical crawls need no reassignment.
    """
    links = checkpoint(links)
    start_pages = links.filter("is_start").select(*PAGE_KEY)
    request_cursors = links.filter("asks IS NOT NULL").selectExpr(
        *PAGE_KEY, "asks AS cursor"
    )
    children = split_hot_keys(request_cursors, ["crawl_id", "cursor"])
    next_cursors = links.filter(
        "gives IS NOT NULL AND (is_start OR asks != gives)"
    ).selectExpr(*PAGE_KEY, "gives AS cursor")
    parents = next_cursors.groupBy("crawl_id", "cursor").agg(
        expr("min(page_no) AS parent")
    )
    while True:
        forest = union_by_name([start_pages, children.lookup(parents, "inner").rows()])
        depths = forest_depths(
            forest.selectExpr("crawl_id AS scope", "page_no AS node", "parent")
        )
        depths = depths.toDF(*PAGE_KEY, "chain_depth")
        parents = checkpoint(_select_min_depth_parents(next_cursors, parents, depths))
        if parents.filter("switched").isEmpty():
            break
    return links.join(depths, list(PAGE_KEY), "left").selectExpr(
        *PAGE_KEY, "chain_depth", "chain_depth <=> page_no AS in_order"
    )


def _select_min_depth_parents(
    next_cursors: DataFrame, parents: DataFrame, depths: DataFrame
) -> DataFrame:
    """Select the minimum-depth parent page for each cursor, keeping the current parent on ties."""
    current = parents.selectExpr(
        "crawl_id", "cursor", "parent AS page_no", "false AS switched"
    )
    candidates = union_by_name(
        [current, next_cursors.selectExpr("*", "true AS switched")]
    )
    best = expr(
        "min(struct(chain_depth IS NULL, chain_depth, switched, page_no)) AS best"
    )
    return (
        candidates.join(depths, list(PAGE_KEY), "left")
        .groupBy("crawl_id", "cursor")
        .agg(best)
        .selectExpr("crawl_id", "cursor", "best.page_no AS parent", "best.switched")
    )
