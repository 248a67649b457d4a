"""Queries on the saved search pages and the crawls that fetched them."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.crawls import chain, collect, pages
from reelmart.crawls.pages import PAGE_KEY
from reelmart.crawls.requests import build_next_requests, parse_request_urls
from reelmart.crawls.responses import Detail
from reelmart.schemas import TITLE_FIELDS
from reelmart.sources.raw_tables import read_raw_table
from reelmart.sources.scratch import checkpoint, new_scratch_path
from reelmart.sources.text_files import write_json


def _read_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "api_pages")


def _read_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "crawl_runs")


def _load_page_items(spark: SparkSession, data_dir: str, detail: Detail) -> DataFrame:
    parsed_df = pages.parse_pages(_read_saved_pages(spark, data_dir), detail)
    return pages.explode_page_items(pages.deduplicate_pages(parsed_df))


def _build_audit_and_ends(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    parsed_df = collect.parse_pages_for_storage(
        _read_saved_pages(spark, data_dir), "ids"
    )
    bounds_df = checkpoint(
        collect.get_crawl_bounds(parsed_df, _read_crawl_runs(spark, data_dir))
    )
    return (
        collect.audit_crawls(
            parsed_df, bounds_df, collect.build_ranked_lists(parsed_df, bounds_df)
        ),
        bounds_df,
    )


def page_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path to each response's result list, or the reason it is missing."""
    return pages.extract_page_connections(_read_saved_pages(spark, data_dir))


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's valid items with their title ID and the page's pagination state."""
    columns = ("edge_no", "tconst", "item_cursor", "end_cursor", "has_next_page")
    return _load_page_items(spark, data_dir, "ids").selectExpr(*PAGE_KEY, *columns)


def page_title_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight typed title fields from each item."""
    return _load_page_items(spark, data_dir, "fields").selectExpr(
        *PAGE_KEY, "edge_no", *TITLE_FIELDS
    )


def page_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all title IDs from the responses, including related and parent titles."""
    return pages.page_title_ids(_read_saved_pages(spark, data_dir))


def page_key_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema of the API's title nodes and when each field was first and last seen."""
    return pages.page_key_paths(_read_saved_pages(spark, data_dir))


def page_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first error or notice value from each response that has one."""
    return pages.page_first_value(_read_saved_pages(spark, data_dir))


def request_url_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each crawl's start URL into its endpoint, operation, variables and query hash."""
    urls_df = (
        _read_crawl_runs(spark, data_dir)
        .filter("start_url != ''")
        .select("crawl_id", "start_url")
    )
    return parse_request_urls(urls_df, "start_url")


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pages used, number of titles collected and stop reason per crawl."""
    return _build_audit_and_ends(spark, data_dir)[0]


def crawl_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON summary of each crawl's request and results, then read it back."""
    summary_df = collect.summarize_fetches(*_build_audit_and_ends(spark, data_dir))
    output_dir = new_scratch_path(spark, "fetch-summaries")
    write_json(summary_df, output_dir)
    return spark.read.json(output_dir, summary_df.schema)


def crawl_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume point of each interrupted crawl."""
    parsed_df = collect.parse_pages_for_storage(
        _read_saved_pages(spark, data_dir), "ids"
    )
    return collect.get_resume_points(parsed_df, _read_crawl_runs(spark, data_dir))


def crawl_cursor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's depth in the cursor chain to identify retried and orphaned pages."""
    return chain.chain_depths(
        chain.extract_cursor_links(_read_saved_pages(spark, data_dir))
    )


def crawl_next_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL needed to resume each interrupted crawl."""
    return build_next_requests(
        crawl_resume_points(spark, data_dir), _read_crawl_runs(spark, data_dir)
    )


def crawl_schema_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key paths of the first item that each crawl received."""
    return pages.schema_hints(pages.get_first_pages(_read_saved_pages(spark, data_dir)))
