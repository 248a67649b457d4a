"""Readers and writers for the search responses and crawl settings saved by a crawler."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import RAW_TABLES, to_ddl
from reelmart.sources.filesystem import exists, require_path
from reelmart.sources.frames import create_empty_df
from reelmart.sources.text_files import write_json

SAVED_PAGE = {"crawl_id": "bigint", "page_no": "bigint", "payload": "string"}

# Gzip is not splittable, so keep archives small to parallelize reads.
_ARCHIVE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000"}
_PAGE_FILE = r"([0-9]+)/[^/0-9]*([0-9]+)\.json\z"


def read_page_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files with ``crawl_id``, ``page_no`` and ``payload`` fields."""
    require_path(spark, path, "saved pages")
    return spark.read.json(path, to_ddl(SAVED_PAGE), mode="FAILFAST")


def write_page_archives(pages: DataFrame, folder: str) -> None:
    """Write pages as gzipped JSON Lines files readable by :func:`read_page_archives`."""
    write_json(pages.select(*SAVED_PAGE), folder, **_ARCHIVE_OPTIONS)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file from paths such as ``crawl-12/page-3.json``.

    ``crawl_id`` and ``page_no`` are parsed from the numeric suffixes of the directory and file
    names; a JSON file without them raises an error. For large datasets, archives are cheaper to
    list and read.
    """
    require_path(spark, path, "saved pages")
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )

    def build_number_expr(group_index: int) -> str:
        digits_expr = (
            f"regexp_extract(_metadata.file_path, r'{_PAGE_FILE}', {group_index})"
        )
        error_expr = (
            "raise_error('no crawl and page number in ' || _metadata.file_path)"
        )
        return f"coalesce(try_cast({digits_expr} AS bigint), {error_expr})"

    return files_df.selectExpr(
        f"{build_number_expr(1)} AS crawl_id",
        f"{build_number_expr(2)} AS page_no",
        "value AS payload",
    )


def read_crawl_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``crawl_runs`` from JSON Lines. A missing path returns no rows, so crawls use defaults."""
    schema = RAW_TABLES["crawl_runs"]
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.json(path, to_ddl(schema), mode="FAILFAST")
