"""Read ranked lists staged as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.operators.cleaning import require_columns
from reelmart.schemas import CRAWL_ID_FIELD, FILE_HEADERS, LINE_NUMBER_FIELD
from reelmart.sources.filesystem import require_path
from reelmart.sources.text_files import scan_csv, with_line_numbers

_LAST_NUMBER = r"([0-9]+)[^0-9]*\z"


def read_staged_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header, where ``crawl_id`` identifies each list.

    List fields are read as strings and may use either internal column names or list file headers.
    If ``line_no`` is missing, it is generated from the record order.
    """
    require_path(spark, path, "staged lists")
    df = scan_csv(spark, path)
    require_columns(df.columns, CRAWL_ID_FIELD, path)
    if "line_no" not in df.columns:
        df = with_line_numbers(df)
    typed_df = df.withColumns(
        {name: col(name).cast("bigint") for name in CRAWL_ID_FIELD | LINE_NUMBER_FIELD}
    )
    return typed_df.withColumnsRenamed(
        {header: name for name, header in FILE_HEADERS.items()}
    )


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one list per file, each with its own header, as ``crawl_id, csv_text`` rows.

    ``crawl_id`` is the last number in the file name; a name without a number raises an error.
    """
    require_path(spark, path, "staged lists")
    digits_expr = (
        f"regexp_extract(url_decode(_metadata.file_name), r'{_LAST_NUMBER}', 1)"
    )
    error_expr = "raise_error('no crawl number in the name of ' || _metadata.file_path)"
    return spark.read.text(path, wholetext=True).selectExpr(
        f"coalesce(try_cast({digits_expr} AS bigint), {error_expr}) AS crawl_id",
        "value AS csv_text",
    )
