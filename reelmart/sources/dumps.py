"""Read and write TSV title dumps: plain or gzipped, as one file or part files with headers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.cleaning import require_columns
from reelmart.schemas import DUMP_NULL, FILE_HEADERS, string_schema, to_ddl, quoted
from reelmart.sources.filesystem import require_path
from reelmart.sources.text_files import with_line_numbers

# Dumps are unquoted, so quotes and backslashes in titles are literal. Spark always uses a quote
# character, so set it to a Unicode noncharacter that should never appear in the data.
_NONCHARACTER = "\ufdd0"
_TSV_DIALECT = {
    "sep": "\t",
    "header": True,
    "quote": _NONCHARACTER,
    "escape": _NONCHARACTER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_dump(
    spark: SparkSession,
    path: str,
    columns: Iterable[str],
    null_token: str = DUMP_NULL,
    quote: str = _NONCHARACTER,
) -> DataFrame:
    """Read ``columns`` as strings and add a ``line_no`` that increases in dump order.

    Columns are matched by header name, and extra columns are ignored. A missing file, a missing
    column or mismatched headers across part files raise an error. Gzip is not splittable, so large
    dumps should be delivered as multiple part files. Pass ``quote`` only for quoted files.
    """
    require_path(spark, path, "dump")
    options = _TSV_DIALECT | {"quote": quote, "escape": quote, "nullValue": null_token}
    source_columns = spark.read.csv(path, **options).columns
    headers = {name: FILE_HEADERS.get(name, name) for name in columns}
    require_columns(source_columns, headers.values(), path)
    lines_df = spark.read.csv(
        path, to_ddl(string_schema(source_columns)), enforceSchema=False, **options
    )
    select_exprs = (f"{quoted(header)} AS {name}" for name, header in headers.items())
    return with_line_numbers(lines_df).selectExpr("line_no", *select_exprs)


def write_dump(raw: DataFrame, folder: str) -> None:
    """Write raw rows in ``line_no`` order as gzipped part files readable by :func:`read_dump`."""
    lines_df = raw.orderBy("line_no").drop("line_no").withColumnsRenamed(FILE_HEADERS)
    lines_df.write.csv(
        folder,
        compression="gzip",
        nullValue=DUMP_NULL,
        emptyValue=DUMP_NULL,
        **_TSV_DIALECT,
    )
