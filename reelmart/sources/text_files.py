"""CSV and JSON I/O with options that preserve values and are compatible with other tools."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import Schema, to_ddl
from reelmart.sources.filesystem import SUCCESS_MARKER_OPTIONS

# Escape quotes by doubling them and preserve whitespace. By default, Spark escapes with backslashes
# and trims on write.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A line number packs the file index into the high bits and the row position into these low bits.
_POSITION_BITS = 42
# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_TASK_ROW_MASK = 2**33 - 1
# Spark may report the same file URI with either one or three slashes after the scheme.
_SCHEME = "^[^:/]+:/*"


def write_csv(
    rows: DataFrame, folder: str, mode: str = "errorifexists", **options: str
) -> None:
    """Write a directory of CSV files with headers. Nulls and empty strings both become empty fields.

    For a sorted DataFrame, reading the part files in name order preserves the row order.
    """
    writer = rows.write.options(**SUCCESS_MARKER_OPTIONS, **options)
    writer.csv(folder, mode=mode, emptyValue="", lineSep="\n", **CSV_DIALECT)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read :func:`write_csv` output, failing if a header or value does not match ``schema``."""
    return spark.read.csv(
        path,
        to_ddl(schema),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_DIALECT,
    )


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns, taking the column names from their common header."""
    return spark.read.csv(path, multiLine=True, enforceSchema=False, **CSV_DIALECT)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive ``line_no`` to a file scan, ordered by file path and line.

    The numbers are stable across retries because a retried task reads the same file splits.
    """
    file_paths = sorted({re.sub(_SCHEME, "", uri) for uri in df.inputFiles()})
    offsets = [file_index << _POSITION_BITS for file_index in range(len(file_paths))]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(file_paths, pa.string()),
                "_start": pa.array(offsets, pa.int64()),
            }
        )
    )
    position_expr = f"_metadata.file_block_start + (monotonically_increasing_id() & {_TASK_ROW_MASK})"
    file_path_expr = f"regexp_replace(_metadata.file_path, '{_SCHEME}', '')"
    with_position_df = df.selectExpr(
        "*", f"{file_path_expr} AS _file", f"{position_expr} AS _place"
    )
    numbered_df = with_position_df.join(offsets_df, "_file", "left").selectExpr(
        "_start + _place AS line_no", "*"
    )
    return numbered_df.drop("_file", "_start", "_place")


def write_json(
    rows: DataFrame, folder: str, mode: str = "errorifexists", **options: str
) -> None:
    """Write a directory of JSON Lines files, preserving null fields and non-ASCII text."""
    rows.write.options(**SUCCESS_MARKER_OPTIONS, **options).json(
        folder, mode=mode, ignoreNullFields=False
    )
