"""Parse raw lines from subsequent weekly basics dumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, split

from reelmart.operators.cleaning import conform_columns
from reelmart.operators.ranking import first_per_key
from reelmart.schemas import BASICS_SCHEMA, DUMP_MISSING_VALUES, DUMP_NULL, RAW_TABLES

LINE_ORDER = {"dump_date": "date", "line_id": "bigint"}
PARSED_LINE_SCHEMA = {
    "line_id": "bigint",
    "dump_date": "date",
    "status": "string",
} | BASICS_SCHEMA
QUARANTINED_LINE_SCHEMA = {**RAW_TABLES["basics_lines"], "reason": "string"}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``line_id``, split them into ``fields`` and assign a ``status``.

    The status is the first match among ``blank``, ``header``, ``field_count`` (not nine fields),
    ``no_id`` and ``ok``. One trailing carriage return is stripped, and quotes are treated as
    literal characters. Supports both batch and streaming DataFrames.
    """
    status_expr = f"""CASE
        WHEN fields IS NULL OR fields = array('') THEN 'blank'
        WHEN fields[0] = 'tconst' THEN 'header'
        WHEN size(fields) != {len(BASICS_SCHEMA)} THEN 'field_count'
        WHEN fields[0] IN ('', r'{DUMP_NULL}') THEN 'no_id'
        ELSE 'ok' END"""
    text_expr = (
        r"IF(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    split_lines = lines.dropDuplicates(["line_id"]).withColumn(
        "fields", split(expr(text_expr), "\t")
    )
    return split_lines.withColumn("status", expr(status_expr))


def cast_line_fields(classified_lines: DataFrame) -> DataFrame:
    """Cast the fields of ``ok`` lines to typed title columns, which are null for other lines."""
    field_exprs = (
        f"IF(status = 'ok', get(fields, {index}), NULL) AS {name}"
        for index, name in enumerate(BASICS_SCHEMA)
    )
    return conform_columns(
        classified_lines.selectExpr("*", *field_exprs),
        PARSED_LINE_SCHEMA,
        DUMP_MISSING_VALUES,
    )


def title_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the ``ok`` lines as typed title records."""
    return cast_line_fields(classified_lines.filter("status = 'ok'")).drop("status")


def get_malformed_lines(classified_lines: DataFrame) -> DataFrame:
    """Return lines with a wrong field count or missing id, with their raw text and ``reason``."""
    malformed = classified_lines.filter("status IN ('field_count', 'no_id')")
    return malformed.withColumnRenamed("status", "reason").select(
        *QUARANTINED_LINE_SCHEMA
    )


def get_latest_lines(titles: DataFrame, *keys: str) -> DataFrame:
    """Return the latest line per title, or per title and ``keys`` if given."""
    return first_per_key(titles, ["tconst", *keys], [desc(name) for name in LINE_ORDER])
