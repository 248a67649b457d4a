"""Incrementally update stored titles and ratings from new dumps and readings.

Each stored row records its source line or reading and is overwritten only by a newer one, so
upserts are idempotent and independent of batch order.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from reelmart.catalog.dump_lines import (
    LINE_ORDER,
    classify_lines,
    get_latest_lines,
    get_malformed_lines,
    title_lines,
    cast_line_fields,
)
from reelmart.operators.cleaning import conform_columns
from reelmart.operators.ranking import union_by_name
from reelmart.ratings.readings import READING_SCHEMA, READING_ORDER, get_latest_readings
from reelmart.schemas import CATALOG_SCHEMA
from reelmart.sources.keyed_table import KeyedTable
from reelmart.sources.scratch import checkpoint, checkpoint_scope


def ingest_dump_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write valid lines to ``titles`` and malformed lines to ``quarantine``, under a new folder.

    Returns every distinct line with its status.
    """
    classified = checkpoint(classify_lines(lines))
    title_lines(classified).write.parquet(f"{folder}/titles")
    get_malformed_lines(classified).write.parquet(f"{folder}/quarantine")
    return cast_line_fields(classified)


def open_title_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table of current titles."""
    return KeyedTable(spark, path, CATALOG_SCHEMA | LINE_ORDER, ["tconst"])


def open_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table of current ratings."""
    return KeyedTable(spark, path, READING_SCHEMA, ["tconst"])


def initialize_table(table: KeyedTable, df: DataFrame) -> None:
    """Seed a new table with one row per id. Ordering columns are null, so any update is newer."""
    table.create(conform_columns(df, table.schema, missing=()))


def filter_newer_than_stored(
    batch: DataFrame, stored: DataFrame, order_cols: Iterable[str]
) -> DataFrame:
    """Filter a batch with one row per id to new ids and rows newer than their stored version."""
    sequence_expr = f"struct({', '.join(order_cols)})"
    stored_sequences = stored.selectExpr("tconst", f"{sequence_expr} AS stored_origin")
    joined = batch.join(stored_sequences, "tconst", "left")
    return joined.filter(
        f"stored_origin IS NULL OR {sequence_expr} > stored_origin"
    ).drop("stored_origin")


def upsert_dump_lines(table: KeyedTable, lines: DataFrame, ratings: DataFrame) -> None:
    """Upsert the latest line for each title. Nulls also overwrite stored values.

    ``lines`` are typed title lines. Rating and votes come from ``ratings``, one row per id.
    """
    with checkpoint_scope(table.spark):
        batch = checkpoint(get_latest_lines(lines))
        ids = batch.select("tconst")
        newer_lines = filter_newer_than_stored(
            batch, table.read_matching(ids), LINE_ORDER
        )
        enriched = newer_lines.join(
            ratings.join(ids, "tconst", "left_semi"), "tconst", "left"
        )
        table.upsert(enriched, table.next_version())


def upsert_readings(table: KeyedTable, readings: DataFrame) -> None:
    """Upsert the latest reading for each title, even if its vote count decreases."""
    with checkpoint_scope(table.spark):
        batch = checkpoint(get_latest_readings(readings))
        newer_readings = filter_newer_than_stored(
            batch, table.read_matching(batch.select("tconst")), READING_ORDER
        )
        table.upsert(newer_readings, table.next_version())


def classify_changes(
    table: KeyedTable, compare_cols: Iterable[str], source_id_col: str
) -> DataFrame:
    """Return the table with a ``change_type``: ``inserted``, ``updated`` or ``unchanged``.

    A row is updated if any of ``compare_cols`` differs from the initial snapshot. Rows with a null
    ``source_id_col`` were never upserted and are not compared.
    """
    current = table.read()
    values_expr = f"struct({', '.join(compare_cols)})"
    upserted = current.filter(isnotnull(source_id_col))
    baseline = table.read_matching(upserted.select("tconst"), before=1)
    joined = upserted.join(
        baseline.selectExpr("tconst", f"{values_expr} AS was"), "tconst", "left"
    )
    change_type_expr = f"""CASE
        WHEN was IS NULL THEN 'inserted' WHEN was = {values_expr} THEN 'unchanged' ELSE 'updated' END"""
    return union_by_name(
        [
            joined.selectExpr(*table.schema, f"{change_type_expr} AS change_type"),
            current.filter(isnull(source_id_col)).selectExpr(
                "*", "'unchanged' AS change_type"
            ),
        ]
    )
