"""Append later dumps to the published title table while enforcing its unique key."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, expr, lit

from reelmart.operators.cleaning import conform_columns
from reelmart.plans.load import TITLES
from reelmart.schemas import CATALOG_SCHEMA
from reelmart.sources.scratch import checkpoint, checkpoint_scope
from reelmart.sources.warehouse import Warehouse


class BatchOutcome(NamedTuple):
    """Result of one dump's append attempt, including the table's row count afterwards."""

    dump_date: datetime.date
    batch_rows: int
    clashing_ids: int
    appended: bool
    table_rows: int


def append_dumps(warehouse: Warehouse, lines_df: DataFrame) -> list[BatchOutcome]:
    """Try to append each dump's typed title lines, in date order, as one batch of unrated titles.

    An ID conflicts if it already exists in the table or is duplicated within the batch. Any
    conflict rejects the entire batch, and IDs from a rejected batch do not block later batches.

    All incoming IDs are looked up in the large target table once. Subsequent conflict checks use
    only that result and the batches accepted since.
    """
    with checkpoint_scope(warehouse.spark):
        lines_df = checkpoint(lines_df)
        target_df = warehouse.table(TITLES.name)
        incoming_ids_df = checkpoint(_collect_dump_dates_by_id(lines_df, target_df))
        table_rows = target_df.count()
        accepted_dates: list[datetime.date] = []
        outcomes = []
        conflicts_by_date = _count_conflicts_by_date(incoming_ids_df, accepted_dates)
        for dump_date, batch_rows in sorted(
            lines_df.groupBy("dump_date").count().collect()
        ):
            conflict_count = conflicts_by_date.get(dump_date, 0)
            if appended := conflict_count == 0:
                batch_df = conform_columns(
                    lines_df.filter(col("dump_date") == dump_date), CATALOG_SCHEMA, ()
                )
                warehouse.save(batch_df, TITLES.name, "append", sort_by=TITLES.key)
                accepted_dates.append(dump_date)
                table_rows += batch_rows
                conflicts_by_date = _count_conflicts_by_date(
                    incoming_ids_df, accepted_dates
                )
            outcomes.append(
                BatchOutcome(
                    dump_date, batch_rows, conflict_count, appended, table_rows
                )
            )
    return outcomes


def _collect_dump_dates_by_id(lines_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row per ID and dump, with all dump dates on which the ID appears.

    ``blocked`` is true if the ID already exists in the target or is duplicated within the dump.
    """
    distinct_ids_df = lines_df.select("tconst").distinct()
    existing_ids_df = target_df.join(distinct_ids_df, "tconst", "left_semi").selectExpr(
        "tconst", "true AS stored"
    )
    return (
        lines_df.groupBy("tconst", "dump_date")
        .agg(expr("count(*) > 1 AS repeated"))
        .groupBy("tconst")
        .agg(expr("collect_list(struct(dump_date, repeated)) AS offers"))
        .join(existing_ids_df, "tconst", "left")
        .selectExpr("stored", "offers.dump_date AS offered_on", "inline(offers)")
        .selectExpr(
            "dump_date", "offered_on", "repeated OR stored IS NOT NULL AS blocked"
        )
    )


def _count_conflicts_by_date(
    incoming_ids_df: DataFrame, accepted_dates: list[datetime.date]
) -> dict[datetime.date, int]:
    """Count conflicting IDs per dump, given that the dumps in ``accepted_dates`` were appended."""
    already_appended = arrays_overlap(
        "offered_on", lit(accepted_dates).cast("array<date>")
    )
    return dict(
        incoming_ids_df.filter(col("blocked") | already_appended)
        .groupBy("dump_date")
        .count()
        .collect()
    )
