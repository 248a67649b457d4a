"""Queries that write a table, apply incremental updates to it, and return the result."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog.merge import deduplicate_basics, deduplicate_ratings
from reelmart.catalog.search import lookup_title
from reelmart.operators.batches import split_by_arrival
from reelmart.plans import updates
from reelmart.plans.append import append_dumps
from reelmart.plans.decade_versions import refresh_decade_mart
from reelmart.plans.load import TITLES
from reelmart.plans.workspace import Workspace
from reelmart.queries.inputs import Inputs
from reelmart.ratings import readings
from reelmart.schemas import CATALOG_SCHEMA, RATINGS_SCHEMA
from reelmart.sources.frames import create_local_df
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.warehouse import Warehouse

_READING_BATCH_COUNT = 3
_BATCH_OUTCOME_SCHEMA = {
    "dump_date": "date",
    "batch_rows": "bigint",
    "clashing_ids": "bigint",
    "appended": "boolean",
    "table_rows": "bigint",
}


def _publish_titles(inputs: Inputs) -> Warehouse:
    warehouse = Workspace.fresh(inputs.spark).warehouse()
    warehouse.save(inputs.titles(), TITLES.name, sort_by=TITLES.key)
    return warehouse


def title_lookup(
    spark: SparkSession, data_dir: str, title_id: str = "tt0000001"
) -> DataFrame:
    """Look up a title by ID in the published title table."""
    return lookup_title(
        _publish_titles(Inputs(spark, data_dir)).table(TITLES.name), title_id
    )


def dump_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed titles, quarantine malformed lines, and return each dump line with its status."""
    lines_df = Inputs(spark, data_dir).raw("basics_lines")
    return updates.ingest_dump_lines(lines_df, new_scratch_path(spark, "dump-lines"))


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append each incremental dump to the published title table, and return the outcomes."""
    inputs = Inputs(spark, data_dir)
    outcomes = append_dumps(_publish_titles(inputs), inputs.title_lines())
    return create_local_df(spark, _BATCH_OUTCOME_SCHEMA, outcomes)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incremental dumps into the title table, and return its rows with their change type."""
    inputs = Inputs(spark, data_dir)
    table = updates.open_title_table(spark, new_scratch_path(spark, "titles"))
    updates.initialize_table(table, inputs.titles())
    updates.upsert_dump_lines(
        table, inputs.title_lines(), deduplicate_ratings(inputs.ratings())
    )
    return updates.classify_changes(table, CATALOG_SCHEMA, "line_id").drop(
        "dump_date", "line_id"
    )


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings in arrival order, and return the ratings table with each row's change type."""
    inputs = Inputs(spark, data_dir)
    table = updates.open_ratings_table(spark, new_scratch_path(spark, "ratings"))
    updates.initialize_table(table, deduplicate_ratings(inputs.ratings()))
    for batch_df in split_by_arrival(
        inputs.raw("rating_updates"), "received_at", _READING_BATCH_COUNT
    ):
        updates.upsert_readings(table, readings.parse_valid_readings(batch_df))
    return updates.classify_changes(table, RATINGS_SCHEMA, "update_id").drop(
        "update_id"
    )


def decade_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the decade mart after each incremental dump."""
    inputs = Inputs(spark, data_dir)
    basics_df = deduplicate_basics(inputs.basics())
    ratings_df = deduplicate_ratings(inputs.ratings())
    return refresh_decade_mart(
        new_scratch_path(spark, "decades"), basics_df, ratings_df, inputs.title_lines()
    )


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each title's rating and vote history, with validity intervals."""
    warehouse = Workspace.fresh(spark).warehouse()
    history_df = readings.build_rating_history(Inputs(spark, data_dir).readings())
    warehouse.save(history_df, "rating_history", sort_by=["tconst", "version_no"])
    return warehouse.table("rating_history")
