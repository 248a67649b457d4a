"""Publish the two fact tables and nine marts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from reelmart.catalog.merge import deduplicate_catalog
from reelmart.errors import DuplicateKeyError, OutputExistsError
from reelmart.operators.profiling import find_duplicate_keys
from reelmart.plans import layout
from reelmart.plans.workspace import Dataset, Workspace
from reelmart.schemas import DUMP_ORDER
from reelmart.sources.filesystem import COMPRESSION_OPTIONS
from reelmart.sources.scratch import checkpoint, checkpoint_scope
from reelmart.sources.warehouse import SAVE_MODES, Warehouse

STAGES = ("all", "stage1", "stage2")

_MAX_CONFLICTS_SHOWN = 5


@dataclass(frozen=True)
class PublishedTable:
    """A warehouse table and its source dataset. Only fact tables have a unique key."""

    name: str
    stage: str
    source: Dataset
    key: Sequence[str] = ()


TITLES = PublishedTable("stage1_titles", "stage1", layout.MERGED_CATALOG, ["tconst"])
PUBLISHED_TABLES = (
    TITLES,
    PublishedTable("mart_stage1_genre_rating", "stage1", layout.GENRE_SUMMARY),
    PublishedTable("mart_stage1_decade_rating", "stage1", layout.DECADE_SUMMARY),
    PublishedTable("mart_stage1_runtime_bins", "stage1", layout.RUNTIME_BIN_SUMMARY),
    PublishedTable("mart_stage1_votes_bins", "stage1", layout.VOTES_BIN_SUMMARY),
    PublishedTable(
        "stage2_top1000", "stage2", layout.CLEANED_LISTS, ["crawl_id", "list_rank"]
    ),
    PublishedTable("mart_stage2_genre_structure", "stage2", layout.GENRE_STRUCTURE),
    PublishedTable("mart_stage2_votes_bins", "stage2", layout.VOTES_BINS),
    PublishedTable("mart_stage2_core_profile", "stage2", layout.CORE_PROFILE),
    PublishedTable(
        "mart_stage2_decade_genre_hotspots", "stage2", layout.DECADE_GENRE_HOTSPOTS
    ),
    PublishedTable("mart_stage2_strategy", "stage2", layout.RECOMMENDATIONS),
)


def includes_stage(selection: str, stage: str) -> bool:
    """Return whether ``selection``, one of :data:`STAGES`, includes ``stage``."""
    if selection not in STAGES:
        raise ValueError(f"the stage must be one of {', '.join(STAGES)}")
    return selection in ("all", stage)


def load(
    workspace: Workspace,
    stage: str = "all",
    with_marts: bool = True,
    if_exists: str = "replace",
    strict_ids: bool = False,
) -> dict[str, int]:
    """Load the tables of one or both stages, write a load summary, and return their row counts.

    Inputs, existing tables and unique keys are all validated before anything is written. The title
    table keeps the first catalog row per id; with ``strict_ids`` a duplicate id raises instead.
    """
    if if_exists not in SAVE_MODES:
        raise ValueError(f"if_exists must be one of {', '.join(SAVE_MODES)}")
    tables = [table for table in PUBLISHED_TABLES if includes_stage(stage, table.stage)]
    if not with_marts:
        tables = [table for table in tables if table.key]
    workspace.require(table.source for table in tables)
    warehouse = workspace.warehouse()
    if if_exists == "fail":
        existing_tables = [table.name for table in tables if warehouse.has(table.name)]
        if existing_tables:
            raise OutputExistsError(
                f"these tables already exist: {', '.join(existing_tables)}"
            )

    appending = if_exists == "append"

    def read_and_validate(table: PublishedTable) -> DataFrame:
        """Read and validate a table's source, checkpointing as needed to parse its CSV only once."""
        df = workspace.read(table.source)
        should_deduplicate = table is TITLES and not strict_ids
        df = deduplicate_catalog(df) if should_deduplicate else df.drop(*DUMP_ORDER)
        if table.key and (appending or not should_deduplicate):
            df = checkpoint(df, **COMPRESSION_OPTIONS)
            check_unique(warehouse, table, df, appending)
        return df

    def save_table(table: PublishedTable, rows: DataFrame) -> int:
        rows_written = warehouse.save(rows, table.name, if_exists, sort_by=table.key)
        return warehouse.table(table.name).count() if appending else rows_written

    with checkpoint_scope(workspace.spark):
        dfs = workspace.side_by_side(
            partial(read_and_validate, table) for table in tables
        )
        counts = workspace.side_by_side(
            partial(save_table, *pair) for pair in zip(tables, dfs)
        )
    row_counts = {table.name: count for table, count in zip(tables, counts)}
    workspace.write_summary(
        layout.LOAD_SUMMARY.format(stage=stage),
        {
            "database": warehouse.database,
            "settings": {
                "stage": stage,
                "with_marts": with_marts,
                "if_exists": if_exists,
            },
            "row_counts": row_counts,
        },
    )
    return row_counts


def check_unique(
    warehouse: Warehouse, table: PublishedTable, rows: DataFrame, appending: bool
) -> None:
    """Raise :class:`DuplicateKeyError` if writing ``rows`` would violate the table's unique key."""
    keys = rows.select(*table.key)
    if appending and warehouse.has(table.name):
        keys = keys.unionByName(warehouse.table(table.name).select(*table.key))
    duplicates = (
        find_duplicate_keys(keys, table.key)
        .orderBy(*table.key)
        .take(_MAX_CONFLICTS_SHOWN)
    )
    if duplicates:
        examples = ", ".join(
            "/".join(repr(row[name]) for name in table.key) for row in duplicates
        )
        raise DuplicateKeyError(
            f"{table.name} would repeat {'/'.join(table.key)}, such as {examples}"
        )
