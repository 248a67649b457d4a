"""Refresh all published outputs of the catalog stage from new dump lines and readings."""

from functools import partial

from pyspark.sql import DataFrame

from reelmart.catalog.facets import TallyCube
from reelmart.plans import layout, marts, updates
from reelmart.plans.load import TITLES
from reelmart.plans.reports import export
from reelmart.plans.run import run_steps
from reelmart.plans.workspace import Workspace
from reelmart.schemas import BASICS_SCHEMA, RATINGS_SCHEMA
from reelmart.sources.scratch import checkpoint, checkpoint_scope


def refresh_warehouse(
    workspace: Workspace, ratings: DataFrame, lines: DataFrame, readings: DataFrame
) -> None:
    """Upsert typed ``lines`` and ``readings`` into the titles, then rebuild the marts and reports.

    ``ratings`` is the ratings dump with one row per id. Changes accumulate in the workspace's
    current titles and ratings, so a reading is applied even if its title arrives in a later
    refresh. The refresh is idempotent, including after an interruption. It stops at the first
    failed step and raises an error naming it. Stage 2 is not modified.
    """
    spark = workspace.spark
    warehouse = workspace.warehouse()
    current_titles = updates.open_title_table(
        spark, workspace.path(layout.CURRENT_TITLES)
    )
    current_ratings = updates.open_ratings_table(
        spark, workspace.path(layout.CURRENT_RATINGS)
    )

    def merge_readings() -> None:
        updates.initialize_table(current_ratings, ratings)
        updates.upsert_readings(current_ratings, readings)

    def merge_lines() -> None:
        if not current_titles.exists():
            updates.initialize_table(current_titles, warehouse.table(TITLES.name))
        updates.upsert_dump_lines(
            current_titles,
            lines,
            current_ratings.read(before=1).select(*RATINGS_SCHEMA),
        )

    def publish_titles() -> None:
        latest_ratings = current_ratings.read().select(*RATINGS_SCHEMA)
        catalog = (
            current_titles.read()
            .select(*BASICS_SCHEMA)
            .join(latest_ratings, "tconst", "left")
        )
        warehouse.save(catalog, TITLES.name, sort_by=TITLES.key)

    def publish_marts() -> None:
        with checkpoint_scope(spark):
            cube = TallyCube.of(warehouse.table(TITLES.name))
            workspace.side_by_side(
                partial(warehouse.save, mart.summarize(cube), name)
                for name, mart in marts.CATALOG_MARTS.items()
            )

    steps = {
        step.__name__: step
        for step in (merge_readings, merge_lines, publish_titles, publish_marts)
    }
    run_steps(steps | {"export": partial(export, workspace, "stage1")})


def refresh_and_compare(
    workspace: Workspace, ratings: DataFrame, lines: DataFrame, readings: DataFrame
) -> DataFrame:
    """Run :func:`refresh_warehouse` and return each mart row with its previous values.

    A mart left partially written by an interrupted refresh is treated as previously empty.
    """
    warehouse = workspace.warehouse()
    before = checkpoint(marts.read_published_marts(warehouse))
    refresh_warehouse(workspace, ratings, lines, readings)
    after = marts.read_published_marts(warehouse)
    return marts.join_for_comparison(
        after, before, "previous_count", "previous_mean_rating"
    )
