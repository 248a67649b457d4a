"""Queries that run jobs in a fresh workspace and return their output."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog.merge import deduplicate_ratings
from reelmart.operators.ranking import union_by_name
from reelmart.plans import layout
from reelmart.plans.catalog_jobs import analyze_catalog, clean_merge
from reelmart.plans.cohort_job import analyze_cohorts
from reelmart.plans.list_jobs import clean_lists, collect
from reelmart.plans.load import load
from reelmart.plans.manifest import FileUse, trace_run
from reelmart.plans.marts import reconcile_marts
from reelmart.plans.refresh import refresh_and_compare
from reelmart.plans.reports import export, read_export
from reelmart.plans.restore import CRAWL_TABLES, DUMP_TABLES, restore_inputs
from reelmart.plans.run import run
from reelmart.plans.workspace import Workspace
from reelmart.queries.inputs import Inputs
from reelmart.schemas import DUMP_ORDER, string_schema
from reelmart.sources.frames import create_local_df

# Columns used as row labels when a stage's reports are unioned into one table.
_CATALOG_REPORT_LABELS = {
    "stage1_genre_top10": "genre",
    "stage1_decade_trend": "string(decade)",
    "stage1_runtime_bins": "runtime_bin",
}
_COHORT_REPORT_COLUMNS = {
    "stage2_genre_structure": {"genre": "label"},
    "stage2_votes_bins": {"votes_bin": "label"},
    "stage2_core_profile": {"group_name": "label"},
    "stage2_decade_genre_hotspots": {
        "top_genre_by_count": "label",
        "top_genre_count": "title_count",
        "top_genre_mean_rating": "mean_rating",
    },
}
# Raw inputs, audits and chart data are excluded from the run manifest.
_UNLISTED_DATASETS = {
    "title_basics",
    "title_ratings",
    "saved_pages",
    "fetch_summaries",
    "list_audits",
    "cohort_audits",
    "cohort_top_genre_trends",
}


def _store_catalog(workspace: Workspace, data_dir: str) -> Workspace:
    workspace.store(layout.MERGED_CATALOG, Inputs(workspace.spark, data_dir).catalog())
    return workspace


def _store_lists(workspace: Workspace, data_dir: str) -> Workspace:
    workspace.store(layout.CLEANED_LISTS, Inputs(workspace.spark, data_dir).lists())
    return workspace


def _build_analyzed_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.fresh(spark)
    workspace.side_by_side(
        [
            lambda: analyze_catalog(_store_catalog(workspace, data_dir)),
            lambda: analyze_cohorts(_store_lists(workspace, data_dir)),
        ]
    )
    return workspace


def _publish_catalog(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = _store_catalog(Workspace.fresh(spark), data_dir)
    analyze_catalog(workspace)
    load(workspace, "stage1")
    return workspace


def catalog_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job on the gzipped dumps and return the typed, merged catalog."""
    workspace = restore_inputs(Workspace.fresh(spark), data_dir, *DUMP_TABLES)
    clean_merge(workspace)
    return workspace.read(layout.MERGED_CATALOG).drop(*DUMP_ORDER)


def catalog_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all catalog summaries and return the robustness summary."""
    workspace = _store_catalog(Workspace.fresh(spark), data_dir)
    analyze_catalog(workspace)
    return workspace.read(layout.ROBUSTNESS_SUMMARY)


def crawl_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collect job on the saved pages and return the staged ranked lists."""
    workspace = restore_inputs(Workspace.fresh(spark), data_dir, *CRAWL_TABLES)
    collect(workspace)
    return workspace.read(layout.STAGED_LISTS).drop("line_no").fillna("")


def list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the staged CSV files and return the cleaned lists."""
    workspace = restore_inputs(Workspace.fresh(spark), data_dir, "list_rows")
    clean_lists(workspace)
    return workspace.read(layout.CLEANED_LISTS).fillna("", "title")


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cohort marts and return each list's thresholds and skipped analyses."""
    return analyze_cohorts(_store_lists(Workspace.fresh(spark), data_dir))


def cohort_analysis_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended genres, runtime and vote threshold for each enriched list."""
    workspace = Workspace.fresh(spark)
    workspace.side_by_side(
        [
            lambda: _store_catalog(workspace, data_dir),
            lambda: _store_lists(workspace, data_dir),
        ]
    )
    analyze_cohorts(workspace, enrich=True)
    return workspace.read(layout.RECOMMENDATIONS)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return the row counts of the eleven published tables."""
    row_counts = load(_build_analyzed_workspace(spark, data_dir))
    return create_local_df(
        spark, {"table_name": "string", "row_count": "bigint"}, row_counts.items()
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight reports from the published marts and return their manifest."""
    workspace = _build_analyzed_workspace(spark, data_dir)
    load(workspace)
    schema = {"report_name": "string", "row_count": "bigint", "export_path": "string"}
    return create_local_df(spark, schema, export(workspace))


def run_catalog_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 and return the union of the three catalog reports."""
    workspace = restore_inputs(Workspace.fresh(spark), data_dir, *DUMP_TABLES)
    run(workspace, "stage1")
    return union_by_name(
        read_export(workspace, name).selectExpr(
            f"'{name}' AS report_name",
            "sort_position",
            f"{label_expr} AS label",
            "title_count",
            "mean_rating",
            "mean_votes",
        )
        for name, label_expr in _CATALOG_REPORT_LABELS.items()
    )


def run_cohort_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 with enrichment and return the union of the four cohort reports."""
    workspace = _store_catalog(
        restore_inputs(Workspace.fresh(spark), data_dir, *CRAWL_TABLES), data_dir
    )
    run(workspace, "stage2", enrich=True)
    reports_df = union_by_name(
        read_export(workspace, name)
        .withColumnsRenamed(renames)
        .selectExpr("*", f"'{name}' AS report_name")
        for name, renames in _COHORT_REPORT_COLUMNS.items()
    )
    return reports_df.selectExpr(
        "crawl_id",
        "report_name",
        "sort_position",
        "label",
        "decade",
        "title_count",
        "mean_rating",
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages and return the cross-stage genre report."""
    workspace = restore_inputs(
        Workspace.fresh(spark), data_dir, *DUMP_TABLES, *CRAWL_TABLES
    )
    run(workspace)
    return read_export(workspace, "cross_stage_genre_bias")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and list each step's reported inputs and outputs in an enriched run, with row counts."""
    workspace = restore_inputs(
        Workspace.fresh(spark), data_dir, *DUMP_TABLES, *CRAWL_TABLES
    )
    run(workspace, enrich=True, publish=False)
    entries = (
        entry
        for entry in trace_run(workspace)
        if entry.dataset not in _UNLISTED_DATASETS
    )
    return create_local_df(
        spark, string_schema(FileUse._fields) | {"row_count": "bigint"}, entries
    )


def mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overcounting from duplicate IDs, and excluded titles, for each published catalog mart."""
    return reconcile_marts(_publish_catalog(spark, data_dir).warehouse())


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog marts with the later dumps and readings, and return row-level changes."""
    inputs = Inputs(spark, data_dir)
    workspace = _publish_catalog(spark, data_dir)
    ratings_df = deduplicate_ratings(inputs.ratings())
    return refresh_and_compare(
        workspace, ratings_df, inputs.title_lines(), inputs.readings()
    )
