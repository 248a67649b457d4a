"""Data quality queries on the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog import audits
from reelmart.lists.cleaning import audit_cleaning, find_duplicate_ranks
from reelmart.lists.cohorts import reconcile_with_catalog
from reelmart.operators.profiling import audit_coercion, profile_table
from reelmart.operators.ranking import union_by_name
from reelmart.queries.inputs import Inputs
from reelmart.schemas import (
    BASICS_SCHEMA,
    DUMP_MISSING_VALUES,
    LIST_FIELDS,
    RATINGS_SCHEMA,
)

_DUMPS = {"title_basics": BASICS_SCHEMA, "title_ratings": RATINGS_SCHEMA}


def dump_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape of both dumps and the frequency of missing values per column."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        profile_table(inputs.raw(name), name, list(schema), DUMP_MISSING_VALUES)
        for name, schema in _DUMPS.items()
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values lost to type coercion in each numeric column of the dumps and staged lists."""
    inputs = Inputs(spark, data_dir)
    dump_audits = (
        audit_coercion(inputs.raw(name), name, schema, DUMP_MISSING_VALUES)
        for name, schema in _DUMPS.items()
    )
    return union_by_name(
        [
            *dump_audits,
            audit_coercion(inputs.raw("list_rows"), "list_rows", LIST_FIELDS),
        ]
    )


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows retained or dropped by cleaning, each join type and each missing-field limit."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_merge(inputs.basics(), inputs.ratings())


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate title IDs and list ranks that would violate the warehouse's unique keys."""
    inputs = Inputs(spark, data_dir)
    duplicate_ids_df = audits.find_duplicate_catalog_ids(
        inputs.basics(), inputs.ratings()
    ).selectExpr("'catalog' AS table_name", "tconst AS key_value", "row_count")
    duplicate_ranks_df = find_duplicate_ranks(inputs.raw("list_rows")).selectExpr(
        "'list_rows' AS table_name",
        "crawl_id || '/' || list_rank AS key_value",
        "row_count",
    )
    return duplicate_ids_df.unionByName(duplicate_ranks_df)


def list_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged list's dropped row count and the fields still missing after cleaning."""
    inputs = Inputs(spark, data_dir)
    return audit_cleaning(inputs.raw("list_rows"), inputs.members())


def list_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of mismatches between each list and the catalog."""
    inputs = Inputs(spark, data_dir)
    return reconcile_with_catalog(inputs.members(), inputs.titles())
