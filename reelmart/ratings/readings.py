"""Parse rating readings and track each title's rating history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct

from reelmart.operators.as_of import as_of_join
from reelmart.operators.cleaning import conform_columns
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.ranking import first_per_key
from reelmart.operators.skew import lookup_join, split_hot_keys
from reelmart.schemas import DUMP_MISSING_VALUES, RATINGS_SCHEMA

# Readings are ordered by event time, with the update ID as tiebreaker. Arrival time is ignored.
READING_ORDER = {"observed_at": "timestamp_ntz", "update_id": "bigint"}
READING_SCHEMA = RATINGS_SCHEMA | READING_ORDER


def parse_valid_readings(updates_df: DataFrame) -> DataFrame:
    """Cast raw updates and drop rows missing a title ID, rating or vote count. Duplicates are kept."""
    return conform_columns(updates_df, READING_SCHEMA, DUMP_MISSING_VALUES).dropna(
        subset=list(RATINGS_SCHEMA)
    )


def get_latest_readings(readings: DataFrame, *keys: str) -> DataFrame:
    """Return the latest reading per title and any additional grouping ``keys``."""
    return first_per_key(
        readings, ["tconst", *keys], [desc(name) for name in READING_ORDER]
    )


def _deduplicate_by_timestamp(readings: DataFrame) -> DataFrame:
    return get_latest_readings(readings, "observed_at").drop("update_id")


def build_rating_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each title's rating and vote count.

    A title's readings with the same timestamp are deduplicated, keeping the latest. Each version is
    valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version).
    Reverting to earlier values starts a new version.
    """
    tracked_values = struct("average_rating", "num_votes")
    readings_by_title = split_hot_keys(readings, ["tconst"]).transform(
        _deduplicate_by_timestamp
    )
    versioned_readings_df = (
        OrderedGroups.of(readings_by_title, ["observed_at"])
        .previous("before", tracked_values)
        .running_sum(
            "version_no", (~tracked_values.eqNullSafe(col("before"))).cast("int")
        )
        .rows()
    )
    versions_df = versioned_readings_df.groupBy(
        "tconst", "version_no", "average_rating", "num_votes"
    ).agg(expr("min(observed_at) AS valid_from"), expr("count(*) AS reading_count"))
    # Also copy each version into the previous version's group, where its valid_from becomes valid_to.
    same_version_filter = "FILTER (WHERE version_no = reported_to)"
    return (
        versions_df.withColumn(
            "reported_to", expr("explode(array(version_no, version_no - 1))")
        )
        .filter("reported_to > 0")
        .groupBy("tconst", "reported_to")
        .agg(
            expr(f"min(average_rating) {same_version_filter} AS average_rating"),
            expr(f"min(num_votes) {same_version_filter} AS num_votes"),
            expr(f"min(valid_from) {same_version_filter} AS valid_from"),
            expr("min(valid_from) FILTER (WHERE version_no > reported_to) AS valid_to"),
            expr(f"min(reading_count) {same_version_filter} AS reading_count"),
        )
        .withColumnRenamed("reported_to", "version_no")
    )


def ratings_at_crawl_start(
    lists_df: DataFrame, runs_df: DataFrame, readings: DataFrame
) -> DataFrame:
    """As-of join each listed title to its latest reading at or before the crawl start time.

    ``votes_gap`` is the listed vote count minus the reading's vote count. The reading columns and
    the gap are null if no reading matches or the crawl has no start time.
    """
    listed_titles_df = lists_df.selectExpr(
        "crawl_id", "tconst", "num_votes AS listed_votes"
    )
    with_start_time_df = lookup_join(
        listed_titles_df, runs_df.select("crawl_id", "started_at"), ["crawl_id"]
    )
    joined_df = as_of_join(
        with_start_time_df,
        _deduplicate_by_timestamp(readings),
        ["tconst"],
        "started_at",
        "observed_at",
    )
    return joined_df.selectExpr(
        "crawl_id",
        "tconst",
        "observed_at",
        "average_rating AS rating_then",
        "num_votes AS votes_then",
        "listed_votes - num_votes AS votes_gap",
    )
