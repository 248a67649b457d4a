"""Maintain one version of the decade mart for each later dump."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, explode, lead, lit

from reelmart.catalog.dump_lines import get_latest_lines
from reelmart.catalog.facets import get_rated_with_decade
from reelmart.catalog.summaries import MEASURES
from reelmart.operators.ranking import union_by_name
from reelmart.operators.tallies import merge_tallies, signed_tally, with_means
from reelmart.schemas import to_ddl
from reelmart.sources.frames import create_empty_df
from reelmart.sources.scratch import checkpoint, checkpoint_scope

_DECADE_MART_SCHEMA = {
    "decade": "bigint",
    "title_count": "bigint",
    "mean_rating": "double",
    "mean_votes": "double",
}
_VERSIONED_MART_SCHEMA = {"dump_date": "date"} | _DECADE_MART_SCHEMA


def build_decade_versions(
    basics_df: DataFrame,
    ratings_df: DataFrame,
    lines_df: DataFrame,
    dates: Collection[datetime.date],
) -> DataFrame:
    """Compute the decade mart as of each of ``dates``, matching the result of a full rebuild.

    ``basics_df`` and ``ratings_df`` are the initial dumps with one row per ID, and ``lines_df``
    holds the typed title lines of later dumps. Each record is added to its decade's tally on its
    dump date and retracted when superseded, so all versions come from one pass over the titles.
    """
    year_history_df = union_by_name(
        [
            basics_df.select("tconst", "start_year"),
            get_latest_lines(lines_df, "dump_date").select(
                "tconst", "start_year", "dump_date"
            ),
        ]
    )
    # A title has at most one row per dump here, so window partitions are small.
    history_window = Window.partitionBy("tconst").orderBy(asc_nulls_first("dump_date"))
    validity_periods_df = year_history_df.withColumn(
        "replaced_on", lead("dump_date").over(history_window)
    )
    changes_df = (
        get_rated_with_decade(validity_periods_df.join(ratings_df, "tconst"))
        .selectExpr("*", "stack(2, 1, dump_date, -1, replaced_on) AS (sign, moved_on)")
        .filter("sign = 1 OR moved_on IS NOT NULL")
    )
    effective_deltas_df = (
        signed_tally(changes_df, "moved_on", "decade")
        .withColumn("dump_date", explode(lit(sorted(set(dates))).cast("array<date>")))
        .filter("moved_on IS NULL OR moved_on <= dump_date")
    )
    versions_df = with_means(
        merge_tallies(effective_deltas_df, "dump_date", "decade")
    ).filter("title_count > 0")
    return versions_df.select("dump_date", "decade", *MEASURES)


def refresh_decade_mart(
    path: str,
    basics_df: DataFrame,
    ratings_df: DataFrame,
    lines_df: DataFrame,
    dates: Collection[datetime.date] | None = None,
) -> DataFrame:
    """Overwrite the versions for ``dates`` (default: all dump dates) and return the full mart.

    Each version is one partition of the table at ``path``. Other partitions are unchanged.
    """
    spark = lines_df.sparkSession
    if dates is None:
        dates = _collect_dump_dates(lines_df)
    with checkpoint_scope(spark):
        versions_df = checkpoint(
            build_decade_versions(basics_df, ratings_df, lines_df, dates)
        )
        writer = versions_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, "overwrite", partitionBy="dump_date")
        # Dynamic partition overwrite skips dates with no rows, so clear their stale partitions.
        for date in set(dates) - _collect_dump_dates(versions_df):
            create_empty_df(spark, _DECADE_MART_SCHEMA).write.parquet(
                f"{path}/dump_date={date}", "overwrite"
            )
    return (
        spark.read.schema(to_ddl(_VERSIONED_MART_SCHEMA))
        .parquet(path)
        .select(*_VERSIONED_MART_SCHEMA)
    )


def _collect_dump_dates(df: DataFrame) -> set[datetime.date]:
    return {row.dump_date for row in df.select("dump_date").distinct().collect()}
