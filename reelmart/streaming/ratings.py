"""Streaming jobs that ingest rating readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, zeroifnull

from reelmart.catalog.facets import (
    MIN_VOTES,
    explode_genres,
    flag_high_confidence,
    filter_rated_with_value,
)
from reelmart.catalog.robustness import filter_high_confidence
from reelmart.operators.ranking import union_by_name
from reelmart.operators.tallies import (
    STORED_TALLY_SCHEMA,
    merge_tallies,
    compare_subset,
    signed_tally,
)
from reelmart.plans.updates import filter_newer_than_stored, initialize_table
from reelmart.ratings.readings import (
    READING_SCHEMA,
    READING_ORDER,
    get_latest_readings,
    parse_valid_readings,
)
from reelmart.sources.scratch import checkpoint
from reelmart.streaming.job import StreamJob

_READING_STRUCT = f"struct({', '.join(READING_ORDER)}, average_rating, num_votes)"


class DailyRatings(StreamJob):
    """Maintains the reading count, closing values and votes gained per title and day."""

    raw_table = "rating_updates"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {
            "tconst": "string",
            "rating_date": "date",
            "reading_count": "bigint",
            "closing_rating": "double",
            "closing_votes": "bigint",
            "votes_gained": "bigint",
        }
        self.days = self._table("days", schema, ["tconst", "rating_date"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_valid_readings(stream_df)
            .dropDuplicates(["update_id"])
            .groupBy("tconst", expr("date(observed_at) AS rating_date"))
            .agg(
                expr("count(*) AS reading_count"),
                expr(f"min({_READING_STRUCT}) AS opening"),
                expr(f"max({_READING_STRUCT}) AS closing"),
            )
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        daily_df = batch_df.selectExpr(
            "*",
            "closing.average_rating AS closing_rating",
            "closing.num_votes AS closing_votes",
            "closing.num_votes - opening.num_votes AS votes_gained",
        )
        self.days.upsert(daily_df, version)

    def result(self) -> DataFrame:
        return self.days.read()


class HighConfidenceEntries(StreamJob):
    """Tracks the earliest reading to reach ``min_votes`` for each title below it in the dump.

    ``ratings`` is the ratings dump with one row per id. An entry is retained if the vote count
    later drops, and is corrected if a late reading has an earlier event time.
    """

    raw_table = "rating_updates"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: DataFrame,
        min_votes: int = MIN_VOTES,
    ):
        super().__init__(spark, folder)
        self.min_votes = min_votes
        dump_schema = {"tconst": "string", "dump_votes": "bigint"}
        entry_schema = {
            "entered_at": "timestamp_ntz",
            "average_rating": "double",
            "num_votes": "bigint",
        }
        self.entries = self._table("entries", dump_schema | entry_schema, ["tconst"])
        self.dump = self._table("dump", dump_schema, ["tconst"])
        self.dump.create(ratings.withColumnRenamed("num_votes", "dump_votes"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        high_confidence_df = filter_high_confidence(
            parse_valid_readings(stream_df), self.min_votes
        )
        earliest_df = high_confidence_df.groupBy("tconst").agg(
            expr(f"min({_READING_STRUCT}) AS reading")
        )
        return earliest_df.select("tconst", "reading.*").withColumnRenamed(
            "observed_at", "entered_at"
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        joined_df = batch_df.join(
            self.dump.read_matching(batch_df.select("tconst")), "tconst", "left"
        )
        self.entries.upsert(
            joined_df.filter(zeroifnull("dump_votes") < self.min_votes), version
        )

    def result(self) -> DataFrame:
        return self.entries.read()


class GenreMart(StreamJob):
    """Incrementally updates the full and high-confidence genre summaries from the latest readings.

    ``titles`` is the catalog with one row per id; readings for other ids are ignored. Each batch
    retracts the old values of updated titles from the stored aggregates and adds the new values,
    so the full catalog is aggregated only once.
    """

    raw_table = "rating_updates"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        titles: DataFrame,
        min_votes: int = MIN_VOTES,
    ):
        super().__init__(spark, folder)
        self.min_votes = min_votes
        key_schema = {"genre": "string", "in_subset": "boolean"}
        self.titles = self._table(
            "titles", READING_SCHEMA | {"genres": "string"}, ["tconst"]
        )
        self.tallies = self._table(
            "tallies", key_schema | STORED_TALLY_SCHEMA, list(key_schema)
        )
        initialize_table(self.titles, titles.filter("genres IS NOT NULL"))
        initial_deltas_df = self._tally_changes(
            self.titles.read(before=1).selectExpr("*", "1 AS sign")
        )
        self.tallies.create(merge_tallies(initial_deltas_df, *key_schema))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_valid_readings(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        title_ids_df = batch_df.select("tconst").distinct()
        stored_df = checkpoint(self.titles.read_matching(title_ids_df, before=version))
        updates_df = filter_newer_than_stored(
            get_latest_readings(batch_df), stored_df, READING_ORDER
        )
        new_df = checkpoint(
            updates_df.join(stored_df.select("tconst", "genres"), "tconst")
        )
        old_df = stored_df.join(new_df, "tconst", "left_semi")
        deltas_df = self._tally_changes(
            union_by_name(
                [
                    new_df.selectExpr("*", "1 AS sign"),
                    old_df.selectExpr("*", "-1 AS sign"),
                ]
            )
        )
        self.titles.upsert(new_df, version)
        merged_df = merge_tallies(
            union_by_name([self.tallies.read(before=version), deltas_df]),
            *self.tallies.keys,
        )
        self.tallies.upsert(merged_df, version)

    def result(self) -> DataFrame:
        genres_df = compare_subset(self.tallies.read().groupBy("genre")).filter(
            "title_count_full > 0"
        )
        return genres_df.selectExpr(
            "genre",
            "title_count_full AS title_count",
            "mean_rating_full AS mean_rating",
            "mean_votes_full AS mean_votes",
            "title_count_hc AS hc_count",
            "mean_rating_hc",
        )

    def _tally_changes(self, signed_titles_df: DataFrame) -> DataFrame:
        flagged_df = flag_high_confidence(
            filter_rated_with_value(signed_titles_df, "genres"), self.min_votes
        )
        return explode_genres(signed_tally(flagged_df, "genres", "in_subset"))
