"""Typed input tables for the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog import dump_lines, merge
from reelmart.lists.cleaning import clean_lists, list_members
from reelmart.lists.cohorts import get_enriched_genres, prepare_cohorts
from reelmart.ratings.readings import parse_valid_readings
from reelmart.sources.raw_tables import read_raw_table
from reelmart.sources.scratch import checkpoint


@dataclass(frozen=True)
class Inputs:
    """Reader for the raw tables in a directory and the cleaned views that most queries share."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without transforming it."""
        return read_raw_table(self.spark, self.data_dir, name)

    def basics(self) -> DataFrame:
        """Return the typed basics dump."""
        return merge.clean_basics(self.raw("title_basics"))

    def ratings(self) -> DataFrame:
        """Return the typed ratings dump."""
        return merge.clean_ratings(self.raw("title_ratings"))

    def catalog(self) -> DataFrame:
        """Left join basics to ratings on title ID, without deduplicating."""
        return merge.merge_titles(self.basics(), self.ratings())

    def rated_catalog(self) -> DataFrame:
        """Inner join basics to ratings, which is sufficient for computing mean ratings."""
        return merge.merge_titles(self.basics(), self.ratings(), "inner")

    def titles(self) -> DataFrame:
        """Return the catalog deduplicated by title ID, keeping the first row."""
        return merge.build_unique_titles(self.basics(), self.ratings())

    def title_lines(self) -> DataFrame:
        """Parse the distinct, well-formed lines of the later dumps into typed rows."""
        return dump_lines.title_lines(
            dump_lines.classify_lines(self.raw("basics_lines"))
        )

    def readings(self) -> DataFrame:
        """Parse the valid rating readings into typed rows."""
        return parse_valid_readings(self.raw("rating_updates"))

    def members(self) -> DataFrame:
        """Return the cleaned lists without renumbering, for queries that do not use ranks."""
        return list_members(self.raw("list_rows"))

    def lists(self) -> DataFrame:
        """Return the cleaned lists with their ranks renumbered."""
        return clean_lists(self.raw("list_rows"))

    def cohorts(self) -> DataFrame:
        """Return the list members prepared for cohort analysis."""
        return prepare_cohorts(self.members())

    def stored_cohorts(self, *columns: str) -> DataFrame:
        """Checkpoint the cohorts' ratings, votes and ``columns`` for multi-pass analyses."""
        selected_columns = ("crawl_id", "average_rating", "num_votes", *columns)
        return checkpoint(self.cohorts().select(*selected_columns))

    def listed_genres(self) -> DataFrame:
        """Return each list member's genres, preferring catalog values when available."""
        return get_enriched_genres(
            self.raw("list_rows"), merge.deduplicate_basics(self.basics())
        )
