"""Look up and search titles in a table with one row per id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from reelmart.functions.text import build_title_url
from reelmart.operators.ordered import rank_first_rows
from reelmart.operators.ranking import Order
from reelmart.schemas import LIST_FIELDS


def lookup_title(titles: DataFrame, title_id: str) -> DataFrame:
    """Return the row with this exact id, if any. The filter is pushed down to the scan."""
    matches = titles.filter(col("tconst") == title_id)
    return matches.select(
        "tconst", "primary_title", "genres", "average_rating", "num_votes"
    )


def search_titles(
    titles: DataFrame,
    min_rating: float = 8.0,
    max_rating: float = 10.0,
    limit: int = 1000,
    order: Order | None = None,
) -> DataFrame:
    """Return a ranked list of titles within an inclusive rating range.

    The catalog has no popularity score, so the default order is by vote count, descending.
    """
    order = [*(order or [desc_nulls_last("num_votes")]), "tconst"]
    matches = titles.filter(col("average_rating").between(min_rating, max_rating))
    return (
        rank_first_rows(matches, order, limit, "list_rank")
        .withColumnsRenamed({"primary_title": "title", "start_year": "release_year"})
        .withColumn("title_url", build_title_url("tconst"))
        .selectExpr(*LIST_FIELDS)
    )
