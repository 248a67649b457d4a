"""Aggregate the catalog by each facet used in the summaries.

A single summary aggregates the catalog directly and reads only the columns it needs. Jobs that
build many summaries pass an :class:`TallyCube` instead, which computes all facets in one pass.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, when, zeroifnull

from reelmart.functions.bands import CATALOG_RUNTIME_BANDS, CATALOG_VOTE_BANDS, Bands
from reelmart.functions.numbers import decade_of
from reelmart.functions.text import parse_genre_tags
from reelmart.operators.tallies import merge_tallies, compare_subset, tally
from reelmart.sources.scratch import checkpoint

MIN_VOTES = 1000

# A facet is either a set of bands or one of the names below, mapped to its grouping columns.
Facet = str | Bands
_FACET_KEYS = {
    "overall": [],
    "genre": ["genre"],
    "decade": ["decade"],
    "decade_genre": ["decade", "genre"],
}
_CUBE_BANDS = (CATALOG_RUNTIME_BANDS, CATALOG_VOTE_BANDS)


def flag_high_confidence(catalog: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Add an ``in_subset`` flag for rows with at least ``min_votes``. Null votes count as zero."""
    return catalog.withColumn("in_subset", zeroifnull("num_votes") >= min_votes)


def filter_rated_with_value(catalog: DataFrame, column: str) -> DataFrame:
    """Keep rows where both the rating and ``column`` are non-null."""
    return catalog.filter(f"average_rating IS NOT NULL AND {column} IS NOT NULL")


def get_rated_with_decade(catalog: DataFrame) -> DataFrame:
    """Keep rows with a rating and a start year, and add their ``decade``."""
    return filter_rated_with_value(catalog, "start_year").withColumn(
        "decade", decade_of("start_year")
    )


def get_rated_with_band(titles: DataFrame, bands: Bands) -> DataFrame:
    """Keep rows with a rating and the banded measure, and add their band's ``sort_position``."""
    return filter_rated_with_value(titles, bands.measure).withColumn(
        "sort_position", bands.position()
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one ``genre`` row per tag, keeping duplicates and ``Unknown``."""
    return df.withColumn("genre", explode(parse_genre_tags("genres"))).drop("genres")


@dataclass(frozen=True)
class TallyCube:
    """Materialized catalog aggregates for every facet, split by whether rows meet ``min_votes``.

    ``cells`` has only a few rows per decade and genre, regardless of catalog size. It is coalesced
    to a single partition, so downstream queries need no shuffle.
    """

    cells: DataFrame
    min_votes: int

    @classmethod
    def of(cls, catalog: DataFrame, min_votes: int = MIN_VOTES) -> Self:
        """Build the cube in one catalog scan, pre-aggregating before exploding genres."""
        keys = {"decade": decade_of("start_year"), "rated": isnotnull("average_rating")}
        for bands in _CUBE_BANDS:
            # Position 0 means the value is outside all bands; null means it is missing.
            keys[bands.name] = when(
                isnotnull(bands.measure), zeroifnull(bands.position())
            )
        keyed = flag_high_confidence(catalog, min_votes).withColumns(keys)

        def build_cell_sql(
            facet: str, condition: str, genre="NULL", decade="NULL", position="NULL"
        ) -> str:
            return f"""struct('{facet}' AS facet, {condition} AS counts, string({genre}) AS genre,
                bigint({decade}) AS decade, int({position}) AS sort_position)"""

        decade_condition = "rated AND decade IS NOT NULL"
        per_row_cells = [
            build_cell_sql("overall", "true"),
            build_cell_sql("decade", decade_condition, decade="decade"),
        ] + [
            build_cell_sql(
                name, f"rated AND {name} IS NOT NULL", position=f"nullif({name}, 0)"
            )
            for name in (bands.name for bands in _CUBE_BANDS)
        ]
        per_tag_cells = [
            build_cell_sql("genre", "rated AND tag IS NOT NULL", "tag"),
            build_cell_sql(
                "decade_genre",
                f"{decade_condition} AND tag IS NOT NULL",
                "tag",
                "decade",
            ),
        ]
        # Give unrated or untagged rows a single null tag, so each is counted as excluded once.
        tags_expr = "IF(rated AND size(tags) > 0, tags, array(NULL))"
        facets_expr = f"""inline(array({", ".join(per_row_cells)})
            || flatten(transform({tags_expr}, tag -> array({", ".join(per_tag_cells)}))))"""
        faceted = (
            tally(keyed, "genres", "in_subset", *keys)
            .withColumn("tags", parse_genre_tags("genres"))
            .selectExpr("* EXCEPT (decade)", facets_expr)
        )
        cells = merge_tallies(
            faceted,
            "facet",
            "counts",
            "genre",
            "decade",
            "sort_position",
            "rated",
            "in_subset",
        )
        return cls(checkpoint(cells).coalesce(1), min_votes)

    def left_out(self, facet: Facet) -> DataFrame:
        """Return aggregates, including ``rated``, for rows with no label in a single-key facet."""
        has_label = expr(
            "counts AND coalesce(genre, string(decade), string(sort_position)) IS NOT NULL"
        )
        return self._cells_of(facet).filter(~has_label)

    def counted(self, facet: Facet) -> DataFrame:
        """Return aggregates for the rows included in a facet."""
        return self._cells_of(facet).filter("counts")

    def _cells_of(self, facet: Facet) -> DataFrame:
        if facet not in (*_FACET_KEYS, *_CUBE_BANDS):
            raise ValueError(f"the cube has no facet {facet}")
        return self.cells.filter(
            col("facet") == (facet if facet in _FACET_KEYS else facet.name)
        )


Catalog = DataFrame | TallyCube


def aggregate_by_facet(catalog: Catalog, facet: Facet) -> DataFrame:
    """Return one aggregate row per facet group. Only ``overall`` includes unrated rows."""
    return merge_tallies(
        _compute_partial_aggregates(catalog, facet, None), *_get_grouping_keys(facet)
    )


def compare_by_facet(catalog: Catalog, facet: Facet, min_votes: int) -> DataFrame:
    """Compare each facet group with its subset of rows that have at least ``min_votes``."""
    return compare_subset(
        _compute_partial_aggregates(catalog, facet, min_votes).groupBy(
            *_get_grouping_keys(facet)
        )
    )


def _get_grouping_keys(facet: Facet) -> list[str]:
    return ["sort_position"] if isinstance(facet, Bands) else _FACET_KEYS[facet]


def _compute_partial_aggregates(
    catalog: Catalog, facet: Facet, min_votes: int | None
) -> DataFrame:
    if isinstance(catalog, TallyCube):
        if min_votes not in (None, catalog.min_votes):
            raise ValueError(
                f"the cube was tallied for a minimum of {catalog.min_votes} votes"
            )
        return catalog.counted(facet)
    df, keys = catalog, _get_grouping_keys(facet)
    if min_votes is not None:
        df, keys = flag_high_confidence(catalog, min_votes), [*keys, "in_subset"]
    if isinstance(facet, Bands):
        df = get_rated_with_band(df, facet)
    if "decade" in keys:
        df = get_rated_with_decade(df)
    if "genre" not in keys:
        return tally(df, *keys)
    # ``genres`` has low cardinality, so pre-aggregate on the raw string before exploding it.
    other_keys = (key for key in keys if key != "genre")
    return explode_genres(
        tally(filter_rated_with_value(df, "genres"), "genres", *other_keys)
    )
