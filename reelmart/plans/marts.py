"""Compare the four published catalog marts with the published titles, or with earlier versions."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmart.catalog import summaries
from reelmart.catalog.facets import Catalog, Facet, TallyCube
from reelmart.functions.bands import CATALOG_RUNTIME_BANDS, CATALOG_VOTE_BANDS, Bands
from reelmart.operators.ranking import label_order, union_by_name, with_row_number
from reelmart.operators.tallies import merge_tallies, with_means
from reelmart.plans.load import PUBLISHED_TABLES, TITLES
from reelmart.sources.frames import create_empty_df
from reelmart.sources.warehouse import Warehouse

_EXCLUDED_GROUPS = {"left out, rated": "rated", "left out, unrated": "NOT rated"}


class Mart(NamedTuple):
    """A catalog mart's grouping dimension and aggregation function."""

    facet: Facet
    summarize: Callable[[Catalog], DataFrame]


CATALOG_MARTS = {
    "mart_stage1_genre_rating": Mart("genre", summaries.genre_summary),
    "mart_stage1_decade_rating": Mart("decade", summaries.decade_summary),
    "mart_stage1_runtime_bins": Mart(
        CATALOG_RUNTIME_BANDS, summaries.runtime_bin_summary
    ),
    "mart_stage1_votes_bins": Mart(CATALOG_VOTE_BANDS, summaries.votes_bin_summary),
}


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union marts into a single partition with ``table_name``, ``label`` and measure columns."""

    def normalize_mart(name: str, df: DataFrame) -> DataFrame:
        facet = CATALOG_MARTS[name].facet
        label_col = facet.name if isinstance(facet, Bands) else facet
        measures = (measure for measure in summaries.MEASURES if measure in df.columns)
        return df.selectExpr(
            f"'{name}' AS table_name", f"string({label_col}) AS label", *measures
        )

    return union_by_name(
        normalize_mart(name, df) for name, df in marts.items()
    ).coalesce(1)


def read_published_marts(warehouse: Warehouse) -> DataFrame:
    """Read the fully published catalog marts and combine them with :func:`union_marts`."""
    schemas = {table.name: table.source.schema for table in PUBLISHED_TABLES}

    def read_or_empty(name: str) -> DataFrame:
        exists = warehouse.has(name)
        return (
            warehouse.table(name)
            if exists
            else create_empty_df(warehouse.spark, schemas[name])
        )

    return union_marts({name: read_or_empty(name) for name in CATALOG_MARTS})


def join_for_comparison(
    df: DataFrame, other_df: DataFrame, count_alias: str, mean_alias: str
) -> DataFrame:
    """Full outer join ``other_df``'s count and mean rating. An unmatched side gets 0 and null."""
    renamed = other_df.selectExpr(
        "table_name", "label", f"title_count {count_alias}", f"mean_rating {mean_alias}"
    )
    return df.join(renamed, ["table_name", "label"], "full").fillna(
        0, ["title_count", count_alias]
    )


def reconcile_marts(warehouse: Warehouse) -> DataFrame:
    """Compare each stored mart row with the same aggregate recomputed from the title table.

    Assumes unique title ids. Two extra rows per mart count the rated and unrated titles that match
    none of its labels. These, and any stored bin with an unknown label, sort last. No table is
    modified.
    """
    warehouse.require([TITLES.name, *CATALOG_MARTS])
    cube = TallyCube.of(warehouse.table(TITLES.name))

    def reconcile(name: str, mart: Mart) -> DataFrame:
        excluded_groups = (
            with_means(
                merge_tallies(cube.left_out(mart.facet).filter(condition))
            ).selectExpr(
                f"'{name}' AS table_name",
                f"'{label}' AS label",
                "title_count",
                "mean_rating",
            )
            for label, condition in _EXCLUDED_GROUPS.items()
        )
        recomputed = union_by_name(
            [union_marts({name: mart.summarize(cube)}), *excluded_groups]
        )
        stored = union_marts({name: warehouse.table(name)})
        joined = join_for_comparison(
            recomputed, stored, "mart_count", "mart_mean_rating"
        )
        return with_row_number(joined, [_label_sort_key(mart.facet), "label"])

    columns = (
        "mart_count",
        "mart_mean_rating",
        "title_count",
        "mean_rating",
        "sort_position",
    )
    reconciled = union_by_name(
        reconcile(name, mart) for name, mart in CATALOG_MARTS.items()
    )
    return reconciled.select("table_name", "label", *columns)


def _label_sort_key(facet: Facet) -> Column:
    if isinstance(facet, Bands):
        return label_order("label", facet.labels)
    if facet == "decade":
        return col("label").try_cast("bigint").asc_nulls_last()
    return col("label").isin(*_EXCLUDED_GROUPS)
