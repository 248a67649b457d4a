"""Estimate the stability of the top-rated genre ranking with a Poisson bootstrap."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64, zeroifnull

from reelmart.catalog.facets import explode_genres, filter_rated_with_value
from reelmart.catalog.robustness import MIN_GENRE_TITLES
from reelmart.catalog.summaries import filter_min_support
from reelmart.functions.text import parse_genre_tags
from reelmart.operators.ranking import with_row_number
from reelmart.operators.tallies import merge_tallies, tally, with_means
from reelmart.sources.scratch import checkpoint

# Round resampled means before ranking so that floating-point error never breaks a tie.
_MEAN_DECIMALS = 10


def bootstrap_genre_ranks(
    catalog: DataFrame,
    num_resamples: int = 512,
    top: int = 10,
    min_titles: int = MIN_GENRE_TITLES,
    seed: int = 0,
) -> DataFrame:
    """Estimate the probability of ranking in the ``top`` for each genre that meets ``min_titles``.

    Each resample gives every rated row a Poisson(1) weight, shared by all of its tags. The n rows
    with the same genres and rating form a cell that is sampled once as Poisson(n), so after one
    catalog scan the cost depends only on the number of cells. Each cell seeds its own random number
    generator, which makes the result deterministic regardless of partitioning and task retries.
    """
    cells = checkpoint(
        tally(filter_rated_with_value(catalog, "genres"), "genres", "average_rating")
    )
    genres = filter_min_support(
        with_means(merge_tallies(explode_genres(cells), "genre")), min_titles
    )
    genres = genres.select("genre", "title_count", "mean_rating")

    resampled = (
        _compute_resample_totals(cells, num_resamples, seed)
        .selectExpr(
            "genre", "posexplode(arrays_zip(draws, ratings)) AS (resample, drawn)"
        )
        .groupBy("resample", "genre")
        .agg(expr("try_divide(sum(drawn.ratings), sum(drawn.draws)) AS mean"))
        .where("mean IS NOT NULL")
        .join(genres, "genre", "left_semi")
    )
    order = [F.round("mean", _MEAN_DECIMALS).desc(), "genre"]
    ranked = with_row_number(resampled, order, within=["resample"])
    top_counts = ranked.where(col("sort_position") <= top).groupBy("genre").count()
    top_share = (zeroifnull("count") / num_resamples).alias("top_ten_share")
    return genres.join(top_counts, "genre", "left").select(*genres.columns, top_share)


def _compute_resample_totals(
    cells: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute each resample's row count and rating sum, per batch of cells and genre."""

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            genre_totals: dict[str, np.ndarray] = {}
            for cell in batch.itertuples():
                counts = np.random.default_rng(abs(cell.seed)).poisson(
                    cell.title_count, num_resamples
                )
                cell_totals = np.outer([1.0, cell.average_rating], counts)
                for tag in cell.tags:
                    genre_totals[tag] = genre_totals.get(tag, 0.0) + cell_totals
            rows = [
                (tag, counts, rating_sums)
                for tag, (counts, rating_sums) in genre_totals.items()
            ]
            yield pd.DataFrame(rows, columns=["genre", "draws", "ratings"])

    seeded_cells = cells.select(
        "title_count",
        "average_rating",
        parse_genre_tags("genres").alias("tags"),
        xxhash64("genres", "average_rating", lit(seed)).alias("seed"),
    )
    return seeded_cells.mapInPandas(
        resample_batches, "genre string, draws array<double>, ratings array<double>"
    )
