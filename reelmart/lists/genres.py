"""Genre distribution of each cohort, over time and relative to the catalog.

Genres exclude the ``Unknown`` tag. Counts are of distinct titles, including unrated ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    map_keys,
    zeroifnull,
)

from reelmart.catalog.summaries import MEASURES
from reelmart.functions.numbers import safe_ratio
from reelmart.functions.text import parse_known_genre_tags
from reelmart.operators.ranking import first_per_key, with_row_number
from reelmart.operators.tallies import merge_tallies, tally_aggregates, with_means
from reelmart.schemas import quoted
from reelmart.sources.scratch import checkpoint

# HyperLogLog sketches with 2^15 buckets count distinct ids with a standard error of about 0.6%.
_SKETCH_BITS = 15


def split_genres(titles: DataFrame) -> DataFrame:
    """Explode each input row into one row per distinct genre."""
    return titles.withColumn(
        "genre", explode(array_distinct(parse_known_genre_tags("genres")))
    )


def genre_tallies(cohorts: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate titles by cohort, genre and ``keys``.

    A title with a duplicate tag is counted once, but each occurrence contributes to the means.
    """
    with_tags = cohorts.withColumn("tags", parse_known_genre_tags("genres"))
    exploded = with_tags.selectExpr("*", "posexplode_outer(tags) AS (place, genre)")
    distinct_titles = expr(
        "count_if(array_position(tags, genre) = place + 1) AS distinct_titles"
    )
    return (
        exploded.filter("genre IS NOT NULL")
        .groupBy("crawl_id", *keys, "genre")
        .agg(distinct_titles, *tally_aggregates())
        .drop("title_count")
        .withColumnRenamed("distinct_titles", "title_count")
    )


def genre_structure(tallies: DataFrame) -> DataFrame:
    """Roll up :func:`genre_tallies` by cohort and genre, ranked by descending title count."""
    summary = with_means(merge_tallies(tallies, "crawl_id", "genre"))
    order = [desc("title_count"), "genre"]
    return with_row_number(
        summary.select("crawl_id", "genre", *MEASURES), order, ["crawl_id"]
    )


def decade_genre_cells(tallies: DataFrame) -> DataFrame:
    """Return the title count and mean rating per decade and genre from :func:`genre_tallies`."""
    cells = with_means(tallies.filter("decade IS NOT NULL"))
    return cells.select("crawl_id", "decade", "genre", "title_count", "mean_rating")


def decade_genre_hotspots(cells: DataFrame) -> DataFrame:
    """Return each decade's largest genre in :func:`decade_genre_cells`, breaking ties by rating."""
    order = [desc("title_count"), desc_nulls_last("mean_rating"), "genre"]
    top_genres = first_per_key(cells, ["crawl_id", "decade"], order).selectExpr(
        "crawl_id",
        "decade",
        "genre AS top_genre_by_count",
        "title_count AS top_genre_count",
        "mean_rating AS top_genre_mean_rating",
    )
    return with_row_number(top_genres, ["decade"], ["crawl_id"])


def build_decade_genre_matrix(cells: DataFrame) -> DataFrame:
    """Reshape :func:`decade_genre_cells` into a zero-filled ``title_counts`` array per decade.

    Genres vary by cohort, so each row includes the matrix's column labels in ``genre_names``.
    """
    genre_names_expr = "sort_array(array_distinct(flatten(collect_list(map_keys(counts))))) AS genre_names"
    return (
        cells.groupBy("crawl_id", "decade")
        .agg(
            expr("map_from_entries(collect_list(struct(genre, title_count))) AS counts")
        )
        .groupBy("crawl_id")
        .agg(
            expr(genre_names_expr), expr("collect_list(struct(decade, counts)) AS rows")
        )
        .selectExpr("crawl_id", "genre_names", "inline(rows)")
        .selectExpr(
            "crawl_id",
            "decade",
            "genre_names",
            "transform(genre_names, name -> coalesce(counts[name], 0L)) AS title_counts",
        )
    )


def pivot_decade_genres(cells: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return the counts of :func:`build_decade_genre_matrix` with one column per given genre."""
    pivoted = (
        cells.groupBy("crawl_id", "decade")
        .pivot("genre", list(genres))
        .sum("title_count")
    )
    return pivoted.withColumns({genre: zeroifnull(quoted(genre)) for genre in genres})


def top_genre_trends(cells: DataFrame, count: int = 6) -> DataFrame:
    """Return zero-filled title counts by decade for each cohort's ``count`` largest genres."""
    series = cells.groupBy("crawl_id", "genre").agg(
        expr("sum(title_count) AS total"),
        expr("map_from_entries(collect_list(struct(decade, title_count))) AS counts"),
    )
    cohort_decades = collect_list(map_keys("counts")).over(
        Window.partitionBy("crawl_id")
    )
    with_decades = series.withColumn("decades", array_distinct(flatten(cohort_decades)))
    return (
        with_row_number(
            with_decades, [desc("total"), "genre"], ["crawl_id"], name="genre_rank"
        )
        .filter(col("genre_rank") <= count)
        .withColumn("decade", explode("decades"))
        .selectExpr(
            "crawl_id",
            "genre",
            "decade",
            "genre_rank",
            "coalesce(counts[decade], 0L) AS title_count",
        )
    )


def compute_genre_penetration(cohorts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the share of each genre's catalog titles in each cohort, ranked highest first.

    ``catalog`` needs only ``tconst`` and ``genres``, and may contain duplicate ids.
    ``cohort_share`` is the genre's share of all titles in the cohort, including untagged ones. The
    result is empty if the catalog has no genres.
    """
    # Checkpointing this small table gives Spark its size, so the join below avoids a shuffle.
    catalog_counts = checkpoint(
        split_genres(catalog)
        .groupBy("genre")
        .agg(expr("count(DISTINCT tconst) AS full_count"))
    )
    # Also count every title under a null genre to get the cohort size in the same pass.
    tags = array_distinct(parse_known_genre_tags(coalesce("genres", lit(""))))
    cohort_counts = (
        cohorts.select("crawl_id", explode(array_append(tags, None)).alias("genre"))
        .groupBy("crawl_id", "genre")
        .agg(expr("count(*) AS cohort_count"))
        .withColumn(
            "cohort_size", F.max("cohort_count").over(Window.partitionBy("crawl_id"))
        )
    )
    penetration = (
        cohort_counts.filter(isnotnull("genre") & catalog_counts.exists())
        .join(catalog_counts, "genre", "left")
        .select(
            "crawl_id",
            "genre",
            "cohort_count",
            "full_count",
            safe_ratio("cohort_count", "full_count").alias("penetration_ratio"),
            safe_ratio("cohort_count", "cohort_size").alias("cohort_share"),
        )
    )
    return with_row_number(
        penetration, [desc_nulls_last("penetration_ratio"), "genre"], ["crawl_id"]
    )


def approx_genre_penetration(cohorts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the share of each genre's catalog titles that appear in any list.

    Distinct ids are counted with HyperLogLog sketches, so only one sketch per genre and task is
    shuffled. ``listing_count``, the number of cohort rows with the genre, is exact.
    """
    approx_title_count = hll_sketch_estimate(hll_sketch_agg("tconst", _SKETCH_BITS))
    catalog_counts = (
        split_genres(catalog)
        .groupBy("genre")
        .agg(approx_title_count.alias("full_count"))
    )
    listed_counts = (
        split_genres(cohorts)
        .groupBy("genre")
        .agg(
            expr("count(*) AS listing_count"), approx_title_count.alias("listed_titles")
        )
    )
    joined = listed_counts.join(catalog_counts, "genre", "left").fillna(0, "full_count")
    return joined.withColumn(
        "penetration_ratio", safe_ratio("listed_titles", "full_count")
    )


def genre_bias(structure: DataFrame, catalog_genres: DataFrame) -> DataFrame:
    """Rank the genres in :func:`genre_structure` by descending cohort-to-catalog ratio.

    Unlike :func:`compute_genre_penetration`, the denominator comes from the catalog's genre
    summary, which counts tag occurrences in rated rows. A genre missing from that summary gets a
    count of 0 and a null ratio.
    """
    cohort_counts = structure.selectExpr(
        "crawl_id", "genre", "title_count AS cohort_count"
    )
    catalog_counts = catalog_genres.selectExpr("genre", "title_count AS full_count")
    ratio = safe_ratio("cohort_count", "full_count").alias("cohort_to_full_ratio")
    joined = cohort_counts.join(catalog_counts, "genre", "left").select(
        *cohort_counts.columns, "full_count", ratio
    )
    order = [desc_nulls_last("cohort_to_full_ratio"), "genre"]
    return with_row_number(joined.fillna(0, "full_count"), order, ["crawl_id"])
