"""Compare and aggregate cleaned lists across crawls."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit

from reelmart.lists.winners import flag_core_winners
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.skew import KeySplit, lookup_join, split_hot_keys
from reelmart.sources.scratch import checkpoint, stores_result

_RANK_COLUMNS = ("crawl_id", "tconst", "list_rank")


def pair_successive_crawls(lists: DataFrame, runs: DataFrame) -> DataFrame:
    """Pair each crawl that has a list with the previous such crawl of the same saved search."""
    search_runs = runs.filter("search_id IS NOT NULL").select(
        "crawl_id", "search_id", "started_at"
    )
    crawls_by_search = split_hot_keys(search_runs, ["search_id"]).transform(
        lambda crawls: crawls.join(lists.select("crawl_id").distinct(), "crawl_id")
    )
    ordered = OrderedGroups.of(crawls_by_search, ["started_at", "crawl_id"])
    paired = ordered.previous("previous_crawl_id", col("crawl_id")).rows()
    return paired.select("crawl_id", "previous_crawl_id").dropna()


def compute_rank_changes(lists: DataFrame, runs: DataFrame) -> DataFrame:
    """Report which titles entered, left or changed rank since the previous crawl of a search.

    A list belongs to at most two crawl pairs. Its rows are exploded to one per pair, then grouped
    by pair and title to compare the current and previous ranks.
    """
    ranks = checkpoint(lists.select(*_RANK_COLUMNS))
    crawl_ids_expr = "explode(array(pair.crawl_id, pair.previous_crawl_id)) AS crawl_id"
    pairs_by_crawl = (
        pair_successive_crawls(ranks, runs)
        .selectExpr("struct(crawl_id, previous_crawl_id) AS pair")
        .selectExpr("pair", crawl_ids_expr)
        .groupBy("crawl_id")
        .agg(expr("collect_list(pair) AS pairs"))
    )
    paired_ranks = (
        lookup_join(ranks, checkpoint(pairs_by_crawl), ["crawl_id"], "inner")
        .withColumn("pair", explode("pairs"))
        .groupBy("pair", "tconst")
        .agg(
            expr("max(IF(crawl_id = pair.crawl_id, list_rank, NULL)) AS list_rank"),
            expr("max(IF(crawl_id = pair.crawl_id, NULL, list_rank)) AS previous_rank"),
        )
    )
    movement = """CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN list_rank IS NULL THEN 'left'
        WHEN list_rank < previous_rank THEN 'up'
        WHEN list_rank > previous_rank THEN 'down'
        ELSE 'same' END"""
    return paired_ranks.selectExpr(
        "pair.crawl_id",
        "tconst",
        "pair.previous_crawl_id",
        "list_rank",
        "previous_rank",
        "previous_rank - list_rank AS places_gained",
        f"{movement} AS movement",
    )


def rank_titles_by_presence(lists: DataFrame) -> DataFrame:
    """Rank all titles by list count, then core winner count, then best rank."""
    flagged = flag_core_winners(
        checkpoint(lists.select(*_RANK_COLUMNS, "average_rating", "num_votes"))
    )
    title_stats = flagged.groupBy("tconst").agg(
        expr("count(*) AS list_count"),
        expr("count_if(core_winner) AS winner_count"),
        expr("min(list_rank) AS best_rank"),
        expr("min(struct(list_rank, crawl_id)).crawl_id AS best_crawl_id"),
        expr("avg(list_rank) AS mean_rank"),
    )
    order = [desc("list_count"), desc("winner_count"), "best_rank", "tconst"]
    return (
        OrderedGroups.all_large(title_stats, [], order)
        .row_number("overall_rank")
        .rows()
    )


@stores_result
def consensus_scores(lists: DataFrame, iterations: int = 10) -> DataFrame:
    """Score titles across all lists, adjusting for the strength of competition in each list.

    A title's ``standing`` is its normalized rank, (N - rank + 1) / N in a list of N titles. Every
    list starts with strength 0. Each iteration sets a title's score to its mean of standing plus
    strength, and then a list's strength to its mean of score minus standing.

    The normalized ranks are cached twice, partitioned by list and by title, so each iteration
    shuffles only scores, strengths and their partial sums.
    """
    if iterations < 1:
        raise ValueError("there must be at least one iteration")
    ranks = checkpoint(lists.select(*_RANK_COLUMNS))
    with_list_size = lookup_join(ranks, ranks.groupBy("crawl_id").count(), ["crawl_id"])
    normalized_ranks = checkpoint(
        with_list_size.selectExpr(
            "crawl_id", "tconst", "(count - list_rank + 1) / count AS standing"
        )
    )
    by_list = _cache_by_key(normalized_ranks, "crawl_id")
    by_title = _cache_by_key(normalized_ranks, "tconst")
    title_aggs = (
        expr("count(*) AS list_count"),
        expr("avg(standing + strength) AS score"),
    )
    try:
        scores = (
            normalized_ranks.withColumn("strength", lit(0.0))
            .groupBy("tconst")
            .agg(*title_aggs)
        )
        for _ in range(iterations - 1):
            scores_by_list = by_title.lookup(scores).rows().groupBy("crawl_id")
            strengths = checkpoint(
                scores_by_list.agg(expr("avg(score - standing) AS strength"))
            )
            scores = by_list.lookup(strengths).rows().groupBy("tconst").agg(*title_aggs)
        return checkpoint(scores)
    finally:
        by_list.transform(lambda df: df.unpersist())
        by_title.transform(lambda df: df.unpersist())


def _cache_by_key(df: DataFrame, key: str) -> KeySplit:
    """Cache ``df`` so that repeated lookups by ``key`` do not shuffle or sort it again."""
    split = split_hot_keys(df, [key])
    partitioned = replace(
        split, ordinary=split.ordinary.repartition(key).sortWithinPartitions(key)
    )
    return partitioned.transform(lambda part: part.persist())
