"""Check each list against the rating range of the search that produced it.

A direct range join would cost O(lists * titles). Instead, the bounds of all ranges split the rating
scale into segments, which form the leaves of a segment tree. Each range is the union of a few tree
nodes and each title belongs to a few nodes, so only equi-joins are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc_nulls_last, expr, zeroifnull

from reelmart.crawls.requests import DEFAULT_SEARCH
from reelmart.functions.numbers import safe_ratio
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.ranking import union_by_name
from reelmart.operators.skew import lookup_join
from reelmart.sources.scratch import checkpoint

_RATING_BOUNDS = ("min_rating", "max_rating")


def compute_search_coverage(
    lists: DataFrame, runs: DataFrame, titles: DataFrame
) -> DataFrame:
    """Compute each list's out-of-range title count and its coverage of in-range catalog titles.

    ``lists`` must be cleaned and should be materialized, and ``titles`` must have one row per id.
    Bounds are inclusive and fall back to their defaults when null or NaN; a reversed range is
    empty. The list's ratings determine which titles are out of range, and the catalog's determine
    which qualify. ``top_missed_tconst`` is the most voted qualifying title missing from the list,
    with null votes sorted last and ties broken by the lowest id.
    """
    ranges = checkpoint(
        lists.select("crawl_id")
        .distinct()
        .join(runs.select("crawl_id", *_RATING_BOUNDS), "crawl_id", "left")
        .fillna({bound: DEFAULT_SEARCH[bound] for bound in _RATING_BOUNDS})
    )
    rated_titles = checkpoint(
        titles.select("tconst", "average_rating", "num_votes").dropna(
            subset="average_rating"
        )
    )
    range_nodes, rating_nodes = _build_segment_tree_nodes(ranges, rated_titles)
    title_nodes = lookup_join(
        rated_titles, rating_nodes, ["average_rating"], "inner"
    ).selectExpr("explode(nodes) AS node", "tconst", "num_votes")
    by_votes = OrderedGroups.all_large(
        title_nodes, ["node"], [desc_nulls_last("num_votes"), "tconst"]
    )
    ranked_titles = checkpoint(by_votes.row_number("place").rows())

    ranks_by_title = ranked_titles.groupBy("tconst").agg(
        expr("collect_list(struct(node, place)) AS places")
    )
    listed_titles = lookup_join(
        lists.select("crawl_id", "tconst", "average_rating"), range_nodes, ["crawl_id"]
    )
    members = checkpoint(
        lookup_join(listed_titles, ranks_by_title, ["tconst"]).selectExpr(
            "crawl_id",
            "average_rating NOT BETWEEN min_rating AND max_rating AS off_range",
            # The nodes of a range are disjoint, so a title matches at most one.
            "get(filter(places, held -> array_contains(nodes, held.node)), 0) AS held",
        )
    )
    counts = members.groupBy("crawl_id").agg(
        expr("count(*) AS cohort_rows"),
        expr("count_if(off_range) AS off_range_titles"),
        expr("count(held) AS captured_titles"),
    )
    return counts.join(
        _summarize_qualifying_titles(range_nodes, members, ranked_titles),
        "crawl_id",
        "left",
    ).select(
        "crawl_id",
        "cohort_rows",
        "off_range_titles",
        zeroifnull("qualifying_titles").alias("qualifying_titles"),
        "captured_titles",
        safe_ratio("captured_titles", "qualifying_titles").alias("coverage"),
        "top_missed_tconst",
    )


def _build_segment_tree_nodes(
    ranges: DataFrame, rated_titles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``nodes`` covering each range, and the subset of them containing each rating.

    Nodes are indexed as in a binary heap, so the parent of node ``n`` is ``n // 2``.
    """
    # For equal values, a lower bound sorts before the rating and an upper bound after it.
    tie_breakers = {"min_rating": -1, "average_rating": 0, "max_rating": 1}
    points = union_by_name(
        (ranges if side else rated_titles).selectExpr(
            f"{name} AS value", f"{side} AS side"
        )
        for name, side in tie_breakers.items()
    )
    ordered = OrderedGroups.all_large(points.distinct(), [], ["value", "side"])
    segments = checkpoint(ordered.running_sum("segment", F.abs("side")).rows())
    height = (segments.selectExpr("max(segment)").first()[0] or 0).bit_length()

    def get_leaf_nodes(name: str) -> DataFrame:
        column_segments = segments.filter(col("side") == tie_breakers[name])
        return column_segments.selectExpr(
            f"value AS {name}", f"segment + {1 << height} AS {name}_leaf"
        )

    for bound in _RATING_BOUNDS:
        ranges = lookup_join(ranges, get_leaf_nodes(bound), [bound])
    start = "(shiftright(min_rating_leaf - 1, up) + 1)"
    stop = "shiftright(max_rating_leaf, up)"
    boundary_nodes = f"array(IF({start} % 2 = 1, {start}, NULL), IF({stop} % 2 = 1, {stop} - 1, NULL))"
    covering_nodes = f"transform(sequence(0, {height}), up -> IF({start} < {stop}, {boundary_nodes}, array()))"
    range_nodes = checkpoint(
        ranges.selectExpr(
            "crawl_id",
            *_RATING_BOUNDS,
            f"array_compact(flatten({covering_nodes})) AS nodes",
        )
    )
    ancestors_expr = f"explode(transform(sequence(0, {height}), up -> shiftright(average_rating_leaf, up)))"
    used_nodes = range_nodes.selectExpr("explode(nodes) AS node").distinct()
    rating_ancestors = get_leaf_nodes("average_rating").selectExpr(
        "average_rating", f"{ancestors_expr} AS node"
    )
    nodes_by_rating = rating_ancestors.join(used_nodes, "node", "semi").groupBy(
        "average_rating"
    )
    return range_nodes, nodes_by_rating.agg(collect_list("node").alias("nodes"))


def _summarize_qualifying_titles(
    range_nodes: DataFrame, members: DataFrame, ranked_titles: DataFrame
) -> DataFrame:
    """Count the qualifying titles for each list and find the most voted one missing from it."""
    # Within a node, the first rank missing from a list is either 1 or a listed title's rank plus 1.
    candidate_ranks = union_by_name(
        [
            range_nodes.selectExpr(
                "crawl_id", "explode(nodes) AS node", "1L AS place", "false AS taken"
            ),
            members.filter("held IS NOT NULL").selectExpr(
                "crawl_id",
                "held.node",
                "stack(2, held.place, true, held.place + 1, false) AS (place, taken)",
            ),
        ]
    )
    first_missing_ranks = checkpoint(
        candidate_ranks.groupBy("crawl_id", "node", "place")
        .agg(F.max("taken").alias("taken"))
        .filter("NOT taken")
        .groupBy("crawl_id", "node")
        .agg(F.min("place").alias("place"))
    )
    with_node_size = lookup_join(
        first_missing_ranks, ranked_titles.groupBy("node").count(), ["node"]
    )
    top_missed_expr = "min(IF(tconst IS NULL, NULL, struct(num_votes IS NULL, -num_votes, tconst))).tconst"
    return (
        lookup_join(with_node_size, ranked_titles, ["node", "place"])
        .groupBy("crawl_id")
        .agg(
            expr("sum(count) AS qualifying_titles"),
            expr(f"{top_missed_expr} AS top_missed_tconst"),
        )
    )
