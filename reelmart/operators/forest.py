"""Compute node depths in forests with integer node ids and chains of any length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from reelmart.operators.ranking import union_by_name
from reelmart.operators.skew import lookup_join
from reelmart.sources.scratch import checkpoint, stores_result

# Number of consecutive node ids per block, which bounds the size of each window partition.
BLOCK_SIZE = 4096


@stores_result
def forest_depths(nodes: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return ``scope, node, depth`` for every node reachable from a root. Roots have depth 1.

    ``nodes`` has one row per ``scope`` and integer ``node``, with its ``parent`` in the same scope,
    or null for a root. Nodes in or below a cycle, or below a missing parent, are excluded.

    Runs in which each node's parent is the preceding id are contracted into their first node, the
    head. Only heads take part in pointer doubling, so a mostly sequential chain needs very few
    iterations, and any other chain of length n needs O(log n).
    """
    window = Window.partitionBy(
        "scope", expr(f"node - pmod(node, {block_size})")
    ).orderBy("node")
    continues_run = expr("parent + 1 = node") & (
        lag("node").over(window) == col("parent")
    )
    runs = checkpoint(
        nodes.withColumn("continues", continues_run)
        .withColumn("head", expr("max(IF(continues, NULL, node))").over(window))
        .select("scope", "node", "parent", "head")
    )
    heads = runs.filter("node = head").drop("head")
    roots = heads.filter("parent IS NULL").selectExpr("scope", "node", "1L AS steps")
    parent_lookup = runs.selectExpr(
        "scope", "node AS parent", "head AS ancestor", "node - head + 1 AS steps"
    )
    edges = lookup_join(
        heads.filter("parent IS NOT NULL"), parent_lookup, ["scope", "parent"], "inner"
    )
    head_depths = _double_pointers(union_by_name([roots, edges.drop("parent")]))
    joined = runs.join(
        head_depths.selectExpr("scope", "node AS head", "steps"), ["scope", "head"]
    )
    return joined.selectExpr("scope", "node", "steps + node - head AS depth")


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Replace each ``ancestor`` with its own ancestor until no more nodes reach a root.

    A null ancestor marks a resolved node, whose ``steps`` is its depth. Depths are contiguous, so if
    an iteration resolves nothing, the remaining nodes can never resolve. Pointers converge on shared
    ancestors as they jump, so hot keys are detected again in every iteration.
    """
    prev_resolved_count = 0
    while True:
        pointers = checkpoint(pointers)
        resolved = pointers.filter("ancestor IS NULL")
        counts = pointers.selectExpr("count_if(ancestor IS NULL)", "count(ancestor)")
        resolved_count, unresolved_count = counts.first()
        if unresolved_count == 0 or resolved_count == prev_resolved_count:
            return resolved
        prev_resolved_count = resolved_count
        ancestors = pointers.selectExpr(
            "scope", "node AS ancestor", "ancestor AS next", "steps AS more"
        )
        unresolved = pointers.filter("ancestor IS NOT NULL")
        updated = lookup_join(
            unresolved, ancestors, ["scope", "ancestor"], "inner"
        ).selectExpr("scope", "node", "next AS ancestor", "steps + more AS steps")
        pointers = resolved.unionByName(updated)
