"""Audit the rows that the catalog merge keeps, drops and duplicates, without running the join.

The joined row count for an id is the product of its row counts in the two dumps, so each audit
needs only one group-by, even when the join output would be very large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalog.merge import JOIN_TYPES
from reelmart.operators.cleaning import count_missing_fields
from reelmart.operators.ranking import union_by_name
from reelmart.schemas import BASICS_SCHEMA, RATINGS_SCHEMA

_RATING_FIELD_COUNT = len(RATINGS_SCHEMA) - 1


def _count_missing_fields(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union the cleaned dumps, keeping each row's id and missing-field count."""
    return union_by_name(
        [
            basics.select(
                "tconst", count_missing_fields(BASICS_SCHEMA).alias("basics_gaps")
            ),
            ratings.select(
                "tconst", count_missing_fields(RATINGS_SCHEMA).alias("ratings_gaps")
            ),
        ]
    )


def audit_merge(
    basics: DataFrame, ratings: DataFrame, missing_limits: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Return the merge row counts for each combination of join type and missing-field limit."""

    def build_matched_count_sql(limit: int) -> str:
        return " + ".join(
            f"count_if(ratings_gaps = {missing}) * count_if(basics_gaps > {limit - missing})"
            for missing in range(_RATING_FIELD_COUNT + 1)
        )

    def build_unmatched_count_sql(limit: int) -> str:
        return f"IF(count(ratings_gaps) = 0, count_if(basics_gaps > {limit - _RATING_FIELD_COUNT}), 0)"

    def build_row_count_sql(join_type: str, limit: int) -> str:
        """Build SQL counting an id's joined rows missing over ``limit`` fields; -1 counts all."""
        return build_matched_count_sql(limit) + (
            f" + {build_unmatched_count_sql(limit)}" if join_type == "left" else ""
        )

    cases = [
        (join_type, int(limit)) for join_type in JOIN_TYPES for limit in missing_limits
    ]
    dump_count_exprs = {
        "rows_after_clean_basics": "count(basics_gaps)",
        "rows_after_clean_ratings": "count(ratings_gaps)",
        "unmatched_ratings": "IF(count(basics_gaps) = 0, count(ratings_gaps), 0)",
    }
    count_exprs = dump_count_exprs | {
        f"joined_{join_type}": build_row_count_sql(join_type, -1)
        for join_type in JOIN_TYPES
    }
    for index, (join_type, limit) in enumerate(cases):
        count_exprs[f"dropped_{index}"] = (
            build_row_count_sql(join_type, limit) if limit > 0 else "0L"
        )

    totals = (
        _count_missing_fields(basics, ratings)
        .groupBy("tconst")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs))
    )
    stack_args = ", ".join(
        f"'{join_type}', {limit}L, joined_{join_type}, dropped_{index}"
        for index, (join_type, limit) in enumerate(cases)
    )
    return totals.selectExpr(
        *dump_count_exprs,
        f"stack({len(cases)}, {stack_args}) AS (join_type, max_missing_fields, joined, dropped)",
    ).selectExpr(
        "join_type",
        "max_missing_fields",
        *dump_count_exprs,
        "joined AS rows_joined",
        "dropped AS rows_dropped",
        "joined - dropped AS rows_after_merge",
    )


def find_duplicate_catalog_ids(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each id that is duplicated in the left-joined catalog, with its ``row_count``."""
    ids = union_by_name(
        [
            basics.selectExpr("tconst", "true AS in_basics"),
            ratings.selectExpr("tconst", "true AS in_ratings"),
        ]
    )
    row_count = F.expr("count(in_basics) * greatest(count(in_ratings), 1) AS row_count")
    return ids.groupBy("tconst").agg(row_count).filter("row_count > 1")
