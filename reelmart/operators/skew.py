"""Isolate hot keys so that joins, windows and quantiles never process one in a single task.

Adaptive query execution (AQE) splits a skewed partition only in a join of two plain shuffles. It
does not help windows, joins against an aggregate, or the nullable side of an outer join. These
operators first run a small job to count rows per key, then use a separate plan for keys above
``spark.reelmart.hotKeyRows``. The choice of plan never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, pmod, xxhash64

from reelmart.operators.ranking import union_by_name
from reelmart.schemas import quoted
from reelmart.sources.scratch import bucketed_checkpoint

HOT_KEY_ROWS_SETTING = "spark.reelmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Only the most frequent keys are isolated. Any key beyond this cap holds less than 1/4096 of the
# rows and uses the standard plan.
MAX_HOT_KEYS = 4096


@dataclass(frozen=True)
class KeySplit:
    """Rows split by key into ``ordinary`` and ``hot``. ``hot`` is None if there are no hot keys."""

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> KeySplit:
        """Apply ``func`` to both parts. It must process each key independently."""
        hot_df = None if self.hot is None else func(self.hot)
        return replace(self, ordinary=func(self.ordinary), hot=hot_df)

    def gather(self) -> KeySplit:
        """Repartition non-hot rows by key so later aggregations and windows share one shuffle."""
        return replace(self, ordinary=self.ordinary.repartition(*self.keys))

    def bucketed(self) -> KeySplit:
        """Like :meth:`gather`, but write a bucketed checkpoint so queries can share the shuffle."""
        return replace(self, ordinary=bucketed_checkpoint(self.ordinary, self.keys))

    def lookup(self, table: DataFrame, how: str = "left") -> KeySplit:
        """Perform a ``left`` or ``inner`` join to a lookup table with at most one row per key.

        Lookup rows for hot keys are broadcast to avoid shuffling the hot rows. The broadcast has
        one row per hot key, so at most :data:`MAX_HOT_KEYS` rows.
        """
        if self.hot is None:
            return replace(self, ordinary=self.ordinary.join(table, self.keys, how))
        return replace(
            self,
            ordinary=self.ordinary.join(table.filter(~self.is_hot), self.keys, how),
            hot=self.hot.join(broadcast(table.filter(self.is_hot)), self.keys, how),
        )

    def pair(self, right: DataFrame) -> KeySplit:
        """Inner-join to a table that may have any number of rows per key.

        Hot rows are salted, with as many salt values as shuffle partitions, and matching ``right``
        rows are replicated for each. Only matched hot keys are broadcast; unmatched hot rows are
        dropped before the shuffle. The salt is a row hash, so it is deterministic across retries.
        """
        if self.hot is None:
            return replace(self, ordinary=self.ordinary.join(right, self.keys))
        num_salts = int(right.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_right_df = right.filter(self.is_hot)
        matched_keys_df = broadcast(hot_right_df.select(*self.keys).distinct())
        salted_df = self.hot.join(matched_keys_df, self.keys, "left_semi").withColumn(
            "_slice", pmod(xxhash64("*"), num_salts)
        )
        replicated_df = hot_right_df.withColumn(
            "_slice", expr(f"explode(sequence(0L, {num_salts - 1}L))")
        )
        return replace(
            self,
            ordinary=self.ordinary.join(right.filter(~self.is_hot), self.keys),
            hot=salted_df.join(replicated_df, [*self.keys, "_slice"]).drop("_slice"),
        )

    def rows(self) -> DataFrame:
        """Return the union of the non-hot and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the row count above which a key is hot, from the DataFrame's session config."""
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> KeySplit:
    """Count rows per key and split the input into hot and non-hot keys.

    Keys are matched by hash, which handles null and composite keys uniformly and gives a filter
    that Spark pushes down below upstream aggregations on the same keys. The input is scanned once
    for the count and again for each part, so materialize it first if it is expensive to compute.
    """
    # Cast first: hashes depend on the data type, which may differ in a table joined later.
    cast_keys = (f"try_cast({quoted(key)} AS {dict(rows.dtypes)[key]})" for key in keys)
    key_hash_sql = f"xxhash64({', '.join(cast_keys)})"
    key_counts_df = (
        rows.selectExpr(f"{key_hash_sql} AS key_hash").groupBy("key_hash").count()
    )
    hot_counts_df = key_counts_df.filter(f"count > {get_hot_key_threshold(rows)}")
    hot_keys = hot_counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS)
    if not hot_keys:
        return KeySplit(list(keys), rows)
    is_hot = expr(
        f"{key_hash_sql} IN ({', '.join(f'{row.key_hash}L' for row in hot_keys)})"
    )
    return KeySplit(list(keys), rows.filter(~is_hot), rows.filter(is_hot), is_hot)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with at most one row per key."""
    return split_hot_keys(rows, keys).lookup(table, how).rows()


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames on non-unique keys, salting keys that are hot on either side."""
    left_split = split_hot_keys(left, keys)
    right_split = split_hot_keys(right, keys)
    ordinary_joined_df = right_split.pair(left_split.ordinary).rows()
    joined_df = (
        ordinary_joined_df
        if left_split.hot is None
        else ordinary_joined_df.unionByName(left_split.pair(right).hot)
    )
    return joined_df.select(
        *map(quoted, dict.fromkeys([*keys, *left.columns, *right.columns]))
    )


def many_to_many_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two DataFrames on non-unique keys that may be skewed on either side.

    AQE can split skewed partitions only on the left side of a left join, so keys that are hot on
    the right use a salted inner join.
    """
    right_split = split_hot_keys(right, keys)
    if right_split.hot is None:
        return left.join(right, right_split.keys, "left")
    hot_keys_df = broadcast(right_split.hot.select(*keys).distinct())
    return union_by_name(
        [
            left.filter(~right_split.is_hot).join(
                right_split.ordinary, right_split.keys, "left"
            ),
            right_split.pair(left).hot,
            left.filter(right_split.is_hot).join(
                hot_keys_df, right_split.keys, "left_anti"
            ),
        ]
    )
