"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task. Hot groups are range-partitioned into slices
instead. The window is evaluated within each slice, and one partial aggregate per slice propagates
the result across slice boundaries. Non-hot groups use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reelmart.operators.ranking import Order, union_by_name, top_k
from reelmart.operators.skew import KeySplit, get_hot_key_threshold
from reelmart.sources.scratch import checkpoint

_WindowFrame = tuple[int, int]
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _assign_ranges(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add a range partition ID (``_range``) and a sequence number within it (``_seq``).

    Range boundaries are sampled, so the checkpoint is required for downstream reads and retries
    after executor loss to see the same slices.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_seq": monotonically_increasing_id(),
    }
    return checkpoint(partitioned_df.withColumns(position_cols))


def _repartition_by_range_id(sliced_df: DataFrame) -> DataFrame:
    """Repartition by range ID so that a window's shuffle does not hash or merge ranges together."""
    num_partitions = int(
        sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sliced_df.repartitionById(num_partitions, "_range")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Each window method adds one column."""

    keys: Sequence[str]
    order: Order
    whole: DataFrame | None
    sliced: DataFrame | None
    task_per_range: bool = False

    @classmethod
    def of(cls, split: KeySplit, order: Order) -> OrderedGroups:
        """Create ordered groups from ``split``, range-partitioning only the hot keys."""
        sliced_df = (
            None if split.hot is None else _assign_ranges(split.hot, split.keys, order)
        )
        return cls(split.keys, order, split.ordinary, sliced_df)

    @classmethod
    def all_large(
        cls, df: DataFrame, keys: Sequence[str], order: Order
    ) -> OrderedGroups:
        """Range-partition a few groups known to be large. Without keys, all rows form one group."""
        return cls(keys, order, None, _assign_ranges(df, keys, order))

    def row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        numbered_groups = replace(self, sliced=None).running_sum(name, lit(1))
        if self.sliced is None:
            return numbered_groups
        # ``_seq`` already numbers the rows within a slice, so no further shuffle is needed.
        offset_df = self._carry(
            expr("struct(count(*) AS size, min(_seq) AS first)"),
            lambda window: zeroifnull(
                F.sum("_summary.size").over(window.rowsBetween(*_PRECEDING_FRAME))
            )
            - col("_summary.first"),
        )
        sliced_df = offset_df.withColumn(name, expr("_carried + _seq + 1")).drop(
            "_carried"
        )
        return replace(numbered_groups, sliced=sliced_df)

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's cumulative sum of a non-null ``value``, including the current row."""
        return self._scan(
            name,
            value,
            aggregate=F.sum,
            frame=_CUMULATIVE_FRAME,
            per_slice=F.sum(value),
            combine=lambda local, carry: local + zeroifnull(carry),
        )

    def total(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the entire group."""
        return self._scan(
            name,
            value,
            aggregate=F.sum,
            frame=_UNBOUNDED_FRAME,
            per_slice=F.sum(value),
            combine=lambda local, carry: carry,
        )

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` from the group's preceding rows."""
        return self._scan(
            name,
            value,
            aggregate=lambda column: last(column, ignorenulls=True),
            frame=_PRECEDING_FRAME,
            per_slice=max_by(value, when(value.isNotNull(), col("_seq"))),
            combine=coalesce,
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        dfs = (df for df in (self.whole, self.sliced) if df is not None)
        return union_by_name(df.drop("_range", "_seq") for df in dfs)

    def _scan(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        frame: _WindowFrame,
        per_slice: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a column with ``aggregate(value)`` evaluated over the window ``frame``.

        For sliced groups, ``per_slice`` is the partial aggregate of a slice, and ``combine`` merges
        the result within a row's slice with the aggregate computed across slices.
        """
        whole_df, sliced_df = self.whole, self.sliced
        if whole_df is not None:
            group_window = (
                Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(*frame)
            )
            whole_df = whole_df.withColumn(name, aggregate(value).over(group_window))
        if sliced_df is not None:
            slice_window = (
                Window.partitionBy("_range", *self.keys)
                .orderBy("_seq")
                .rowsBetween(*frame)
            )
            carry_frame = (
                _UNBOUNDED_FRAME if frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
            )
            carry_df = self._carry(
                per_slice,
                lambda window: aggregate("_summary").over(
                    window.rowsBetween(*carry_frame)
                ),
            )
            if not self.task_per_range:
                carry_df = _repartition_by_range_id(carry_df)
            result = combine(aggregate(value).over(slice_window), col("_carried"))
            sliced_df = carry_df.withColumn(name, result).drop("_carried")
        return replace(self, whole=whole_df, sliced=sliced_df, task_per_range=True)

    def _carry(
        self, per_slice: Column, window_fn: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        """Add ``_carried`` to sliced rows by applying ``window_fn`` to the per-slice ``_summary``.

        The broadcast has one row per slice, bounded by the range count plus the hot group count.
        """
        slice_id = struct("_range", *self.keys)
        carry_df = (
            self.sliced.groupBy("_range", *self.keys)
            .agg(per_slice.alias("_summary"))
            .select(
                slice_id, window_fn(Window.partitionBy(*self.keys).orderBy("_range"))
            )
            .toDF("_slice", "_carried")
        )
        return self.sliced.join(broadcast(carry_df), slice_id == col("_slice")).drop(
            "_slice"
        )


def rank_first_rows(df: DataFrame, order: Order, limit: int, name: str) -> DataFrame:
    """Return the first ``limit`` rows with 1-based row numbers. Scales to any ``limit``."""
    if limit <= get_hot_key_threshold(df):
        return top_k(df, order, limit, name)
    ranked_df = OrderedGroups.all_large(df, [], order).row_number(name).rows()
    return ranked_df.filter(col(name) <= limit)
