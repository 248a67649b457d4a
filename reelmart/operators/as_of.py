"""As-of join for point-in-time lookups by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, struct, xxhash64

from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.ranking import union_by_name
from reelmart.operators.skew import split_hot_keys
from reelmart.sources.scratch import checkpoint


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    event_time: str,
    history_time: str,
) -> DataFrame:
    """Join each event to the latest history row for its key at or before the event time.

    ``history`` must have at most one row per key and time, and share no other column names with
    ``events``. Events with no match or a null time get nulls. The inputs are unioned and ordered by
    time per key, and history values are forward-filled, so no event matches more than one row.
    """
    value_cols = [name for name in history.columns if name not in keys]
    states = history.dropna(subset=[*keys, history_time]).select(
        *keys, col(history_time).alias("_time"), struct(*value_cols).alias("_state")
    )
    # The hash breaks ties so that many events with the same timestamp can span several slices.
    hashed_events = events.withColumns(
        {"_time": col(event_time), "_event": xxhash64(*events.columns)}
    )
    timelines = split_hot_keys(checkpoint(union_by_name([hashed_events, states])), keys)
    order = [asc_nulls_first("_time"), asc_nulls_first("_event")]
    filled = OrderedGroups.of(timelines, order).previous("_known", col("_state")).rows()
    return filled.filter("_event IS NOT NULL").select(*events.columns, "_known.*")
