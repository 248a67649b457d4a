"""Split a DataFrame into batches by arrival time."""

from itertools import pairwise

from pyspark.sql import DataFrame

from reelmart.schemas import quoted


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into ``num_batches`` equal intervals of a non-null date or time, earliest first."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    epoch_seconds = f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {quoted(arrival_col)}::timestamp_ntz)"
    min_ts, max_ts = df.selectExpr(
        f"min({epoch_seconds})", f"max({epoch_seconds})"
    ).first()
    if min_ts is None:
        return [df]
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(f"{epoch_seconds} >= {start} AND {epoch_seconds} < {end}")
        for start, end in pairwise(bounds)
    ]
