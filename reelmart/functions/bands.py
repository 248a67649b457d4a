"""Labelled bands for binning runtimes and vote counts."""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_element_at

from reelmart.schemas import quoted


@dataclass(frozen=True)
class Bands:
    """Right-closed intervals that bin the input column ``measure`` into the output column ``name``.

    A value on an edge belongs to the lower band, except that the first band also includes its lower
    edge. Out-of-range values have no band.
    """

    name: str
    measure: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need exactly one more edge than labels")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("band edges must rise")

    def position(self) -> Column:
        """Return the 1-based index of the row's band, or null if no band matches."""
        value = quoted(self.measure)
        when_clauses = " ".join(
            f"WHEN {value} <= double('{edge}') THEN {position}"
            for position, edge in enumerate(self.edges[1:], start=1)
        )
        return expr(
            f"CASE WHEN {value} < double('{self.edges[0]}') THEN NULL {when_clauses} END"
        )

    def label(self) -> Column:
        """Return the label of the row's band, or null if no band matches."""
        return try_element_at(lit(list(self.labels)), self.position())


# The published bands. Reports and dashboards match on these labels case-sensitively.
_RUNTIME_LABELS = ("0-60", "61-90", "91-120", "121-150", "151-180", "181-240", "241+")

CATALOG_RUNTIME_BANDS = Bands(
    name="runtime_bin",
    measure="runtime_minutes",
    edges=(0, 60, 90, 120, 150, 180, 240, 9999),
    labels=_RUNTIME_LABELS,
)
CATALOG_VOTE_BANDS = Bands(
    name="votes_bin",
    measure="num_votes",
    edges=(0, 10, 50, 100, 500, 1000, 5000, 10000, 50000, 100000, 500000, 999999999),
    labels=(
        "0-10",
        "11-50",
        "51-100",
        "101-500",
        "501-1k",
        "1k-5k",
        "5k-10k",
        "10k-50k",
        "50k-100k",
        "100k-500k",
        "500k+",
    ),
)
COHORT_RUNTIME_BANDS = Bands(
    name="runtime_bin",
    measure="runtime_minutes",
    edges=(0, 60, 90, 120, 150, 180, 240, math.inf),
    labels=_RUNTIME_LABELS,
)
COHORT_VOTE_BANDS = Bands(
    name="votes_bin",
    measure="num_votes",
    edges=(0, 1000, 10000, 50000, 100000, 500000, math.inf),
    labels=("0-1K", "1K-10K", "10K-50K", "50K-100K", "100K-500K", "500K+"),
)
