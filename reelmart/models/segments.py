"""Cluster listed titles into winner segments with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from reelmart.sources.scratch import checkpoint

# Votes and runtimes are long-tailed, so they are log-transformed.
_COORDINATES = {
    "average_rating": "average_rating",
    "num_votes": "log1p(num_votes)",
    "runtime_minutes": "log1p(runtime_minutes)",
    "start_year": "start_year",
}
_TITLES_PER_PARTITION = 250_000


def winner_segments(
    titles: DataFrame, lists: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the titles that are in any list by standardised rating, votes, runtime and year.

    ``titles`` has one row per id. Titles missing any of the four values, or with negative votes or
    runtime, are excluded. ``segment`` is numbered from 1 in descending order of cluster size.
    """
    complete = titles.select("tconst", *_COORDINATES).dropna()
    listed = checkpoint(
        complete.filter("num_votes >= 0 AND runtime_minutes >= 0").join(
            lists.select("tconst").distinct(), "tconst"
        )
    )
    count, *stats = listed.selectExpr(
        "count(*)",
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _COORDINATES.values()),
    ).first()
    if count == 0:
        return listed.selectExpr("*", "bigint(NULL) AS segment")

    scaled = (
        f"({expr} - {mean:.9e}) / {stddev:.9e}" if stddev > 1e-9 else "0e0"
        for expr, (mean, stddev) in zip(_COORDINATES.values(), stats)
    )
    features = listed.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled)})"))
    )
    # K-means initialisation depends on partitioning and row order, so derive both from the data.
    partitioned = features.repartition(
        math.ceil(count / _TITLES_PER_PARTITION), "tconst"
    )
    model = KMeans(k=num_segments, seed=seed).fit(
        partitioned.sortWithinPartitions("tconst")
    )

    sizes = model.summary.clusterSizes
    clusters_by_size = sorted(range(len(sizes)), key=lambda cluster: -sizes[cluster])
    segment = array_position(lit(clusters_by_size), col("prediction")).alias("segment")
    return model.transform(features).select(*listed.columns, segment)
