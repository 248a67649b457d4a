"""Build a SparkSession configured for this package's jobs.

Every function in the package also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every Column method makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Runtime defaults, applied unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Apply AQE skew join optimization even if it adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "reelmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` extend and override this module's defaults."""
    builder_conf = STARTUP_SETTINGS | dict(settings or {})
    spark = (
        SparkSession.builder.appName(app_name).config(map=builder_conf).getOrCreate()
    )
    cluster_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in builder_conf and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark
