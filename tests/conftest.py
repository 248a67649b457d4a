from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelmart.operators.skew import HOT_KEY_ROWS_SETTING
from reelmart.session import build_session
from reelmart.sources.keyed_table import BUCKETS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "reelmart-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The tests are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
            BUCKETS_SETTING: "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Treat keys with more than five rows as hot, and stop AQE from coalescing their partitions."""
    overrides = {
        HOT_KEY_ROWS_SETTING: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
