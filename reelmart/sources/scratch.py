"""Working folders and checkpoints in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import ReelmartError
from reelmart.sources.filesystem import (
    COMPRESSION_OPTIONS,
    qualify_path,
    resolve_hadoop_path,
)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_ROWS_PER_BUCKET = 250_000

_scoped_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "scoped_checkpoints", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ReelmartError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelmart-{label}-{uuid.uuid4().hex}"


def write_scratch(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` on a new scratch path, register it for checkpoint cleanup, and return it."""
    path = new_scratch_path(spark, "checkpoint")
    write_fn(path)
    checkpoint_paths = _scoped_checkpoints.get()
    if checkpoint_paths is None:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        checkpoint_paths.append(path)
    return path


def checkpoint(rows: DataFrame, **writer_options: str) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and read it back.

    The checkpoint survives executor loss. It uses Parquet rather than ``DataFrame.checkpoint`` to
    allow column pruning and give Spark accurate size statistics for join planning. It is deleted
    when the enclosing :func:`checkpoint_scope` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    path = write_scratch(spark, rows.write.options(**writer_options).parquet)
    return spark.read.schema(rows.schema).parquet(path)


def bucketed_checkpoint(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`checkpoint`, but bucketed so aggregations, windows and joins on ``keys`` avoid a shuffle.

    All rows for a key go to one task, so split out hot keys first. Runs a count to choose the
    number of buckets.
    """
    spark = rows.sparkSession
    num_buckets = max(
        rows.count() // _ROWS_PER_BUCKET + 1, spark.sparkContext.defaultParallelism
    )
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    table_name = f"reelmart_checkpoint_{uuid.uuid4().hex}"
    save_table = partial(
        writer.saveAsTable, table_name, "parquet", **COMPRESSION_OPTIONS
    )
    write_scratch(spark, lambda path: save_table(path=qualify_path(spark, path)))
    # Bucketing requires a catalog table. Dropping it is safe: the DataFrame keeps the bucket spec,
    # and an external table's files are not deleted.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def checkpoint_result(
    func: Callable[..., DataFrame], spark: SparkSession, *args: object
) -> DataFrame:
    """Checkpoint the result of ``func(spark, *args)`` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with checkpoint_scope(spark):
        return outer_context.run(checkpoint, func(spark, *args))


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an iterative operator to checkpoint its result and delete intermediate checkpoints."""

    @wraps(operator)
    def wrapper(rows: DataFrame, /, *args: object, **kwargs: object) -> DataFrame:
        return checkpoint_result(
            lambda _: operator(rows, *args, **kwargs), rows.sparkSession
        )

    return wrapper


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints on exit. Results that depend on them must be written first."""
    checkpoint_paths: list[str] = []
    token = _scoped_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for path in checkpoint_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
