"""Workspace directory that holds the inputs and outputs of a pipeline run."""

import contextvars
import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import MissingInputError
from reelmart.schemas import Schema, to_ddl
from reelmart.sources.filesystem import (
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    qualify_path,
    fingerprint_folder,
    is_complete,
    read_json_document,
    write_json_document,
)
from reelmart.sources.frames import write_with_metrics
from reelmart.sources.scratch import checkpoint, checkpoint_scope, new_scratch_path
from reelmart.sources.text_files import read_csv, write_csv, write_json
from reelmart.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)
_Result = TypeVar("_Result")


@dataclass(frozen=True)
class Dataset:
    """A CSV dataset: its workspace-relative folder, its schema, and the job that produces it."""

    folder: str
    schema: Schema
    made_by: str
    compression: str = "none"


class Workspace:
    """A root directory on shared storage. See :mod:`reelmart.plans.layout` for its layout."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._database = database

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        """Return an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, relative_path: str) -> str:
        """Resolve a relative path against the workspace root."""
        return f"{self.root}/{relative_path}"

    def warehouse(self) -> Warehouse:
        """Return the warehouse of published tables. By default, each root has its own database."""
        digest = hashlib.sha256(
            qualify_path(self.spark, self.root).encode()
        ).hexdigest()[:12]
        return Warehouse(
            self.spark, self._database or f"reelmart_{digest}", self.path("warehouse")
        )

    def require(self, datasets: Iterable[Dataset]) -> None:
        """Raise if any dataset is missing or partially written, naming the upstream jobs to run."""
        errors = [
            f"{self.path(dataset.folder)} is missing; run {dataset.made_by} first"
            for dataset in datasets
            if not is_complete(self.spark, self.path(dataset.folder))
        ]
        if errors:
            raise MissingInputError("\n".join(errors))

    def read(self, dataset: Dataset) -> DataFrame:
        """Check that a dataset is complete, then read it with its schema."""
        self.require([dataset])
        return read_csv(self.spark, self.path(dataset.folder), dataset.schema)

    def write(self, dataset: Dataset, rows: DataFrame) -> int:
        """Overwrite a dataset and return the number of rows written."""
        folder = self.path(dataset.folder)
        writer = partial(
            write_csv, folder=folder, mode="overwrite", compression=dataset.compression
        )
        return write_with_metrics(
            writer, rows.selectExpr(*dataset.schema), written="count(*)"
        )["written"]

    def store(self, dataset: Dataset, rows: DataFrame) -> int:
        """Like :meth:`write`, but export the CSV from a Parquet copy that :meth:`scan` reads."""
        parquet_path, fingerprint_path = self._columnar_paths(dataset)
        write_json_document(self.spark, fingerprint_path, {})
        typed_df = rows.selectExpr(
            *(f"{name}::{dtype}" for name, dtype in dataset.schema.items())
        )
        typed_df.write.options(**SUCCESS_MARKER_OPTIONS, **COMPRESSION_OPTIONS).parquet(
            parquet_path, "overwrite"
        )
        row_count = self.write(
            dataset, self.spark.read.schema(typed_df.schema).parquet(parquet_path)
        )
        write_json_document(self.spark, fingerprint_path, self._stamp(dataset))
        return row_count

    def scan(self, dataset: Dataset) -> DataFrame:
        """Read a dataset as Parquet, which, unlike quoted CSV, is splittable and supports pruning.

        The CSV remains the source of truth. If the Parquet copy is missing or stale, the CSV is
        parsed once and checkpointed.
        """
        self.require([dataset])
        parquet_path, fingerprint_path = self._columnar_paths(dataset)
        if is_complete(self.spark, parquet_path) and read_json_document(
            self.spark, fingerprint_path
        ) == self._stamp(dataset):
            return self.spark.read.schema(to_ddl(dataset.schema)).parquet(parquet_path)
        return checkpoint(self.read(dataset))

    def files_used(
        self, inputs: Mapping[str, str], outputs: Mapping[str, str]
    ) -> dict[str, dict]:
        """Return the full input and output paths to record in a step's summary."""
        return {
            direction: {
                name: self.path(relative_path) for name, relative_path in paths.items()
            }
            for direction, paths in (("read", inputs), ("write", outputs))
        }

    def write_records(self, relative_path: str, rows: DataFrame) -> None:
        """Overwrite a directory with JSON Lines records, such as per-crawl summaries."""
        write_json(rows, self.path(relative_path), "overwrite")

    def write_summary(self, relative_path: str, summary: dict[str, Any]) -> None:
        """Write a summary as a small JSON document, overwriting any existing file."""
        write_json_document(self.spark, self.path(relative_path), summary)

    def run_unless_done(
        self,
        step: str,
        output_dirs: Sequence[str],
        force: bool,
        step_fn: Callable[[], None],
        after: Sequence[str] = (),
    ) -> bool:
        """Run ``step_fn`` if the step is out of date or ``force`` is set. Return whether it ran.

        A step is up to date only if its last attempt succeeded, no upstream step in ``after`` has
        started again since, and all of its ``output_dirs`` are still complete. This prevents reusing
        a mix of stale, new and partially written files.
        """

        def read_state(name: str) -> dict[str, Any]:
            return read_json_document(self.spark, self.path(f"steps/{name}.json")) or {}

        last_attempt = read_state(step)
        upstream_ids = {name: read_state(name).get("run_id") for name in after}
        is_current = (
            last_attempt.get("finished") and last_attempt.get("after") == upstream_ids
        )
        outputs_complete = all(
            is_complete(self.spark, self.path(name)) for name in output_dirs
        )
        if is_current and outputs_complete and not force:
            _log.info("%s: skipped, its outputs exist", step)
            return False
        attempt = {"run_id": uuid.uuid4().hex, "after": upstream_ids}
        self.write_summary(f"steps/{step}.json", attempt | {"finished": False})
        with checkpoint_scope(self.spark):
            step_fn()
        self.write_summary(f"steps/{step}.json", attempt | {"finished": True})
        return True

    def side_by_side(self, actions: Iterable[Callable[[], _Result]]) -> list[_Result]:
        """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

        Wait for all actions to finish, then return their results or raise the first failure.
        """
        # Each thread gets its own copy of the caller's job group and checkpoint scope.
        targets = [inheritable_thread_target(self.spark)(action) for action in actions]
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(contextvars.copy_context().run, target)
                for target in targets
            ]
        return [future.result() for future in futures]

    def _columnar_paths(self, dataset: Dataset) -> tuple[str, str]:
        parquet_path = self.path(f"columnar/{dataset.folder}")
        return parquet_path, f"{parquet_path}.json"

    def _stamp(self, dataset: Dataset) -> dict[str, str]:
        return {"csv": fingerprint_folder(self.spark, self.path(dataset.folder))}
