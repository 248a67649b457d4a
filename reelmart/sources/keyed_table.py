"""Merge-on-read upserts on plain Parquet, for tables maintained by incremental and streaming jobs.

Parquet has no ``MERGE``, and rewriting a large table for every batch is too expensive. Instead,
each batch is written as a versioned change set alongside the latest snapshot, and reads keep the
latest row per key. Snapshots and change sets are partitioned by a hash bucket of the first key
column, so batch reads and compaction only process the affected buckets.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, pmod, struct, xxhash64

from reelmart.errors import MissingInputError
from reelmart.operators.ranking import first_per_key
from reelmart.schemas import Schema, to_ddl
from reelmart.sources import filesystem
from reelmart.sources.frames import create_empty_df

# Bucket count for new tables. It is fixed once a table is created.
BUCKETS_SETTING = "spark.reelmart.tableBuckets"
DEFAULT_BUCKETS = 8

_SETTINGS_FILE = "_table.json"
_VERSION_FOLDER = re.compile(r"(snapshot|changes)=([0-9]+)")


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table with a unique, non-null key.

    A version is committed only once its directory is fully written, and rewriting a committed
    version is a no-op. Writes are therefore idempotent, so a job that fails at any point can replay
    its last batch. After every ``compact_after`` change sets, the affected buckets are compacted
    into a new snapshot.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    compact_after: int = 32

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._live_versions() != (None, [])

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the table already exists."""
        if not self.exists():
            self._write(df.select(*self.schema), "snapshot", 0)

    def next_version(self) -> int:
        """Return the next version number. Change set versions start at 1."""
        snapshot_version, change_versions = self._live_versions()
        return max([snapshot_version or 0, *change_versions]) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state just before version ``before``."""
        return self._merged(before)

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching ``keys_df``, which has the first key column and optionally other keys.

        Only matching buckets are scanned. The semi join needs no shuffle if Spark can broadcast
        ``keys_df``.
        """
        buckets = keys_df.select(self._bucket()).distinct().collect()
        return self._merged(
            before, {f"bucket={bucket_id}" for (bucket_id,) in buckets}, keys_df
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or update rows. ``df`` must have one row per key."""
        self._commit(df.select(*self.schema, expr("false AS withdrawn")), version)

    def replace_rows(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        value_columns = [name for name in self.schema if name not in self.keys]

        def pack_values(df: DataFrame, alias: str) -> DataFrame:
            return df.select(*self.keys, struct(*value_columns).alias(alias))

        joined_df = pack_values(old_df, "old").join(
            pack_values(new_df, "new"), list(self.keys), "full"
        )
        changes_df = joined_df.filter("old IS DISTINCT FROM new")
        self._commit(
            changes_df.selectExpr(*self.keys, "new.*", "new IS NULL AS withdrawn"),
            version,
        )

    def compact(self) -> None:
        """Compact change sets into a snapshot that references older ones for unchanged buckets."""
        snapshot_version, change_versions = self._live_versions()
        if change_versions:
            changed_buckets = {
                _get_bucket_name(partition)
                for partition in self._parts("changes", change_versions)
            }
            unchanged_partitions = [
                partition
                for partition in self._base(snapshot_version)
                if _get_bucket_name(partition) not in changed_buckets
            ]
            filesystem.write_json_document(
                self.spark,
                self._kept_list(max(change_versions)),
                {"parts": unchanged_partitions},
            )
            self._write(
                self._merged(None, changed_buckets), "snapshot", max(change_versions)
            )

    def superseded_folders(self) -> list[str]:
        """Return the directories no longer needed for reads or for replaying the last batch.

        The table never deletes files itself; a retention job may remove these.
        """
        base_version, _ = self._live_versions(before=self.next_version() - 1)
        referenced_partitions = set(self._base(base_version))
        return [
            f"{self.path}/{partition}"
            for version, kind in self._folders()
            if base_version is not None and (version, kind) < (base_version, "snapshot")
            for partition in self._parts(kind, [version])
            if partition not in referenced_partitions
        ]

    def _commit(self, changes_df: DataFrame, version: int) -> None:
        if version >= self.next_version():
            self._write(changes_df, "changes", version)
        if len(self._live_versions()[1]) >= self.compact_after:
            self.compact()

    def _merged(
        self,
        before: int | None,
        buckets: Collection[str] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        def read_partitions(partitions: list[str], schema: Schema) -> DataFrame:
            partitions = [
                partition
                for partition in partitions
                if buckets is None or _get_bucket_name(partition) in buckets
            ]
            if not partitions:
                return create_empty_df(self.spark, schema)
            reader = self.spark.read.schema(to_ddl(schema)).option(
                "basePath", self.path
            )
            df = reader.parquet(
                *(f"{self.path}/{partition}" for partition in partitions)
            )
            if keys_df is not None:
                df = df.join(keys_df, keys_df.columns, "left_semi")
            return df.select(*schema)

        snapshot_version, change_versions = self._live_versions(before)
        snapshot_df = read_partitions(self._base(snapshot_version), self.schema)
        if not change_versions:
            return snapshot_df
        # The ``changes`` column holds the version and comes from partition discovery.
        metadata_schema = {"withdrawn": "boolean", "changes": "bigint"}
        changes_df = read_partitions(
            self._parts("changes", change_versions), {**self.schema, **metadata_schema}
        )
        latest_df = first_per_key(changes_df, self.keys, [desc("changes")]).filter(
            "NOT withdrawn"
        )
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return latest_df.select(*self.schema).unionByName(unchanged_df)

    def _live_versions(self, before: int | None = None) -> tuple[int | None, list[int]]:
        """Return the versions of the latest committed snapshot and later committed change sets."""
        change_versions: list[int] = []
        for version, kind in reversed(self._folders()):
            is_visible = before is None or version < before
            if is_visible and filesystem.is_complete(
                self.spark, f"{self.path}/{kind}={version}"
            ):
                if kind == "snapshot":
                    return version, change_versions
                change_versions.append(version)
        return None, change_versions

    def _folders(self) -> list[tuple[int, str]]:
        """List (version, kind) pairs, oldest first; a snapshot sorts after the changes it compacts."""
        names = filesystem.list_child_names(self.spark, self.path)
        matches = list(filter(None, map(_VERSION_FOLDER.fullmatch, names)))
        if matches and _SETTINGS_FILE not in names:
            raise MissingInputError(
                f"{self.path} has no {_SETTINGS_FILE}, and must be rebuilt"
            )
        return sorted((int(match[2]), match[1]) for match in matches)

    def _parts(self, kind: str, versions: list[int]) -> list[str]:
        """List the bucket partition paths of the given versions, relative to the table root."""
        return [
            f"{kind}={version}/{name}"
            for version in versions
            for name in sorted(
                filesystem.list_child_names(self.spark, f"{self.path}/{kind}={version}")
            )
            if name.startswith("bucket=")
        ]

    def _base(self, snapshot_version: int | None) -> list[str]:
        if snapshot_version is None:
            return []
        manifest = filesystem.read_json_document(
            self.spark, self._kept_list(snapshot_version)
        ) or {"parts": []}
        return manifest["parts"] + self._parts("snapshot", [snapshot_version])

    def _kept_list(self, snapshot_version: int) -> str:
        return f"{self.path}/_kept_by_{snapshot_version}.json"

    def _bucket(self) -> Column:
        settings = filesystem.read_json_document(
            self.spark, f"{self.path}/{_SETTINGS_FILE}"
        )
        if settings is None:
            settings = {
                "buckets": int(
                    self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
                )
            }
            filesystem.write_json_document(
                self.spark, f"{self.path}/{_SETTINGS_FILE}", settings
            )
        bucket_key = col(self.keys[0]).cast(self.schema[self.keys[0]])
        return pmod(xxhash64(bucket_key), settings["buckets"]).alias("bucket")

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        # Rebalance so that small buckets produce one file and large ones are split across tasks.
        rebalanced_df = df.select("*", self._bucket()).hint("rebalance", "bucket")
        writer = rebalanced_df.sortWithinPartitions("bucket", *self.keys).write
        writer.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{kind}={version}", "overwrite", partitionBy="bucket"
        )


def _get_bucket_name(partition: str) -> str:
    return partition.rpartition("/")[2]
