"""Versioned Parquet tables with atomic commits: write the data, then publish a manifest.

Spark cannot overwrite Parquet that it is reading, and a failed overwrite has already deleted the
old data. Each commit therefore writes a new folder per affected partition, then publishes a
manifest of the folders that make up the table. Readers use the latest manifest and never see a
partial commit. Unaffected folders are not rewritten, and partitions pruned by the caller are not
even listed. File naming is left to Spark.

Concurrent writers are not supported. Nothing is deleted unless ``retire_own_folders`` is called.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.joins import fits_broadcast, join_null_safe, skew_aware_join
from tallymill.operators.sieve import split_by_bloom_filter
from tallymill.operators.skew import find_crowded
from tallymill.runtime import storage
from tallymill.runtime.parallel import run_in_parallel
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.schemas import conform
from tallymill.sources.tables import create_small_dataframe

# A predicate on the partition value in a folder name. ``None`` selects all partitions.
Partitions = Callable[[str], bool] | None

_FILE = "_file"

# Sentinel folder name for the external source Parquet that the table was created from.
_ADOPTED = ""


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table snapshot."""

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    """Row count of each folder under ``data``, keyed by ``change=<id>/<partition>``."""
    source: str | None = None
    """Path of the source Parquet that the table was created from."""
    step: int | None = None
    """The last committed step number."""
    notes: dict[str, str] = field(default_factory=dict)
    """Job progress metadata, committed together with the data."""

    def includes(self, step: int | None) -> bool:
        """Return whether ``step`` has already been committed."""
        return step is not None and self.step is not None and step <= self.step

    def row_count(self) -> int:
        """Return the table's row count without opening any data files."""
        return sum(self.folders.values())

    def folders_of(self, only: Partitions) -> list[str]:
        """Return the folders that may contain rows of the selected partitions."""
        return [
            folder
            for folder in self.folders
            if only is None or folder == _ADOPTED or only(folder.rpartition("=")[2])
        ]


@dataclass(frozen=True)
class PublishedTable:
    """A versioned table at ``root``. ``derived`` defines partition columns that are not stored.

    A commit may carry a ``step``, an increasing sequence number such as a micro-batch ID.
    Steps that are already committed are skipped, so replays are idempotent.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    derived: Mapping[str, Column] = field(default_factory=dict)
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def current(self) -> TableVersion:
        """Return the latest published version, or version 0 if the table does not exist."""

        def is_published(number: int) -> bool:
            return storage.exists(self.spark, self._version_file(number))

        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        latest, stride = 0, 1
        while is_published(latest + stride):
            latest, stride = latest + stride, 2 * stride
        while stride := stride // 2:
            latest += stride * is_published(latest + stride)
        if latest == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(storage.read_text(self.spark, self._version_file(latest)))
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return storage.exists(self.spark, self._version_file(1))

    def existing(self) -> Self:
        """Return this table, raising if it does not exist instead of treating it as empty."""
        if not self.exists():
            raise FileNotFoundError(f"no table in {self.root}")
        return self

    def create_if_absent(self, source_path: str | None = None) -> Self:
        """Create the table if absent, empty or from the unpartitioned Parquet at ``source_path``.

        Source files are referenced in place and never modified; no files may be added to that path.
        The first change to any source row rewrites all of them into the table's own partitions.
        """
        if not self.exists():
            base = TableVersion(source=source_path)
            added = (
                {_ADOPTED: self._scan(base, [_ADOPTED]).count()} if source_path else {}
            )
            self._publish(base, added)
        return self

    def read(self, only: Partitions = None) -> DataFrame:
        """Read the current snapshot, or a subset with at least the partitions selected by ``only``.

        Later commits do not affect the returned DataFrame.
        """
        version = self.current()
        return self._scan(version, version.folders_of(only)).drop(_FILE)

    def record(self, notes: Mapping[str, str]) -> None:
        """Publish ``notes`` in a metadata-only commit."""
        if notes:
            self._publish(self.current(), {}, notes=notes)

    def append(self, df: DataFrame, step: int | None = None) -> None:
        """Append ``df`` to the table."""
        base = self.current()
        if not base.includes(step):
            self._publish(base, self._write(df), step=step)

    def overwrite(
        self,
        df: DataFrame,
        step: int | None = None,
        expected_rows: int | None = None,
        only: Partitions = None,
    ) -> None:
        """Replace ``read(only)`` with ``df``, checking any ``expected_rows`` before committing."""
        base = self.current()
        if base.includes(step):
            return
        added = self._write(df)
        if (
            expected_rows is not None
            and (written := sum(added.values())) != expected_rows
        ):
            raise RuntimeError(
                f"wrote {written} rows to {self.root}, expected {expected_rows}"
            )
        self._publish(base, added, base.folders_of(only), step)

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        step: int | None = None,
        notes: Mapping[str, str] | None = None,
        only: Partitions = None,
    ) -> None:
        """Atomically delete rows matching ``condition``, append ``df`` and record ``notes``.

        ``only`` selects the partitions that may contain matching rows.
        """
        base = self.current()
        if base.includes(step):
            return
        matched_df = self._scan(base, base.folders_of(only)).filter(condition)
        affected = self._rows_by_folder(matched_df, base)
        retained_df = self._scan(base, affected).filter(~condition.eqNullSafe(True))
        writes = partial(self._write, df), partial(self._rewrite, retained_df, affected)
        added, rewritten = run_in_parallel(self.spark, *writes)
        self._publish(base, added | rewritten, affected, step, notes)

    def update_where(self, condition: Column, values: Mapping[str, Column]) -> None:
        """Set columns to ``values`` in rows matching ``condition``."""
        base = self.current()
        affected = self._rows_by_folder(
            self._scan(base, base.folders).filter(condition), base
        )
        updates = {
            name: F.when(condition, v).otherwise(F.col(name))
            for name, v in values.items()
        }
        updated_df = self._scan(base, affected).withColumns(updates)
        self._publish(base, self._rewrite(updated_df, affected), affected)

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        step: int | None = None,
        only: Partitions = None,
        replacing: DataFrame | None = None,
    ) -> int:
        """Upsert ``batch_df``, replacing all rows with a matching key; return the number replaced.

        ``batch_df`` must have one row per key and is evaluated once. Key matching is null-safe. If
        given, the materialized DataFrame ``replacing`` supplies the keys to delete instead.
        ``only`` selects the partitions that may contain those keys. Only keys are shuffled to find
        the matching rows.
        """
        base = self.current()
        if base.includes(step):
            return 0
        staged_df = self._store(batch_df)
        keys_df = (staged_df if replacing is None else replacing).select(*keys)
        tasks = partial(self._new_folders, staged_df), partial(fits_broadcast, keys_df)
        added, can_broadcast = run_in_parallel(self.spark, *tasks)
        key_count = sum(added.values()) if replacing is None else None
        affected, rewritten = self._without(
            base, base.folders_of(only), keys_df, can_broadcast, key_count
        )
        self._publish(base, added | rewritten, affected, step)
        return sum(affected.values())

    def unused_folders(self) -> list[str]:
        """List the table's own folders that belong only to older versions or failed commits."""
        folders = storage.list_names(self.spark, f"{self.root}/data")
        for _ in self.partition_by:
            entries = {
                name: storage.list_names(self.spark, self._path(name))
                for name in folders
            }
            folders = [
                f"{name}/{part}"
                for name in entries
                for part in entries[name]
                if "=" in part
            ]
        return [
            self._path(name)
            for name in sorted(set(folders) - set(self.current().folders))
        ]

    def retire_own_folders(self) -> None:
        """Delete folders written by this instance that the current version does not reference.

        This can break readers of older versions. Source files and files from earlier runs are
        never deleted.
        """
        for folder in self._written - self.current().folders.keys():
            fs, hadoop_path = storage.resolve_hadoop_path(
                self.spark, self._path(folder)
            )
            fs.delete(hadoop_path, True)
            self._written.remove(folder)

    def _without(
        self,
        version: TableVersion,
        folders: Collection[str],
        keys_df: DataFrame,
        can_broadcast: bool,
        key_count: int | None,
    ) -> tuple[dict[str, int], dict[str, int]]:
        """Rewrite the affected ``folders`` without the rows that match ``keys_df``.

        Return the deleted row count per affected folder and the row count per new folder.
        The keys are broadcast if ``can_broadcast`` is set. ``key_count`` is their count, if known.
        """
        if not folders:
            return {}, {}
        keys = keys_df.columns
        with scratch_scope(self.spark):
            target_df = self._scan(version, folders).select(_FILE, *keys)
            # Both joins read subsets of these rows, so hot key detection only needs to run once.
            get_hot_keys = cache(partial(find_crowded, target_df, keys))
            if can_broadcast:
                matched_df = join_null_safe(
                    target_df, F.broadcast(keys_df), keys, "left_semi"
                )
            else:
                candidates_df, _ = split_by_bloom_filter(
                    target_df, keys_df, keys, key_count
                )
                matched_df = materialize(
                    skew_aware_join(
                        candidates_df, keys_df, keys, "left_semi", get_hot_keys
                    )
                )
                # Most keys in a large batch are new, so the matched keys may fit in a broadcast.
                keys_df = materialize(matched_df.select(*keys).distinct())
                can_broadcast = fits_broadcast(keys_df)
            affected = self._rows_by_folder(matched_df, version)
            affected_df = self._scan(version, affected)
            if can_broadcast:
                retained_df = join_null_safe(
                    affected_df, F.broadcast(keys_df), keys, "left_anti"
                )
                return affected, self._rewrite(retained_df, affected)
            # Shuffle only the Bloom filter candidates. The other rows keep their partitioning.
            candidates_df, unmatched_df = split_by_bloom_filter(
                affected_df, keys_df, keys
            )
            false_positives_df = skew_aware_join(
                candidates_df, keys_df, keys, "left_anti", get_hot_keys
            )
            if _ADOPTED in affected:
                # Source rows have no partitioning to preserve, so write both parts together.
                return affected, self._rewrite(
                    unmatched_df.unionByName(false_positives_df), affected
                )
            return affected, self._rewrite(unmatched_df, affected) | self._rewrite(
                false_positives_df, affected, True
            )

    def _scan(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        """Read ``folders``, adding each row's file path as ``_FILE``."""

        def scan(*paths: str, **options) -> DataFrame:
            df = self.spark.read.schema(self.schema).options(**options).parquet(*paths)
            columns = (f"`{name}`" for name in self.schema.names)
            return df.selectExpr(*columns, f"_metadata.file_path AS {_FILE}")

        scans = (
            [scan(version.source, recursiveFileLookup=True)]
            if _ADOPTED in folders
            else []
        )
        if managed_paths := [
            self._path(folder) for folder in folders if folder != _ADOPTED
        ]:
            scans.append(scan(*managed_paths, basePath=f"{self.root}/data"))
        if not scans:
            return create_small_dataframe(self.spark, [], self.schema).withColumn(
                _FILE, F.lit("")
            )
        return scans[0].unionByName(scans[1]) if len(scans) > 1 else scans[0]

    def _rows_by_folder(
        self, df: DataFrame, version: TableVersion | None = None
    ) -> dict[str, int]:
        """Count the rows of ``df`` per folder without collecting file names to the driver."""
        suffix = F.substring_index(_FILE, "/change=", -1)
        counts_df = df.groupBy(
            F.substring_index(suffix, "/", 1 + len(self.partition_by))
        ).count()
        folders: dict[str, int] = {}
        for encoded_path, row_count in counts_df.collect():
            name = f"change={unquote(encoded_path)}"
            name = name if version is None or name in version.folders else _ADOPTED
            folders[name] = folders.get(name, 0) + row_count
        return folders

    def _rewrite(
        self, df: DataFrame, folders: Collection[str], is_shuffled: bool = False
    ) -> dict[str, int]:
        """Write the rows retained from ``folders``; rebalance only for shuffled or source rows."""
        return self._write(df, is_shuffled or _ADOPTED in folders) if folders else {}

    def _write(self, df: DataFrame, rebalance: bool = True) -> dict[str, int]:
        return self._new_folders(self._store(df, rebalance))

    def _store(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Write ``df`` to new, uncommitted folders and return a DataFrame that reads them."""
        df = conform(df, self.schema).withColumns(dict(self.derived))
        if sort_columns := [*self.partition_by, *self.cluster_by]:
            # Rebalancing colocates each partition's rows but splits large partitions across tasks.
            df = (
                df.hint("rebalance", *(self.partition_by or sort_columns))
                if rebalance
                else df
            )
            df = df.sortWithinPartitions(*sort_columns)
        commit_folder = f"change=c{uuid4().hex}"
        df.write.partitionBy(*self.partition_by).parquet(self._path(commit_folder))
        return self._scan(TableVersion(), [commit_folder])

    def _new_folders(self, staged_df: DataFrame) -> dict[str, int]:
        folders = self._rows_by_folder(staged_df)
        self._written.update(folders)
        return folders

    def _publish(
        self,
        base: TableVersion,
        added: dict[str, int],
        removed: Collection[str] = (),
        step: int | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        version = replace(
            base,
            number=base.number + 1,
            folders={name: base.folders[name] for name in base.folders.keys() - removed}
            | added,
            step=base.step if step is None else step,
            notes={**base.notes, **(notes or {})},
        )
        manifest_json = json.dumps(asdict(version), sort_keys=True)
        storage.create_text_file(
            self.spark, self._version_file(version.number), manifest_json
        )

    def _path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:012d}.json"


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` with ``df`` and read it back."""
    table = PublishedTable(df.sparkSession, root, df.schema)
    table.overwrite(df)
    return table.read()
