"""Keyed Parquet tables with atomic upserts.

Plain Parquet can't be updated in place, so every write goes to a new folder and a small commit
record lists the folders that make up each partition. Commits are atomic, including across tables,
and a job that fails before committing has no visible effect. An upsert rewrites only the affected
part of a table. A store supports a single writer at a time and any number of readers.
"""

import copy
import json
import posixpath
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.filesystem import Location, OwnFolder, escape_glob
from tripflow.operators.joins import with_join_hint, estimate_memory_size, semi_join
from tripflow.sinks.files import rebalance_for_write
from tripflow.workspace import create_empty_df, materialize_measured

PartitionFolders = dict[str, list[str]]
Transform = Callable[[DataFrame], DataFrame]

_DEFAULT_PARTITION = "all"
# A folder named <partition>_before_<number> contains only rows whose period is less than that number.
_COMPACTED_MARKER = "_before_"
_APPENDS_PER_FOLDER = 64


@dataclass(frozen=True)
class Table:
    """A keyed table definition. ``partition`` is a SQL expression over its columns that is never null.

    ``keys_move`` means a key can change partition, so upserts must search all partitions for it.
    ``keys_repeat`` allows duplicate keys within an upsert.
    ``arrives_grouped`` means the input is already mostly clustered by partition, which avoids a shuffle.
    ``period`` is a SQL expression that maps each key to a numbered time bucket finer than ``partition``.
    Rows older than an upsert's earliest period are compacted into folders that upserts of later periods skip.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    partition: str | None = None
    keys_move: bool = False
    keys_repeat: bool = False
    arrives_grouped: bool = False
    period: str = "0"


@dataclass(frozen=True)
class StagedBatch:
    """New ``rows`` read back from storage, with their keys' estimated size and each partition's earliest period."""

    table: Table
    rows: DataFrame
    folders: PartitionFolders
    key_bytes: int
    since: dict[str, int]

    @property
    def keys(self) -> DataFrame:
        return self.rows.select(*self.table.keys)


class Snapshot:
    """All tables of a store as of one commit. ``marks`` holds small metadata values committed with them."""

    def __init__(self, store: "Store", version: int, commit_record: dict):
        self.store = store
        self.version = version
        self.marks: dict = commit_record["marks"]
        self.tables: dict[str, PartitionFolders] = commit_record["tables"]

    def partitions(self, table: Table) -> list[str]:
        """Return the non-empty partitions, using only commit metadata."""
        return sorted(self.tables.get(table.name, {}))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        table_folders = self.tables.get(table.name, {})
        selected_partitions = table_folders if partitions is None else partitions
        return self._read_folders(
            table, {name: table_folders.get(name, []) for name in selected_partitions}
        )

    def lookup(self, batch: StagedBatch) -> DataFrame:
        """Return the stored rows matching the batch's keys, using null-safe equality and file pruning."""
        table = batch.table
        folders = self._unsettled(table, batch.since)
        if folders and table.period == Table.period:
            _, folders = self._locate(table, folders, batch.keys, batch.key_bytes)
        return semi_join(
            self._read_folders(table, folders), batch.keys, batch.key_bytes
        )

    def changed_since(self, earlier: "Snapshot", table: Table) -> set[str]:
        """Return the partitions written or dropped between an earlier commit and this one."""
        current = self.tables.get(table.name, {})
        previous = earlier.tables.get(table.name, {})
        return {
            name
            for name in current.keys() | previous.keys()
            if current.get(name) != previous.get(name)
        }

    def paths(self) -> set[str]:
        """Return the folders and files referenced by this commit, relative to the store's data folder."""
        return {
            path
            for folders in self.tables.values()
            for paths in folders.values()
            for path in paths
        }

    def _unsettled(self, table: Table, min_periods: dict[str, int]) -> PartitionFolders:
        """Return, for each partition in ``min_periods``, the folders that may contain that period or later."""
        folders = defaultdict(list)
        for name, period in min_periods.items():
            for path in self.tables.get(table.name, {}).get(name, []):
                _, has_bound, upper_bound = path.split("/")[1].rpartition(
                    _COMPACTED_MARKER
                )
                if not has_bound or int(upper_bound) > period:
                    folders[name].append(path)
        return folders

    def _locate(
        self, table: Table, folders: PartitionFolders, keys: DataFrame, key_bytes: int
    ) -> tuple[DataFrame, PartitionFolders]:
        """Return the ``keys`` found in ``folders`` and the files containing them. Reads only key columns."""
        file_expr = r"url_decode(replace(substring_index(_metadata.file_path, '/', -3), '+', '%2B')) as file"
        stored_keys = self._read_folders(table, folders).selectExpr(
            *table.keys, "_metadata"
        )
        matches = semi_join(stored_keys, keys, key_bytes).selectExpr(
            *table.keys, file_expr
        )
        matches, metrics = materialize_measured(
            matches,
            "keys",
            size=estimate_memory_size(keys),
            files=F.collect_set("file"),
        )
        return with_join_hint(
            matches.drop("file"), metrics["size"]
        ), _group_by_partition(metrics["files"])

    def _read_folders(self, table: Table, folders: PartitionFolders) -> DataFrame:
        spark = self.store.spark
        data_folder = self.store.data_folder
        paths = [
            escape_glob(f"{data_folder}/{path}")
            for paths in folders.values()
            for path in paths
        ]
        return (
            spark.read.schema(table.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, table.schema)
        )


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads include the transaction's own uncommitted writes.

    Different tables may be modified concurrently.
    """

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``."""
        new_folders = self._write(table, df)
        self.drop(table, self.partitions(table) if partitions is None else partitions)
        self._add(table, new_folders)

    def drop(self, table: Table, partitions: Iterable[str]) -> None:
        table_folders = self.tables.setdefault(table.name, {})
        for name in partitions:
            table_folders.pop(name, None)

    def append(self, table: Table, df: DataFrame) -> StagedBatch:
        """Append ``df`` without checking keys. Small appends are compacted as they accumulate, each only once."""
        batch = self._receive(table, df)
        next_periods = {name: period + 1 for name, period in batch.since.items()}
        uncompacted = self._unsettled(table, next_periods)
        self._rewrite(
            table,
            {
                name: next_periods[name]
                for name in uncompacted
                if len(uncompacted[name]) >= _APPENDS_PER_FOLDER
            },
        )
        self._add(table, batch.folders)
        return batch

    def upsert(self, table: Table, df: DataFrame) -> StagedBatch:
        """Delete stored rows whose key appears in ``df`` (null keys never match), then insert all of ``df``.

        ``df`` is evaluated once. Duplicate keys raise ``ValueError`` unless the table allows them.
        """
        batch = self._receive(table, df)
        keys = batch.keys.dropna()
        if not table.keys_repeat and (
            duplicate := keys.groupBy(*table.keys).count().filter("count > 1").first()
        ):
            raise ValueError(
                f"an upsert into {table.name} repeats the key {duplicate[:-1]}"
            )
        if not table.keys_move:
            keys = with_join_hint(keys, batch.key_bytes)
            self._rewrite(
                table,
                batch.since,
                lambda existing_df: existing_df.join(keys, keys.columns, "left_anti"),
            )
        elif batch.folders and self.partitions(table):
            keys, files = self._locate(
                table, self.tables[table.name], keys, batch.key_bytes
            )
            self._exchange(
                table,
                files,
                lambda existing_df: existing_df.join(keys, keys.columns, "left_anti"),
            )
        self._add(table, batch.folders)
        return batch

    def merge(self, table: Table, df: DataFrame, combine: Transform) -> StagedBatch:
        """Merge ``df`` (one row per key), using ``combine`` to reduce existing and new rows to one per key."""
        batch = self._receive(table, df)
        affected_folders = self._unsettled(table, batch.since)
        self._add(table, batch.folders)
        self._rewrite(
            table, {name: batch.since[name] for name in affected_folders}, combine
        )
        return batch

    def fold(self, table: Table, df: DataFrame, combine: Transform) -> None:
        """Overwrite a small table with ``combine`` applied to its union with ``df``, in a single write."""
        self.replace(table, combine(self.read(table).unionByName(df)))

    def _rewrite(
        self,
        table: Table,
        min_periods: dict[str, int],
        transform: Transform = lambda df: df,
    ) -> None:
        """Apply ``transform`` to folders that may contain ``min_periods`` or later, and compact older rows."""
        period_map = F.create_map(
            *(F.lit(value) for entry in min_periods.items() for value in entry)
        )
        cutoff = period_map[F.expr(_partition_expr(table))]
        suffix = F.when(
            F.expr(table.period) < cutoff,
            F.concat(F.lit(_COMPACTED_MARKER), cutoff.cast("string")),
        ).otherwise("")
        self._exchange(table, self._unsettled(table, min_periods), transform, suffix)

    def _exchange(
        self,
        table: Table,
        paths_to_rewrite: PartitionFolders,
        transform: Transform,
        *suffix: Column,
    ) -> None:
        """Replace the given folders or files with their transformed rows, keeping any sibling files."""
        for name, paths in paths_to_rewrite.items():
            removed_paths, parent_folders = set(paths), {
                posixpath.dirname(path) for path in paths
            }
            current_paths = self.tables[table.name].pop(name)
            entries = (
                entry
                for path in current_paths
                for entry in (
                    self._files_in(path) if path in parent_folders else [path]
                )
            )
            self._add(
                table,
                _group_by_partition(
                    entry for entry in entries if entry not in removed_paths
                ),
            )
        if paths_to_rewrite:
            self._add(
                table,
                self._write(
                    table,
                    transform(self._read_folders(table, paths_to_rewrite)),
                    *suffix,
                ),
            )

    def _files_in(self, path: str) -> list[str]:
        names = Location(
            self.store.spark, f"{self.store.data_folder}/{path}"
        ).children()
        return [f"{path}/{name}" for name in names if name.endswith(".parquet")]

    def _add(self, table: Table, new_folders: PartitionFolders) -> None:
        table_folders = self.tables.setdefault(table.name, {})
        for name, paths in new_folders.items():
            table_folders[name] = table_folders.get(name, []) + paths

    def _receive(self, table: Table, df: DataFrame) -> StagedBatch:
        observation = Observation()
        key_bytes = estimate_memory_size(df.select(*table.keys)).alias("size")
        periods = F.expr(
            f"to_json(collect_set(array({_partition_expr(table)}, string({table.period})))) as periods"
        )
        folders = self._write(table, df.observe(observation, key_bytes, periods))
        metrics = observation.get if folders else {"size": 0, "periods": "[]"}
        periods_desc = sorted(
            ((name, int(period)) for name, period in json.loads(metrics["periods"])),
            reverse=True,
        )
        return StagedBatch(
            table,
            self._read_folders(table, folders),
            folders,
            metrics["size"],
            dict(periods_desc),
        )

    def _write(self, table: Table, df: DataFrame, *suffix: Column) -> PartitionFolders:
        folder = self.store.new_folder(table.name)
        df = df.select(
            *table.schema.names,
            F.concat(F.expr(_partition_expr(table)), *suffix).alias("part"),
        )
        if table.partition and not table.arrives_grouped:
            df = rebalance_for_write(df, "part")
        df.write.mode("append").partitionBy("part").parquet(folder.path)
        return _group_by_partition(
            f"{folder.name}/{child}"
            for child in folder.children()
            if child.startswith("part=")
        )


class Store:
    """A collection of keyed tables under one root folder.

    A long-running writer deletes its own folders once no commit in the last ``keep_seconds``
    references them. Orphaned paths from earlier runs are not deleted; ``unused_paths`` lists them.
    """

    def __init__(self, spark: SparkSession, root: str, keep_seconds: float = 3600):
        self.spark = spark
        self.root = root
        self.data_folder = f"{root}/data"
        self._keep_seconds = keep_seconds
        self._last_used: dict[OwnFolder, float] = {}
        self._known_version = 0

    def snapshot(self) -> Snapshot:
        version = self._latest_version()
        commit_record = (
            json.loads(self._record(version).read_text())
            if version
            else {"tables": {}, "marks": {}}
        )
        return Snapshot(self, version, commit_record)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def upsert(self, table: Table, df: DataFrame) -> None:
        with self.transaction() as txn:
            txn.upsert(table, df)

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        with self.transaction() as txn:
            txn.replace(table, df, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit when the block exits normally. Raises ``FileExistsError`` if another writer committed first."""
        base_snapshot = self.snapshot()
        commit_record = copy.deepcopy(
            {"tables": base_snapshot.tables, "marks": base_snapshot.marks}
        )
        txn = Transaction(self, base_snapshot.version + 1, commit_record)
        yield txn
        staged_commit = Location(
            self.spark, f"{self.root}/commits/_draft-{uuid.uuid4().hex}"
        )
        staged_commit.write_text(json.dumps(commit_record))
        staged_commit.move_to(self._record_path(txn.version))
        self._expire_own_folders(
            in_use={path.split("/")[0] for path in base_snapshot.paths() | txn.paths()}
        )

    def new_folder(self, label: str) -> OwnFolder:
        folder = OwnFolder(self.spark, self.data_folder, label)
        self._last_used[folder] = time.monotonic()
        return folder

    def unused_paths(self) -> list[str]:
        """Return data paths not referenced by the latest commit. They can be deleted while no job is running."""
        referenced = {f"{self.data_folder}/{path}" for path in self.snapshot().paths()}
        ancestors = {posixpath.dirname(path) for path in referenced}
        ancestors |= {posixpath.dirname(path) for path in ancestors} | {
            self.data_folder
        }
        existing = {
            f"{folder}/{name}"
            for folder in ancestors
            for name in Location(self.spark, folder).children()
        }
        return sorted(
            path
            for path in existing - referenced - ancestors
            if not path.endswith("/_SUCCESS")
        )

    def _expire_own_folders(self, in_use: set[str]) -> None:
        now = time.monotonic()
        for folder, last_used in list(self._last_used.items()):
            if folder.name in in_use:
                self._last_used[folder] = now
            elif now - last_used >= self._keep_seconds:
                folder.remove()
                del self._last_used[folder]

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so an exponential search avoids listing all commits."""
        version, stride = self._known_version, 1
        while stride:
            if self._record(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known_version = version
        return version

    def _record(self, version: int) -> Location:
        return Location(self.spark, self._record_path(version))

    def _record_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"


def _partition_expr(table: Table) -> str:
    return f"string({table.partition or repr(_DEFAULT_PARTITION)})"


def _group_by_partition(paths: Iterable[str]) -> PartitionFolders:
    folders = defaultdict(list)
    for path in paths:
        folders[
            unquote(path.split("/")[1].removeprefix("part=")).partition(
                _COMPACTED_MARKER
            )[0]
        ].append(path)
    return folders
