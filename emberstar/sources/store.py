"""A warehouse of versioned Parquet tables with an append-only commit log.

Plain Parquet has no transactions, and overwriting a path that is being read deletes the data
before the new files exist.  So every write of a table goes to a new folder, and only after the
write has fully succeeded is one commit record appended to the log.  Readers resolve a table to
its latest committed folder: a write that fails or is interrupted leaves no record, and readers
keep seeing the previous version.  The log also carries small job metadata (such as the last
export applied to staging), which lets a stopped job resume exactly where it left off.

A store has one writer at a time; any number of readers.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from emberstar.session import new_dir, remove_dir
from emberstar.sources.files import swap_unknown

LOG_SCHEMA = "table string, version bigint, path string, meta string, committed_at timestamp_ntz"
PARTS = "parts"
PART = "_part"
EXPIRED = "_expired"


@dataclass(frozen=True)
class Commit:
    table: str
    version: int
    path: str
    meta: dict

    @property
    def folders(self) -> list[str]:
        """The folders that hold this version's rows; versions can share some of them."""
        return list(self.meta[PARTS].values()) if PARTS in self.meta else [self.path]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: dict[str, list[Commit]] | None = None
        self._writer = False

    def _all_commits(self) -> dict[str, list[Commit]]:
        """Every commit by table, but for expired ones.  Readers read the log each time, so they see new versions; once
        this object has written, it is the store's one writer and keeps the list itself."""
        if self._seen is None or not self._writer:
            self._seen = {}
            log = self._log()
            if log is not None:
                for r in log.orderBy("version").collect():
                    commit = Commit(r["table"], r["version"], r["path"], json.loads(r["meta"] or "{}"))
                    self._seen.setdefault(commit.table, []).append(commit)
        for expiry in self._seen.pop(EXPIRED, []):
            for table, versions in expiry.meta.items():
                self._seen[table] = [c for c in self._seen[table] if c.version not in versions]
        return self._seen

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, table: str) -> Commit | None:
        """The latest committed version of ``table``, or None if it was never written."""
        commits = self._all_commits().get(table)
        return commits[-1] if commits else None

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame | None:
        """The latest committed version of ``table``, or None; only the named ``parts`` of it, if given."""
        commit = self.current(table)
        if commit is None:
            return None
        if parts is None or PARTS not in commit.meta:
            return self.read_version(commit)
        return self._data(commit, *(p for name, p in commit.meta[PARTS].items() if name in parts))

    def _data(self, commit: Commit, *paths: str) -> DataFrame:
        """The files under ``paths`` with the schema recorded when they were written, so a table
        without rows can be read like any other."""
        if "schema" not in commit.meta:
            return self.spark.read.parquet(*paths)
        schema = StructType.fromJson(json.loads(commit.meta["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def path(self, table: str) -> str | None:
        commit = self.current(table)
        return None if commit is None else commit.path

    def new_version(self, table: str) -> tuple[int, str]:
        """The number of the next version of ``table`` and an unused folder for it."""
        previous = self.current(table)
        version = 1 if previous is None else previous.version + 1
        return version, new_dir(f"{self.root}/{table}", f"v{version:08d}")

    def write(
        self,
        table: str,
        df: DataFrame,
        meta: dict | None = None,
        partition_by: list[str] | None = None,
    ) -> Commit:
        """Write ``df`` as the next version of ``table`` and commit it.

        The data lands in a fresh folder first; the commit record is appended only afterwards.
        """
        version, path = self.new_version(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.commit(table, path, {**(meta or {}), "schema": df.schema.json()}, version)

    def write_parts(
        self, table: str, df: DataFrame, part: Column, replaced: Collection[str] | None = None, meta: dict | None = None
    ) -> Commit:
        """Write ``df`` in parts named by ``part`` and commit them in place of the ``replaced`` parts of
        ``table``, or of all of them.  The files of the other parts stay and are shared by both versions.

        The log lists every part, so there should be few, such as one per month.
        """
        previous = self.current(table)
        version, path = self.new_version(table)
        named = df.withColumn(PART, part)
        placed = swap_unknown(named, [PART]).hint("rebalance", PART)
        swap_unknown(placed, [PART]).write.mode("errorifexists").partitionBy(PART).parquet(path)
        kept = {} if previous is None or replaced is None else {
            name: p for name, p in previous.meta[PARTS].items() if name not in replaced
        }
        written = self.spark.read.schema(named.schema).parquet(path).select(PART).distinct().collect()
        parts = kept | {name: f"{path}/{PART}={name}" for (name,) in sorted(written)}
        return self.commit(table, path, {**(meta or {}), "schema": df.schema.json(), PARTS: parts}, version)

    def commit(self, table: str, path: str, meta: dict | None = None, version: int | None = None) -> Commit:
        """Record ``path`` (fully written) as the next version of ``table``."""
        if version is None:
            previous = self.current(table)
            version = 1 if previous is None else previous.version + 1
        record = (table, version, path, json.dumps(meta or {}, default=str), dt.datetime.now())
        self.spark.createDataFrame([record], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        commit = Commit(table, version, path, meta or {})
        self._all_commits()
        if not self._writer:
            self._writer = True
        else:
            self._seen.setdefault(table, []).append(commit)
        return commit

    def versions(self, table: str) -> list[Commit]:
        """The versions of ``table`` that can still be read, oldest first."""
        return self._commits(table)

    def read_version(self, commit: Commit) -> DataFrame:
        """A version of a table as it was while current."""
        return self._data(commit, *commit.folders)

    def expire(self, kept: Callable[[Commit], bool]) -> list[str]:
        """Forget all versions that are neither current nor ``kept``, and free their space.

        The log forgets them first, so a stop in between leaves files that nobody reads, never a version
        without its files.  Folders that a kept version shares stay, and so do append-only tables.  Folders
        that an earlier run wrote are not removed: they are returned, for whoever cleans up the storage.
        """
        gone, live = {}, set()
        for table, commits in self._all_commits().items():
            for commit in commits:
                if commit is commits[-1] or "append" in commit.meta or kept(commit):
                    live.update(commit.folders)
                else:
                    gone.setdefault(table, []).append(commit)
        if not gone:
            return []
        self.commit(EXPIRED, "", {table: [c.version for c in commits] for table, commits in gone.items()}, 1)
        folders = {f for commits in gone.values() for c in commits for f in (c.path, *c.folders)}
        unused = sorted(f for f in folders if not any(f"{path}/".startswith(f"{f}/") for path in live))
        return [f for f in unused if not remove_dir(self.spark, f)]

    def _commits(self, table: str) -> list[Commit]:
        return list(self._all_commits().get(table, []))

    def has_batch(self, table: str, batch_id: int | str) -> bool:
        """Whether a part written by stream batch ``batch_id`` is committed to ``table``."""
        return any(c.meta.get("batch_id") == batch_id for c in self._commits(table))

    def append(self, table: str, df: DataFrame, batch_id: int | str | None = None) -> Commit:
        """Add ``df`` to the append-only ``table`` as one more committed part."""
        return self.write(table, df, meta={"batch_id": batch_id, "append": True})

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """The part that stream batch ``batch_id`` added to ``table``."""
        commit = next(c for c in self._commits(table) if c.meta.get("batch_id") == batch_id)
        return self._data(commit, commit.path)

    def read_all(self, table: str) -> DataFrame | None:
        """Every committed part of an append-only table, as one DataFrame."""
        commits = self._commits(table)
        if not commits:
            return None
        return self._data(commits[-1], *[c.path for c in commits])
