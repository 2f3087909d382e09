"""Plain Parquet tables with atomic commits, so an interrupted job cannot leave a table partially written.

Each write goes to a new versioned folder, such as ``dim_event/000002-replace-<label>``, and becomes
visible only once its commit marker exists. A load can therefore read the table it overwrites, readers
never see a partial load, and a restarted job can use the label to skip completed work. This module never
deletes data: folders older than a table's last ``replace`` are left to the storage retention policy.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fetemart.sources import files
from fetemart.sources.scratch import COMPRESSION, new_scratch_path

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(replace|append|patch)-?(.*)")

# Parquet v2 pages delta-encode integers, which stores ascending keys very compactly.
_PARQUET_WRITE_OPTIONS = {"parquet.writer.version": "v2"}


class _Commit(NamedTuple):
    number: int
    mode: str
    label: str
    folder: str


class Table:
    """A versioned Parquet table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schemas: dict[str, StructType] = {}
        self._finished: set[_Commit] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which increases with every commit, or 0 if there are no commits."""
        return next((commit.number for commit in self._live_writes()), 0)

    def write_count(self) -> int:
        """Return the number of commits in the current snapshot."""
        return len(list(self._live_writes()))

    def label(self) -> str | None:
        """Return the label of the latest commit."""
        return next((commit.label for commit in self._live_writes()), None)

    def is_at(self, label: str) -> bool:
        """Return whether the latest commit has the given label."""
        return self.label() == label

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commits = list(self._live_writes())
        if not commits:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}.")
        schema = self._schemas.get(commits[0].folder)

        def scan(paths: Iterable[str], **options: str) -> DataFrame:
            return (
                (self.spark.read.schema(schema) if schema else self.spark.read)
                .options(**options)
                .parquet(*paths)
            )

        if commits[0].mode != "patch":
            return scan(commit.folder for commit in commits)
        scans, seen_partitions = [], set()
        for commit in commits:
            live_partitions = set(self._partitions(commit.folder)) - seen_partitions
            seen_partitions |= live_partitions
            paths = [f"{commit.folder}/{name}" for name in sorted(live_partitions)]
            if non_empty_paths := [
                path for path in paths if files.list_folder(self.spark, path)
            ]:
                scans.append(scan(non_empty_paths, basePath=commit.folder))
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else scan([commits[-1].folder]).limit(0)
        )

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        self._write(df, "replace", label, partition_by)
        return self.read()

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to an unpartitioned table without reading any existing data."""
        self._write(df, "append", label, ())

    def patch(
        self, df: DataFrame, label: str, column: str, values: Iterable[int]
    ) -> None:
        """Overwrite the partitions for ``values`` with ``df``. The table must be partitioned by ``column`` only."""
        self._write(
            df, "patch", label, [column], [f"{column}={value}" for value in values]
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str,
        partition_by: Sequence[str],
        replaced_partitions: Sequence[str] = (),
    ) -> None:
        next_version = (
            max((write.number for write in self._all_writes()), default=0) + 1
        )
        folder = f"{self.path}/{next_version:06d}-{mode}" + (
            f"-{label}" if label else ""
        )
        writer = df.write.options(**_PARQUET_WRITE_OPTIONS)
        writer.parquet(
            folder, partitionBy=list(partition_by) or None, compression=COMPRESSION
        )
        if partition_by and not self._partitions(folder):
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            df.limit(0).write.parquet(folder, mode="append")
        for partition in replaced_partitions:
            files.make_folder(self.spark, f"{folder}/{partition}")
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        self._schemas = {folder: df.schema}

    def _partitions(self, folder: str) -> list[str]:
        return [name for name in files.list_folder(self.spark, folder) if "=" in name]

    def _all_writes(self) -> list[_Commit]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
        )
        return sorted(
            _Commit(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        )

    def _live_writes(self) -> Iterator[_Commit]:
        """Yield committed writes, newest first, back to and including the last replace."""
        for write in reversed(self._all_writes()):
            if write in self._finished or files.exists(
                self.spark, f"{write.folder}/{_COMMIT_MARKER}"
            ):
                self._finished.add(write)
                yield write
                if write.mode == "replace":
                    return


class Store:
    """A folder of tables and exported files. ``root`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = new_scratch_path(spark) if root is None else root.rstrip("/")
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.setdefault(name, Table(self.spark, f"{self.root}/{name}"))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def export_folder(self, name: str) -> str:
        """Return the next unused numbered folder for files exported to another system."""
        children = files.list_folder(self.spark, f"{self.root}/{name}")
        next_number = (
            max((int(child) for child in children if child.isdigit()), default=0) + 1
        )
        return f"{self.root}/{name}/{next_number:06d}"
