"""Parquet tables with one atomic, multi-table commit per batch.

Spark cannot update Parquet in place or write two tables in one transaction. Instead, a job writes
its output to new directories, then records the added and dropped parts in one small commit file.
Readers go through the commit log, so they never see a partial batch or the output of an
interrupted job, and a replayed batch is detected by its id. Committed data is never
overwritten or deleted. Each table set assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quotelake.sources.files import MAX_FILE_AGE, Folder

# Counter key for the table set's unique id, a random number generated for the first commit.
IDENTITY = "identity"

# Commits are also copied into bundles of at least this size, so reading the log opens fewer files.
BUNDLE_COMMITS = 16

_DAY_PARTITION_PREFIX = "/day="
_UNDATED_PARTITION = "all"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def list_day_partitions(df: DataFrame, day: Column) -> list[str]:
    """Return the distinct day partition values. There is one per day, so they are safe to collect."""
    return [row[0] for row in df.select(day.cast("string")).distinct().collect()]


@dataclass(frozen=True)
class Commit:
    """A commit log entry recording the changes made by one batch."""

    number: int
    batch: str
    added: dict[str, dict[str, list[str]]]  # table -> part -> directories
    dropped: dict[str, list[str]]  # table -> parts
    counters: dict[str, int]


@dataclass(frozen=True)
class Version:
    """A snapshot of the table set, built by replaying the log up to a commit number."""

    number: int = 0
    batches: list[str] = field(default_factory=list)
    parts: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    @classmethod
    def after(cls, commits: list[Commit]) -> Version:
        parts = {}
        for commit in commits:
            for table, part_names in commit.dropped.items():
                for name in part_names:
                    del parts[table][name]
            for table, added_parts in commit.added.items():
                parts.setdefault(table, {}).update(added_parts)
        return cls(
            len(commits),
            [commit.batch for commit in commits],
            parts,
            commits[-1].counters if commits else {},
        )


class TableSet:
    """Tables that share a root directory and commit log. ``schemas`` maps table names to DDL schemas."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = Folder(spark, root).address
        self.schemas = schemas
        self._commits = Folder(spark, f"{self.root}/commits")
        self._bundles = Folder(spark, f"{self.root}/bundles")

    def version(self, number: int | None = None) -> Version:
        """Return a committed version, by default the latest. All tables are empty at version 0."""
        return Version.after(
            self._log(0, self._newest_number() if number is None else number)
        )

    def read(
        self,
        table: str,
        version: Version | None = None,
        parts: Iterable[str] | None = None,
        since: date = date.min,
    ) -> DataFrame:
        """Read a snapshot of a table, or of selected parts, that is unaffected by later commits.

        Day partitions before ``since`` are pruned. Undated partitions may still return older rows.
        """
        paths_by_part = (version or self.version()).parts.get(table, {})
        part_names = (
            paths_by_part
            if parts is None
            else [name for name in parts if name in paths_by_part]
        )
        paths = [path for name in part_names for path in paths_by_part[name]]
        return self.scan(
            table, [path for path in paths if not self._is_before(path, since)]
        )

    def scan(self, table: str, paths: list[str]) -> DataFrame:
        """Read paths as one table. External paths are scanned separately, as they may be partitioned."""
        schema = self.schemas[table]
        managed_paths = list(filter(self._is_own, paths))
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = (
            reader.parquet(*managed_paths)
            if managed_paths
            else empty_table(self.spark, schema)
        )
        for external_path in sorted(set(paths) - set(managed_paths)):
            df = df.union(
                self.spark.read.schema(schema)
                .parquet(external_path)
                .select(*df.columns)
            )
        return df

    def batch_stream(self) -> DataFrame:
        """Return a stream with one (number, batch) row per commit."""
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        return reader.json(self._commits.create(), "number int, batch string")

    def apply(self, batch_id: str, write_fn: Callable[[Transaction], object]) -> bool:
        """Run and commit a batch's writes. Skip them and return False if it is already committed."""
        txn = self.begin(batch_id)
        if batch_id in txn.base.batches:
            return False
        write_fn(txn)
        txn.commit()
        return True

    def begin(self, batch_id: str) -> Transaction:
        return Transaction(self, self.version(), batch_id)

    def commit(self, commit: Commit) -> None:
        """Append a commit to the log. Raise FileExistsError if a concurrent writer committed first."""
        filename = _commit_name(commit.number)
        self._commits.create_text(filename, json.dumps(asdict(commit)))
        if bundle_size := _bundle_span(commit.number):
            bundle = self._log(commit.number - bundle_size, commit.number)
            self._bundles.create_text(
                filename, json.dumps([asdict(entry) for entry in bundle])
            )

    def obsolete_folders(self, kept_versions: int) -> list[str]:
        """List managed directories that no retained version references, for a cleanup job to delete."""
        commits = self._log(0, self._newest_number() - max(kept_versions, 1) + 1)
        added_paths = {
            path for commit in commits for path in _collect_folders(commit.added)
        }
        return sorted(
            filter(
                self._is_own,
                added_paths - _collect_folders(Version.after(commits).parts),
            )
        )

    def _is_own(self, path: str) -> bool:
        return path.startswith(f"{self.root}/") and _DAY_PARTITION_PREFIX in path

    def _is_before(self, path: str, day: date) -> bool:
        partition = path.rpartition(_DAY_PARTITION_PREFIX)[2]
        return (
            self._is_own(path)
            and day > date.min
            and partition != _UNDATED_PARTITION
            and partition < day.isoformat()
        )

    def _log(self, start: int, end: int) -> list[Commit]:
        """Read the commits in ``(start, end]``, using individual files if a crash left a bundle missing."""
        records = []
        while end > start:
            filename = _commit_name(end)
            if _bundle_span(end) and self._bundles.has(filename):
                file_records = json.loads(self._bundles.read_text(filename))
            else:
                file_records = [json.loads(self._commits.read_text(filename))]
            records[:0] = file_records
            end -= len(file_records)
        return [Commit(**record) for record in records]

    def _newest_number(self) -> int:
        """Find the latest commit number. Numbers are contiguous, so exponential search avoids a listing."""
        low, high = 0, 1
        while self._commits.has(_commit_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commits.has(_commit_name(mid)):
                low = mid
            else:
                high = mid
        return low


class Transaction:
    """The staged writes of one batch, invisible to readers until :meth:`commit`."""

    def __init__(self, tables: TableSet, base: Version, batch_id: str):
        self.tables = tables
        self.base = base
        self.batch = batch_id
        self.number = base.number + 1
        self.counters = {IDENTITY: uuid.uuid4().int >> 65} | base.counters
        self._added, self._dropped = {}, {}

    def stored(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table as of the start of this transaction."""
        return self.tables.read(table, self.base, parts)

    def new_folder(self, table: str) -> str:
        return f"{self.tables.root}/{table}/{self.number:08d}-{uuid.uuid4().hex[:12]}"

    def adopt(self, table: str, *locations: str) -> DataFrame:
        """Register external Parquet files as a part of a table without copying them."""
        return self._add(
            table,
            [Folder(self.tables.spark, location).address for location in locations],
        )

    def append(self, table: str, df: DataFrame, day: Column | None = None) -> DataFrame:
        """Append ``df`` as this batch's part of a table, partitioned by ``day``, and return the written rows.

        No part is added if ``df`` is empty.
        """
        return self._add(
            table,
            self._write(table, df, lit(_UNDATED_PARTITION) if day is None else day),
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        parts: list[str] | None = None,
        day: Column | None = None,
    ) -> DataFrame:
        """Overwrite a whole table, or only the given parts, with ``df``."""
        self._drop(table, parts)
        return self.append(table, df, day)

    def replace_days(
        self, table: str, days: list[str], df: DataFrame, day: Column
    ) -> None:
        """Overwrite the given day partitions with ``df``. The table must have one part per day."""
        self._drop(table, days)
        for path in self._write(table, partition_by_day(df, day), day):
            self._added.setdefault(table, {})[
                path.rpartition(_DAY_PARTITION_PREFIX)[2]
            ] = [path]

    def commit(self) -> None:
        self.tables.commit(
            Commit(self.number, self.batch, self._added, self._dropped, self.counters)
        )

    def _write(self, table: str, df: DataFrame, day: Column) -> list[str]:
        """Write to a new directory and return its partition paths. Remove it if no rows were written."""
        output_dir = self.new_folder(table)
        typed_cols = [
            col(f.name).cast(f.dataType)
            for f in StructType.fromDDL(self.tables.schemas[table])
        ]
        df.select(*typed_cols, day.alias("day")).write.partitionBy("day").parquet(
            output_dir
        )
        folder = Folder(self.tables.spark, output_dir)
        if not (partitions := folder.subfolders()):
            folder.remove()
        return [f"{output_dir}/{name}" for name in sorted(partitions)]

    def _add(self, table: str, paths: list[str]) -> DataFrame:
        if paths:
            self._added.setdefault(table, {})[self.batch] = paths
        return self.tables.scan(table, paths)

    def _drop(self, table: str, parts: list[str] | None) -> None:
        existing_parts = self.base.parts.get(table, {}).keys()
        self._dropped[table] = sorted(
            existing_parts if parts is None else existing_parts & parts
        )


def partition_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Rebalance by day so that each partition is written as a few evenly sized files."""
    return df.withColumn("_day", day).hint("rebalance", "_day").drop("_day")


def _collect_folders(parts: dict[str, dict[str, list[str]]]) -> set[str]:
    return {
        path
        for table_parts in parts.values()
        for paths in table_parts.values()
        for path in paths
    }


def _bundle_span(number: int) -> int:
    """Return the size of the bundle ending at commit ``number`` (its lowest set bit), or 0 if there is none."""
    return number & -number if number % BUNDLE_COMMITS == 0 else 0


def _commit_name(number: int) -> str:
    return f"{number:08d}.json"
