"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. `publish` then commits a small release manifest listing the folders
of each table. Readers use the latest release, so a failed job exposes no partial writes, and a
DataFrame read before a change stays valid after it. Files are never overwritten or deleted;
`superseded` lists the paths that a retention policy may clean up.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from submart.operators.compare import DELETED
from submart.operators.dedupe import get_latest_records
from submart.operators.joins import null_safe_join, union_by_name
from submart.runtime import disposable_steps, new_scratch_path
from submart.sinks.errors import InvalidTargetError
from submart.sinks.files import Folder

RELEASES_FOLDER = "_releases"

# Optional upsert column that marks the keys to delete.
TOMBSTONE_COLUMN = "_remove"

# Upserts are stored separately and merged on read. Beyond MAX_UPSERTS batches they are compacted into one,
# or merged into the base table if their size has reached REWRITE_THRESHOLD times the table's size.
MAX_UPSERTS = 8
REWRITE_THRESHOLD = 0.25

# The partition column of a table that is hash-partitioned on its first key column.
KEY_PARTITION_COLUMN = "key_part"
MIN_KEY_PARTITIONS = 8


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema and storage layout. Paths are relative to the target folder."""

    schema: dict[str, Any]
    folders: Sequence[str]
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    upserts: Sequence[str] = ()
    key_parts: int = 0


class TableSet:
    """The tables in one target folder: the latest release plus this instance's unpublished writes.

    The target defaults to a new folder in the cluster's shared scratch space. A target supports one
    writer at a time; a second writer that started from the same release fails on publish.
    Passing `job` makes that job the target's owner, because two jobs merging the same deliveries into
    the same tables would hide changes from each other.
    """

    def __init__(
        self, spark: SparkSession, target: str | None = None, job: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, target or new_scratch_path(spark, "tables"))
        manifest_path = self.folder.last_matching(f"{RELEASES_FOLDER}/*.json")
        manifest = (
            json.loads(self.folder.read_text(manifest_path)) if manifest_path else {}
        )
        self.release: int = manifest.get("number", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: TableMetadata(**metadata)
            for name, metadata in manifest.get("tables", {}).items()
        }
        if job and self.notes.setdefault("job", job) != job:
            raise InvalidTargetError(
                f"{self.target} belongs to {self.notes['job']}. Give {job} a target of its own."
            )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    @property
    def target(self) -> str:
        return self.folder.location

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name].schema)

    def locations(self, name: str) -> list[str]:
        return [self.folder.path(folder) for folder in self._tables[name].folders]

    def size(self, name: str) -> int:
        """Return the table's size in bytes, excluding pending upserts."""
        return sum(map(self.folder.size, self._tables[name].folders))

    def read(self, name: str) -> DataFrame:
        return self._read(name, lit(True))

    def read_matching(
        self, name: str, keys_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Return the stored rows that match `keys_df` on the join keys `on`.

        Tables stored `by_key` are pruned to the partitions of these keys, which evaluates `keys_df` eagerly.
        If `keys_df` is small and file-backed, Spark broadcasts it and avoids shuffling the table.
        """
        metadata = self._tables[name]
        partition_filter = lit(True)
        if metadata.key_parts and metadata.key[0] in on:
            partition_filter = col(KEY_PARTITION_COLUMN).isin(
                [
                    partition
                    for (partition,) in keys_df.select(_compute_key_partition(metadata))
                    .distinct()
                    .collect()
                ]
            )
        return null_safe_join(
            self._read(name, partition_filter),
            keys_df.select(*on).distinct(),
            on,
            "left_semi",
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        by_key: bool = False,
    ) -> DataFrame:
        """Replace the table's contents and return them as stored. `key` is required for upserts.

        `by_key` hash-partitions the table on its first key column, based on the session's shuffle partition count.
        """
        num_partitions = (
            max(
                MIN_KEY_PARTITIONS,
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            )
            if by_key
            else 0
        )
        metadata = TableMetadata(
            df.schema.jsonValue(), [], key, partition_by, key_parts=num_partitions
        )
        folder = self._save(
            name, *_partition_for_write(df, metadata, partition_by), options
        )
        self._tables[name] = replace(metadata, folders=[folder])
        return self.read(name)

    def reserve(self, name: str, schema: StructType) -> str:
        """Point the table at a new folder and return its path for the caller to write to."""
        folder = _new_run_path(name)
        self._tables[name] = TableMetadata(schema.jsonValue(), [folder])
        return self.folder.path(folder)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to the table and return them as stored."""
        existing_folders = self._tables[name].folders if name in self else []
        folder = self._save(name, df)
        self._tables[name] = TableMetadata(
            df.schema.jsonValue(), [*existing_folders, folder]
        )
        return self._saved(folder, df.schema)

    def write_partition(
        self, name: str, df: DataFrame, column: str, value: str
    ) -> None:
        """Replace the partition where `column` equals `value`, leaving the others unchanged."""
        partition = f"{name}/{column}={value}"
        folders = self._tables[name].folders if name in self else []
        other_folders = [
            folder for folder in folders if not folder.startswith(f"{partition}/")
        ]
        new_folder = self._save(partition, df.drop(column))
        self._tables[name] = TableMetadata(
            df.schema.jsonValue(), sorted([*other_folders, new_folder])
        )

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str] = (), by_key: bool = False
    ) -> DataFrame:
        """Insert, update or delete one row per key, writing only these rows, and return them as stored.

        Columns outside the table's schema appear only in the returned rows. `key` and `by_key` apply only when the
        table does not exist yet.
        """
        is_deleted = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else lit(False)
        )
        df = df.withColumn(TOMBSTONE_COLUMN, is_deleted)
        if name not in self:
            return self.write(
                name,
                df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN),
                key,
                by_key=by_key,
            )
        metadata = self._tables[name]
        folder = self._save(f"{name}.upserts", *_partition_for_write(df, metadata))
        written_df = self._saved(folder, df.schema).drop(KEY_PARTITION_COLUMN)
        if not written_df.isEmpty():
            self._tables[name] = replace(metadata, upserts=[*metadata.upserts, folder])
            if len(metadata.upserts) >= MAX_UPSERTS:
                self._compact(name)
        return written_df

    def apply(self, name: str, diff_df: DataFrame) -> DataFrame:
        """Upsert the result of `operators.compare.diff_snapshots` and return it as stored."""
        return self.upsert(
            name, diff_df.withColumn(TOMBSTONE_COLUMN, col("action") == DELETED)
        ).drop(TOMBSTONE_COLUMN)

    def forget(self, *names: str) -> None:
        """Drop these tables from the next release."""
        self._tables = {
            name: metadata
            for name, metadata in self._tables.items()
            if name not in names
        }

    def publish(self, **notes: Any) -> None:
        """Atomically commit all pending writes, together with `notes`, as a new release."""
        release_number = self.release + 1
        notes = self.notes | notes
        tables = {name: asdict(metadata) for name, metadata in self._tables.items()}
        manifest_json = json.dumps(
            {"number": release_number, "notes": notes, "tables": tables}, indent=1
        )
        self.folder.create_text(_get_release_path(release_number), manifest_json)
        self.release, self.notes = release_number, notes

    @contextmanager
    def next_release(self, **notes: Any) -> Iterator[None]:
        """Publish the block's writes if it succeeds. Intermediate results are always cleaned up."""
        with disposable_steps(self.spark):
            yield
        self.publish(**notes)

    def superseded(self) -> list[str]:
        """List unreferenced paths from earlier releases and failed runs. Only valid while no job is writing."""
        referenced = {
            folder
            for metadata in self._tables.values()
            for folder in (*metadata.folders, *metadata.upserts)
        }
        referenced.add(_get_release_path(self.release))
        listings = (
            self.folder.matching(pattern)
            for pattern in ("*/run=*", "*/*/run=*", f"{RELEASES_FOLDER}/*")
        )
        return [
            self.folder.path(path)
            for paths in listings
            for path in paths
            if path not in referenced
        ]

    def _read(self, name: str, partition_filter: Column) -> DataFrame:
        metadata = self._tables[name]
        columns = self.schema(name).names
        reader = self.spark.read.schema(self._file_schema(name)).option(
            "basePath", self.folder.path(name)
        )
        base_df = (
            reader.parquet(*self.locations(name))
            .filter(partition_filter)
            .select(*columns)
        )
        if not metadata.upserts:
            return base_df
        changes_df = self._changes(name, partition_filter)
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*metadata.key), metadata.key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        )

    def _file_schema(self, name: str) -> StructType:
        return (
            self.schema(name).add(KEY_PARTITION_COLUMN, "integer")
            if self._tables[name].key_parts
            else self.schema(name)
        )

    def _save(
        self,
        parent: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> str:
        folder = _new_run_path(parent)
        df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            self.folder.path(folder)
        )
        return folder

    def _saved(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder.path(folder))

    def _changes(self, name: str, partition_filter: Column) -> DataFrame:
        """Return the latest upserted row for each key."""
        metadata = self._tables[name]
        schema = self._file_schema(name).add(TOMBSTONE_COLUMN, "boolean")
        batches = [
            self._saved(folder, schema)
            .filter(partition_filter)
            .drop(KEY_PARTITION_COLUMN)
            for folder in metadata.upserts
        ]
        if len(batches) == 1:
            return batches[0]
        upserts_df = union_by_name(
            [
                batch_df.withColumn("_batch", lit(i))
                for i, batch_df in enumerate(batches)
            ]
        )
        return get_latest_records(upserts_df, metadata.key, ["_batch"]).drop("_batch")

    def _compact(self, name: str) -> None:
        metadata = self._tables[name]
        upsert_bytes = sum(map(self.folder.size, metadata.upserts))
        if upsert_bytes >= REWRITE_THRESHOLD * self.size(name):
            self.write(
                name,
                self.read(name),
                metadata.key,
                metadata.partition_by,
                by_key=metadata.key_parts > 0,
            )
        else:
            compacted_folder = self._save(
                f"{name}.upserts",
                *_partition_for_write(self._changes(name, lit(True)), metadata),
            )
            self._tables[name] = replace(metadata, upserts=[compacted_folder])


def _compute_key_partition(metadata: TableMetadata) -> Column:
    return pmod(xxhash64(metadata.key[0]), lit(metadata.key_parts)).cast("int")


def _partition_for_write(
    df: DataFrame, metadata: TableMetadata, columns: Sequence[str] = ()
) -> tuple[DataFrame, Sequence[str]]:
    """Return `df` repartitioned for writing, and its partition columns. Range partitioning also splits hot keys."""
    if not metadata.key_parts:
        return (df.hint("rebalance", *columns) if columns else df), columns
    columns = [*columns, KEY_PARTITION_COLUMN]
    return (
        df.withColumn(
            KEY_PARTITION_COLUMN, _compute_key_partition(metadata)
        ).repartitionByRange(*columns, *metadata.key),
        columns,
    )


def _get_release_path(release_number: int) -> str:
    return f"{RELEASES_FOLDER}/{release_number:012d}.json"


def _new_run_path(parent: str) -> str:
    """Return a unique partition-style path, so Spark can read the folders of several runs as one table."""
    return f"{parent}/run=r{uuid.uuid4().hex}"
