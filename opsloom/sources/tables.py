"""File-based output tables with atomic, idempotent writes.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode duplicates
rows when a micro-batch is replayed. Each write therefore goes to its own directory and is committed
by a versioned manifest, written last, that lists the table's data directories. Nothing is ever
deleted: `superseded` lists the directories that a storage lifecycle rule may clean up. Concurrent
writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructType

from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranking import latest_per_key
from opsloom.operators.rows import union_all
from opsloom.session import run_in_parallel
from opsloom.sources.files import Folder

# Compact once this many parts share a size tier, which limits a table to a few dozen directories.
MERGE_AFTER = 16


class MicroBatch(NamedTuple):
    """Micro-batch identifier that lets a table detect replayed writes."""

    stream_id: str
    number: int


@dataclass
class _Manifest:
    """Metadata needed to read a table. The first four fields are fixed at table creation."""

    file_format: str
    partition_by: list[str]
    keys: list[str] = field(default_factory=list)
    greatest: list[str] = field(default_factory=list)
    version: int = 0
    schema: dict = field(default_factory=dict)
    # Data directories, oldest first, mapped to the number of appends each contains.
    parts: dict[str, int] = field(default_factory=dict)
    # Last committed micro-batch number per stream.
    batches: dict[str, int] = field(default_factory=dict)
    # Custom writer metadata, committed atomically with the data.
    notes: dict = field(default_factory=dict)


class Table:
    """A table that supports overwrite and append. It can read any table type given only the path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._when_new = _Manifest(file_format, list(partition_by))

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._has_version(1)

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            manifest = self._manifest()
            manifest.schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            ).jsonValue()
            self._publish(manifest)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        return self._read(manifest, manifest.parts)

    def notes(self) -> dict:
        """Return the custom metadata committed by the writer."""
        return self._manifest().notes

    def holds(self, batch: MicroBatch) -> bool:
        """Return whether a micro-batch has already been committed."""
        return self._manifest().batches.get(batch.stream_id, -1) >= batch.number

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._manifest().version

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them read back from storage."""
        manifest = self._manifest()
        manifest.schema, manifest.parts = rows.schema.jsonValue(), {
            self._new_part(partial(_write_data_files, manifest, rows)): 0
        }
        self._publish(manifest)
        return self._read(manifest, manifest.parts)

    def clear(self) -> None:
        """Truncate the table without deleting its data files."""
        manifest = self._manifest()
        manifest.parts = {}
        self._publish(manifest)

    def append(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append `rows` and update the metadata with `notes`, unless `batch` is already committed."""
        if batch and self.holds(batch):
            return
        manifest = self._manifest()
        manifest.notes |= notes or {}
        if batch:
            manifest.batches[batch.stream_id] = batch.number
        manifest.schema = manifest.schema or rows.schema.jsonValue()
        expected_schema = StructType.fromJson(manifest.schema).simpleString()
        actual_schema = rows.schema.simpleString()
        if actual_schema != expected_schema:
            raise ValueError(
                f"{self._folder.path} holds {expected_schema}, not {actual_schema}"
            )
        manifest.parts[self._new_part(partial(_write_data_files, manifest, rows))] = 1
        self._merge_small_parts(manifest)
        self._publish(manifest)

    def compact(self) -> None:
        """Rewrite the current rows into a single directory that any tool can read as plain files.

        This is a no-op for tables stored as one directory per day, which have nothing to merge.
        """
        if not any("/" in part for part in self._manifest().parts):
            self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [f"{self._folder.path}/{part}" for part in self._manifest().parts]

    def superseded(self) -> list[str]:
        """List directories of overwritten, compacted or uncommitted writes. Delete them only while the table is idle."""
        active_parts = self._manifest().parts
        active_parent_dirs = {
            part.partition("/")[0] for part in active_parts if "/" in part
        }
        candidates = [
            name
            for name in self._folder.names()
            if name.startswith("rows-") and name not in active_parent_dirs
        ]
        for parent_dir in sorted(active_parent_dirs):
            names = Folder(self.spark, f"{self._folder.path}/{parent_dir}").names()
            candidates += [f"{parent_dir}/{name}" for name in names if "=" in name]
        return [
            f"{self._folder.path}/{name}"
            for name in candidates
            if name not in active_parts
        ]

    def _read(
        self,
        manifest: _Manifest,
        parts: Iterable[str],
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.format(manifest.file_format).schema(schema)
        paths = [f"{self._folder.path}/{part}" for part in parts]
        # Scan directories separately only when write order or per-directory partition discovery matters.
        scan_paths = paths if manifest.keys or manifest.partition_by else [paths]
        part_dfs = (
            [reader.load(scan_path) for scan_path in scan_paths]
            if paths
            else [reader.load([]).limit(0)]
        )
        df = union_all(
            part_df.withColumn("_written", lit(write_order))
            for write_order, part_df in enumerate(part_dfs)
        )
        if keys_of is not None:
            join_keys = [key for key in manifest.keys if key in keys_of.columns]
            df = join_null_safe(
                df, keys_of.select(join_keys).distinct(), join_keys, "left_semi"
            )
        if manifest.keys and len(part_dfs) > 1:
            df = latest_per_key(df, manifest.keys, [*manifest.greatest, "_written"])
        return df.select([f"`{name}`" for name in schema.names])

    def _new_part(self, write_fn: Callable[[str], None]) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        write_fn(f"{self._folder.path}/{name}")
        return name

    def _merge_small_parts(self, manifest: _Manifest) -> None:
        latest_parts = list(manifest.parts)[-MERGE_AFTER:]
        if (
            len(latest_parts) == MERGE_AFTER
            and len({manifest.parts[part] for part in latest_parts}) == 1
        ):
            merged_part = self._new_part(
                partial(_write_data_files, manifest, self._read(manifest, latest_parts))
            )
            manifest.parts[merged_part] = sum(
                manifest.parts.pop(part) for part in latest_parts
            )
            self._merge_small_parts(manifest)

    def _has_version(self, version: int) -> bool:
        return self._folder.exists(f"_manifests/{version}.json")

    def _manifest(self) -> _Manifest:
        # Versions are contiguous, so exponential search finds the latest without listing a long-running stream's manifests.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._has_version(n),
        )
        if not latest_version:
            return deepcopy(self._when_new)
        return _Manifest(
            **json.loads(self._folder.read_text(f"_manifests/{latest_version}.json"))
        )

    def _publish(self, manifest: _Manifest) -> None:
        manifest.version += 1
        self._folder.publish_text(
            f"_manifests/{manifest.version}.json", json.dumps(asdict(manifest))
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where upsert cost depends only on the incoming rows.

    The current row for a key is the one with the highest values in the `greatest` columns. On a tie,
    or if no such columns are given, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        greatest: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self._when_new.keys, self._when_new.greatest = list(keys), list(greatest)

    def upsert(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert `rows`, which must not contain duplicate keys."""
        self.append(rows, batch)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df` on the key columns it has. Rows are filtered before merging."""
        manifest = self._manifest()
        return self._read(manifest, manifest.parts, keys_of=keys_df)


class ValidatedTable:
    """A typed table and its quarantine, written in a single pass over the input and committed atomically."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._table = Table(spark, path, ["area", *partition_by])

    def replace(self, rows: DataFrame, is_valid: Column) -> DataFrame:
        """Overwrite the table, quarantining rows that fail `is_valid`, and return all rows read back from storage."""
        area = when(is_valid, "accepted").otherwise("quarantine")
        return self._table.replace(rows.withColumn("area", area)).drop("area")

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._table.read().where("area = 'accepted'").drop("area")

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation."""
        return self._table.read().where("area = 'quarantine'").drop("area")


def replace_tables(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite tables in parallel, each at `<path>/<name>`, and return them read back from storage."""
    write_tasks = [
        partial(Table(spark, f"{path}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(spark, write_tasks)))


def read_output(spark: SparkSession, path: str, *, compact: bool = False) -> DataFrame:
    """Read the current rows of a job's output table, compacting it first if `compact` is set."""
    table = Table(spark, path)
    if compact:
        table.compact()
    return table.read()


def _write_data_files(manifest: _Manifest, rows: DataFrame, path: str) -> None:
    if manifest.partition_by:
        # Rebalance to avoid small files while still splitting a skewed partition across many tasks.
        rows = rows.hint("rebalance", *manifest.partition_by)
    rows.write.format(manifest.file_format).partitionBy(manifest.partition_by).save(
        path
    )
