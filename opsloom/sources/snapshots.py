"""Compressed, timestamped snapshots of a set of tables.

A snapshot is a directory of self-describing Parquet tables plus a manifest. The manifest is
written last and acts as the commit marker: a snapshot without one is incomplete.
"""

import json
import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsloom.session import run_in_parallel
from opsloom.sources.database import Database
from opsloom.sources.files import Folder

log = logging.getLogger(__name__)

SNAPSHOT_NAME_FORMAT = "backup_%Y-%m-%d_%H-%M-%S"
MANIFEST_FILENAME = "manifest.json"
MANIFEST_SCHEMA = "table_name string, snapshot_name string, row_count bigint, column_names string, size_bytes bigint"
EXPIRY_MARKER = "EXPIRED"


class SnapshotError(RuntimeError):
    """Raised when a snapshot is missing, incomplete or expired, or a restore does not match its manifest."""


class Snapshots:
    """Manages the snapshots stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)

    def take(self, tables: Mapping[str, DataFrame], snapshot_time: datetime) -> str:
        """Copy the tables into the snapshot for `snapshot_time`, unless it is already complete, and return its name."""
        name = snapshot_time.astimezone(UTC).strftime(SNAPSHOT_NAME_FORMAT)
        if self._root.exists(f"{name}/{MANIFEST_FILENAME}"):
            log.info("Snapshot %s is already complete", name)
            return name
        log.info("Snapshot %s started: %s", name, ", ".join(tables))
        try:
            entries = run_in_parallel(
                self.spark,
                [partial(self._copy, name, *table) for table in tables.items()],
            )
            self._root.publish_text(
                f"{name}/{MANIFEST_FILENAME}",
                "".join(json.dumps(entry) + "\n" for entry in entries),
            )
        except Exception:
            log.error("Snapshot %s failed", name)
            raise
        log.info(
            "Snapshot %s is complete: %d bytes",
            name,
            sum(entry["size_bytes"] for entry in entries),
        )
        return name

    def manifest(self, name: str) -> DataFrame:
        """Return one row per table in the snapshot, with its row count, column names and size in bytes."""
        self._require_usable(name)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(
            f"{self._root.path}/{name}/{MANIFEST_FILENAME}"
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of the snapshot's tables."""
        return sum(entry["size_bytes"] for entry in self._entries(name))

    def restore(self, name: str, database: Database) -> None:
        """Create the database and its tables from the snapshot alone, replacing tables of the same names."""
        self._require_usable(name)
        database.create()

        def restore_table(entry: dict) -> None:
            reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
            database.replace_table(
                entry["table_name"],
                reader.parquet(f"{self._root.path}/{name}/{entry['folder']}"),
            )

        run_in_parallel(
            self.spark, [partial(restore_table, entry) for entry in self._entries(name)]
        )

    def check_restored(self, name: str, database: Database) -> None:
        """Raise `SnapshotError` unless the database's tables, schemas and row counts exactly match the manifest."""
        expected = {
            entry["table_name"]: (
                StructType.fromJson(entry["schema"]).simpleString(),
                entry["row_count"],
            )
            for entry in self._entries(name)
        }
        tables = database.tables()
        row_counts = run_in_parallel(self.spark, [df.count for df in tables.values()])
        actual = {
            table: (df.schema.simpleString(), count)
            for (table, df), count in zip(tables.items(), row_counts)
        }
        if mismatched_tables := sorted(
            {table for table, _ in expected.items() ^ actual.items()}
        ):
            raise SnapshotError(
                f"the restored database differs from {name} in {', '.join(mismatched_tables)}"
            )

    def expire(self, now: datetime, days: int) -> list[str]:
        """Expire the snapshots whose age in whole days exceeds `days`, and return their names.

        An expired snapshot gets a marker file and can no longer be restored. Deleting its files
        is left to the storage lifecycle policy.
        """
        expired_names = [
            name
            for name in self._root.names()
            if (snapshot_time := _parse_snapshot_time(name))
            and (now - snapshot_time).days > days
            and not self._root.exists(f"{name}/{EXPIRY_MARKER}")
        ]
        for name in expired_names:
            self._root.publish_text(f"{name}/{EXPIRY_MARKER}", now.isoformat())
        log.info("Snapshots expired: %d", len(expired_names))
        return expired_names

    def _copy(self, name: str, table: str, df: DataFrame) -> dict:
        # Each attempt writes to a unique directory, so partial output from an interrupted attempt is never read.
        table_dir = f"{table}-{uuid.uuid4().hex[:12]}"
        path = f"{self._root.path}/{name}/{table_dir}"
        df.write.parquet(path, compression="zstd")
        return {
            "table_name": table,
            "snapshot_name": name,
            "row_count": self.spark.read.schema(df.schema).parquet(path).count(),
            "column_names": ",".join(df.columns),
            "size_bytes": self._root.size(f"{name}/{table_dir}"),
            "folder": table_dir,
            "schema": df.schema.jsonValue(),
        }

    def _entries(self, name: str) -> list[dict]:
        return [
            json.loads(line)
            for line in self._root.read_text(f"{name}/{MANIFEST_FILENAME}").splitlines()
        ]

    def _require_usable(self, name: str) -> None:
        if not self._root.exists(f"{name}/{MANIFEST_FILENAME}"):
            raise SnapshotError(f"snapshot {name} is missing or incomplete")
        if self._root.exists(f"{name}/{EXPIRY_MARKER}"):
            raise SnapshotError(f"snapshot {name} has expired")
        for entry in self._entries(name):
            table_dir = f"{name}/{entry['folder']}"
            if (
                not self._root.exists(table_dir)
                or self._root.size(table_dir) != entry["size_bytes"]
            ):
                raise SnapshotError(
                    f"snapshot {name} is incomplete: files of {entry['table_name']} have changed"
                )


def restore_snapshot(
    spark: SparkSession,
    store: str,
    snapshot: str,
    target: str,
    *,
    database: str | None = None,
) -> DataFrame:
    """Restore the named snapshot into a database under `target`. The source tables are not required.

    A missing, incomplete or expired snapshot is rejected before anything is written. The restored tables
    are validated against the manifest, which is returned. Restoring again replaces them.
    """
    snapshots = Snapshots(spark, store)
    target_db = Database(spark, target, database)
    snapshots.restore(snapshot, target_db)
    snapshots.check_restored(snapshot, target_db)
    return snapshots.manifest(snapshot)


def _parse_snapshot_time(name: str) -> datetime | None:
    try:
        return datetime.strptime(name, SNAPSHOT_NAME_FORMAT).replace(tzinfo=UTC)
    except ValueError:
        return None
