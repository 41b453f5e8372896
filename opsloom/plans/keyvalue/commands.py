"""Derive key-value state and version history from SET and DEL commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from opsloom.functions.text import piece
from opsloom.operators.ordered import Ordering
from opsloom.operators.ranking import latest_per_key
from opsloom.operators.rows import compute_once
from opsloom.session import checkpoint
from opsloom.sources.tables import MicroBatch, KeyedTable

KEY_COLUMNS = ["host", "key_name"]
ORDER_COLUMNS = ["ts", "line_id"]
CHANGE_SCHEMA = (
    "host string, key_name string, key_value string, line_id bigint, ts timestamp"
)

# Line format: TIMESTAMP [DATABASE PEER] "COMMAND" "ARGUMENT" ...
_PREFIX_PATTERN = r"\A[^ ]+ \[[0-9]{1,9} [^ ]+\] "
_SET_PATTERN = _PREFIX_PATTERN + r'"(?i:set)" "[^"]*" "[^"]*"\z'
_DEL_PATTERN = _PREFIX_PATTERN + r'"(?i:del)" "[^"]*"\z'


def changes(lines: DataFrame) -> DataFrame:
    """Parse SET and DEL commands into change records, without deduplicating. `key_value` is null for a DEL."""
    line = col("line")
    commands = compute_once(
        lines.where("job = 'kv'"),
        is_set=when(line.rlike(_SET_PATTERN), True).when(
            line.rlike(_DEL_PATTERN), False
        ),
    )
    is_set = col("is_set")
    last_argument = piece(line, '"', -2)
    return commands.where(is_set.isNotNull()).select(
        "host",
        when(is_set, piece(line, '"', -4)).otherwise(last_argument).alias("key_name"),
        when(is_set, last_argument).alias("key_value"),
        "line_id",
        "ts",
    )


def get_latest_changes(lines: DataFrame) -> DataFrame:
    """Return the latest change for each host and key."""
    return latest_per_key(changes(lines), KEY_COLUMNS, ORDER_COLUMNS)


def drop_tombstones(key_changes: DataFrame) -> DataFrame:
    """Filter out DEL records and rename `ts` to `set_at`."""
    return key_changes.where("key_value IS NOT NULL").withColumnRenamed("ts", "set_at")


def versions(lines: DataFrame) -> DataFrame:
    """Return every version of each key, numbered from 1, with the time it was overwritten or deleted."""
    changelog = checkpoint(changes(lines).distinct())
    ordering = Ordering.fit(changelog, KEY_COLUMNS, ORDER_COLUMNS)
    changelog = ordering.running(
        changelog, "version", "sum", expr("int(key_value IS NOT NULL)")
    )
    changelog = ordering.running(
        changelog, "ended_at", "min", col("ts"), inclusive=False, backward=True
    )
    return drop_tombstones(changelog).select(
        *KEY_COLUMNS, "version", "key_value", "line_id", "set_at", "ended_at"
    )


class KeyValueTable:
    """Table of current values. Tombstones are retained so that a late, older SET cannot restore a deleted key."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, KEY_COLUMNS, greatest=ORDER_COLUMNS)
        self._table.create(CHANGE_SCHEMA)

    def apply(self, lines: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert the latest change per key from `lines`. Commands may arrive out of order."""
        self._table.upsert(get_latest_changes(lines), batch)

    def read(self) -> DataFrame:
        """Return the current values, excluding deleted keys."""
        return drop_tombstones(self._table.read())
