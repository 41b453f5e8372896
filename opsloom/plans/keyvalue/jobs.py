"""Jobs that process the key-value command log in the log_lines table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsloom.plans import defaults
from opsloom.plans.keyvalue.commands import (
    KeyValueTable,
    get_latest_changes,
    drop_tombstones,
    versions,
)
from opsloom.session import new_scratch_dir
from opsloom.sources.inputs import read_table_stream, read_table
from opsloom.streaming.runner import await_termination, start_stream


def kv_values_as_of(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.TWO_WEEKS_AGO
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of each host's key-value store."""
    return drop_tombstones(
        get_latest_changes(
            read_table(spark, data_dir, "log_lines").where(col("ts") <= as_of)
        )
    )


def kv_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each key with its validity interval, so that overwritten values can be recovered."""
    return versions(read_table(spark, data_dir, "log_lines"))


def kv_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert streaming commands into a table of current values. Writes and returns `values`."""
    output_dir = output_dir or new_scratch_dir(spark)
    values_table = KeyValueTable(spark, f"{output_dir}/values")
    commands = read_table_stream(spark, data_dir, "log_lines").where("job = 'kv'")
    await_termination(
        start_stream(commands, values_table.apply, output_dir, follow=follow)
    )
    return values_table.read()
