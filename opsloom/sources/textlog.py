"""Plain-text job run log for storage that does not support appending to files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substring_index

from opsloom.functions.clock import parse_utc_timestamp
from opsloom.sources.files import Folder


class TextLog:
    """Writes each `[yyyy-MM-dd HH:mm:ss] message` line to its own numbered file, so no run can corrupt earlier lines."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._length = sum(name.endswith(".log") for name in self._folder.names())

    def write(self, timestamp: datetime, message: str) -> None:
        """Append one line to the log."""
        line = f"[{timestamp.astimezone(UTC):%Y-%m-%d %H:%M:%S}] {' '.join(message.splitlines())}\n"
        self._folder.publish_text(f"{self._length + 1:09d}.log", line)
        self._length += 1


def read_text_log(
    spark: SparkSession, path: str, *, job: str = "backup", host: str | None = None
) -> DataFrame:
    """Read a job's run log in the log_lines schema used by the log reports. `line_id` starts at 1."""
    return spark.read.text(path).select(
        substring_index("_metadata.file_name", ".", 1).cast("bigint").alias("line_id"),
        parse_utc_timestamp(regexp_extract("value", r"\[(.*?)\]", 1)).alias("ts"),
        lit(job).alias("job"),
        lit(host).cast("string").alias("host"),
        lit(path).alias("path"),
        col("value").alias("line"),
    )
