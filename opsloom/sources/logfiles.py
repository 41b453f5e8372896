"""Read text log files collected from many hosts.

A host's file `/var/log/app.log` is stored at `<root>/host-<name>/var/log/app.log`. That is either the
file itself or a directory of its segments: Spark detects new files but not appended lines, so a growing
log must be delivered in segments. Files from unknown hosts are stored under `<root>/unknown`. Characters
that are unsafe in a file name are percent-encoded.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from opsloom.functions.text import matches_wildcard, piece
from opsloom.operators.rows import compute_once
from opsloom.sources.arrivals import FileIndex
from opsloom.sources.files import Folder
from opsloom.sources.inputs import create_file_stream_reader

HOST_PREFIX = "host-"
UNKNOWN_HOST = "unknown"


def read_logs(
    spark: SparkSession,
    root: str,
    pattern: str,
    job: str,
    *,
    stream: bool = False,
    record_dir: str | None = None,
) -> DataFrame:
    """Read the lines of the files whose path on their host matches `pattern`, labelled with `job`, `host` and `path`.

    In the pattern, `*` matches any text without a slash. Only matching directories are listed. With `record_dir`,
    the files come from the index that `index_new_log_files` writes there, so the driver holds no file listing.
    """
    if record_dir:
        file_index = FileIndex(spark, root, record_dir)
        log_files_df = _filter_and_label_logs(
            file_index.files(stream=stream),
            col("file"),
            file_index.base,
            pattern,
            _percent_decode,
        )
        lines_df = file_index.lines(log_files_df, keep=["host", "path"])
    else:
        root = Folder(spark, root).uri()
        reader = create_file_stream_reader(spark) if stream else spark.read
        text_df = reader.option("recursiveFileLookup", True).text(
            f"{root}/{_build_listing_glob(pattern)}"
        )
        # Spark reports the file path as a URL, which percent-encodes the name a second time, so decode twice.
        lines_df = _filter_and_label_logs(
            text_df,
            col("_metadata.file_path"),
            root,
            pattern,
            lambda name: _percent_decode(_percent_decode(name)),
        )
    return lines_df.select(
        lit(job).alias("job"), "host", "path", col("value").alias("line")
    )


def index_new_log_files(
    spark: SparkSession, root: str, pattern: str, record_dir: str
) -> None:
    """Discover, on the executors, the files added since the last call, and index them for `read_logs`."""
    FileIndex(spark, root, record_dir).record_new(_build_listing_glob(pattern))


def _build_listing_glob(pattern: str) -> str:
    """Build the glob to list under the root.

    Characters that may be percent-encoded become wildcards; `_filter_and_label_logs` checks the decoded path.
    """
    return "*" + re.sub(r"[^A-Za-z0-9/._-]+", "*", pattern)


def _filter_and_label_logs(
    df: DataFrame,
    url: Column,
    root: str,
    pattern: str,
    decode: Callable[[Column], Column],
) -> DataFrame:
    """Keep the rows whose `url` is a matching log file or one of its segments, and add `host` and `path`."""
    host_depth = root.count("/") + 2
    path_depth = pattern.count("/")
    log_url = substring_index(url, "/", host_depth + path_depth)
    path = decode(concat(lit("/"), substring_index(log_url, "/", -path_depth)))
    is_log_or_segment = url == substring_index(url, "/", host_depth + path_depth + 1)
    host = when(
        col("folder").startswith(HOST_PREFIX),
        substr("folder", lit(len(HOST_PREFIX) + 1)),
    )
    return (
        compute_once(
            df.where(is_log_or_segment),
            folder=decode(piece(url, "/", host_depth)),
            path=path,
        )
        .where(matches_wildcard(col("path"), pattern, within_folder=True))
        .withColumn("host", host)
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Plus signs are preserved, and invalidly encoded text is returned unchanged."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), coalesce(decoded, text)).otherwise(text)
