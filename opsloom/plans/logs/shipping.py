"""Ship text log files into a log table."""

from pyspark.sql import DataFrame, SparkSession

from opsloom.session import settings
from opsloom.sources.arrivals import is_arrow_readable
from opsloom.sources.files import Folder
from opsloom.sources.logfiles import read_logs, index_new_log_files
from opsloom.sources.tables import Table
from opsloom.streaming.runner import POLL_EVERY, start_stream


def ship_logs(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    *,
    pattern: str,
    job: str,
    follow: bool = False,
    file_source: bool = False,
) -> DataFrame:
    """Append each line of the log files matching `pattern` to a table, exactly once, labelled with `job`.

    See `opsloom.sources.logfiles` for the directory layout of `log_dir`. Writes and returns `entries`.

    By default, files are listed and read on the executors and tracked in the `arrivals` index. Spark's file
    source, which holds all file names on the driver, is used instead if Arrow cannot open `log_dir` or if
    `file_source` is set, as Hadoop's Snappy and LZ4 formats require. An existing output always resumes in
    its original ingestion mode.
    """
    table = Table(spark, f"{output_dir}/entries")
    index_dir = _resolve_file_index_dir(spark, log_dir, output_dir, file_source)
    # Cap the listing parallelism, because by default Spark starts one task per directory.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        if index_dir:
            index_new_log_files(spark, log_dir, pattern, index_dir)
        lines = read_logs(
            spark, log_dir, pattern, job, stream=True, record_dir=index_dir
        )
        table.create(lines.schema)
        query = start_stream(lines, table.append, output_dir, follow=follow)
        try:
            while not query.awaitTermination(POLL_EVERY.total_seconds()):
                if follow and index_dir:
                    index_new_log_files(spark, log_dir, pattern, index_dir)
        finally:
            query.stop()
    return table.read()


def _resolve_file_index_dir(
    spark: SparkSession, log_dir: str, output_dir: str, file_source: bool
) -> str | None:
    """Return the file index directory, or None to use Spark's file source.

    The two modes track progress separately, so switching modes on an existing output would duplicate lines.
    """
    output_folder = Folder(spark, output_dir)
    can_create_index = (
        not file_source
        and not output_folder.exists("checkpoint")
        and is_arrow_readable(spark, log_dir)
    )
    return (
        f"{output_folder.path}/arrivals"
        if can_create_index or output_folder.exists("arrivals")
        else None
    )
