"""Distributed discovery and reading of text files that are too numerous for the driver to track.

Spark's file source collects the status of every file on the driver, which does not scale to a large
fleet's files. Here executors list the directories, and new files are appended to a Parquet index.
A streaming query reads that index, and executors read the files that it lists.
"""

import codecs
import io
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, least, lit, sequence, when

from opsloom.functions.text import matches_wildcard, piece
from opsloom.session import cached
from opsloom.sources.files import Folder
from opsloom.sources.inputs import MAX_BATCH_BYTES_CONF_KEY, create_file_stream_reader

# Large files are divided among tasks in splits of STRETCH_BYTES, and each task emits lines in blocks of BLOCK_BYTES.
STRETCH_BYTES = 2**23
BLOCK_BYTES = 2**20

_FILE_INDEX_SCHEMA = "file string, size bigint"
_INDEX_ROWS_PER_TASK = 100_000
_HIDDEN_FILE_PATTERN = r"\A(\.|_[^=]*\z)|\._COPYING_\z"
_CODEC_BY_EXTENSION = {
    "gz": "gzip",
    "gzip": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
    "lz4": "lz4",
    "snappy": "snappy",
}


def is_arrow_readable(spark: SparkSession, root: str) -> bool:
    """Return whether `root` is a non-glob path on a file system that Arrow can open, as `FileIndex` requires."""
    if set(str(root)) & set("*?[{\\"):
        return False
    try:
        fs, base_path = FileSystem.from_uri(_url(spark, root))
        return (fs.get_file_info(base_path).type != FileType.NotFound) == Folder(
            spark, root
        ).exists()
    except (pa.ArrowException, OSError):
        return False


class FileIndex:
    """An index, stored at `path`, of the files discovered under `root`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, path: str):
        self.spark = spark
        self._url = _url(spark, root)
        self._folder = Folder(spark, path)
        # The path prefix shared by all indexed files.
        self.base = FileSystem.from_uri(self._url)[1]

    def record_new(self, pattern: str) -> None:
        """Index the new files that match `pattern` or are direct children of a matching directory.

        Files missed by an interrupted call are picked up by the next one.
        """
        self._folder.create()
        # Force a sort-merge join: paths compress so well that Spark would underestimate a large index and broadcast it.
        with cached(
            self._find(pattern).join(self.files().hint("merge"), "file", "left_anti")
        ) as new_files_df:
            if file_count := new_files_df.count():
                # Partition by path so that each file is indexed once, even if a retried task lists a changed directory.
                new_files_df = new_files_df.repartition(
                    1 + file_count // _INDEX_ROWS_PER_TASK, "file"
                ).sortWithinPartitions("file")
                max_bytes = self.spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, None)
                writer = (
                    _batch_files_by_size(
                        new_files_df, int(max_bytes)
                    ).write.partitionBy("part")
                    if max_bytes
                    else new_files_df.write
                )
                writer.parquet(f"{self._folder.path}/{uuid.uuid4().hex}")

    def files(self, *, stream: bool = False) -> DataFrame:
        """Return the path (`file`) and `size` of each indexed file."""
        reader = create_file_stream_reader(self.spark) if stream else self.spark.read
        if stream and self.spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, None):
            # Each index file already lists a full micro-batch of input, so read one per trigger.
            reader = reader.option("maxBytesPerTrigger", 1)
        return (
            reader.schema(_FILE_INDEX_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._folder.path)
        )

    def lines(self, files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return each line of the files in `files_df` as `value`, along with its file's `keep` columns."""
        url, keep = self._url, list(keep)
        ignore_missing_files = (
            self.spark.conf.get("spark.sql.files.ignoreMissingFiles").lower() == "true"
        )

        def read_blocks(
            fs: FileSystem, file: str, start: int, end: int
        ) -> Iterator[bytes]:
            """Yield blocks of the complete lines that begin in the byte range [`start`, `end`)."""
            codec = _CODEC_BY_EXTENSION.get(file.rpartition(".")[2])
            try:
                raw_stream = (
                    fs.open_input_stream(file, codec)
                    if codec
                    else fs.open_input_file(file)
                )
            except FileNotFoundError:
                if ignore_missing_files:
                    return
                raise
            with io.BufferedReader(raw_stream) as reader:
                if start:
                    reader.seek(start - 1)
                    start += len(reader.readline()) - 1
                while start < end and (
                    block := reader.read(min(BLOCK_BYTES, end - start) - 1)
                    + reader.readline()
                ):
                    yield block if start else block.removeprefix(codecs.BOM_UTF8)
                    start += len(block)

        def build_output_batch(
            batch: pa.RecordBatch, line_counts: np.ndarray, lines: list[bytes]
        ) -> pa.RecordBatch:
            labels = batch.select(keep).take(
                np.repeat(np.arange(len(batch)), line_counts)
            )
            return labels.append_column("value", pa.array(lines, pa.binary()))

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, _ = FileSystem.from_uri(url)
            for batch in batches:
                line_counts = np.zeros(len(batch), int)
                lines = []
                buffered_bytes = 0
                for row_index, split in enumerate(
                    batch.select(["file", "start", "end"]).to_pylist()
                ):
                    for block in read_blocks(fs, **split):
                        lines += (block_lines := block.splitlines())
                        line_counts[row_index] += len(block_lines)
                        if (
                            buffered_bytes := buffered_bytes + len(block)
                        ) >= BLOCK_BYTES:
                            yield build_output_batch(batch, line_counts, lines)
                            line_counts = np.zeros(len(batch), int)
                            lines = []
                            buffered_bytes = 0
                yield build_output_batch(batch, line_counts, lines)

        is_compressed = piece("file", ".", -1).isin(*_CODEC_BY_EXTENSION)
        split_size = when(is_compressed, 2**62).otherwise(STRETCH_BYTES)
        split_start = explode(sequence(lit(0), col("size") - 1, split_size))
        split_end = when(is_compressed, split_size).otherwise(
            least(col("start") + split_size, "size")
        )
        splits_df = files_df.withColumn("start", split_start).select(
            *keep, "file", "start", split_end.alias("end")
        )
        default_parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            default_parallelism,
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        schema = files_df.select(*keep, lit(None).cast("binary").alias("value")).schema
        raw_lines_df = splits_df.repartition(
            num_partitions, "file", "start"
        ).mapInArrow(read_splits, schema)
        return raw_lines_df.withColumn("value", col("value").cast("string"))

    def _find(self, pattern: str) -> DataFrame:
        basename = piece("file", "/", -1)
        paths_df = self.spark.range(1, numPartitions=1).select(
            lit(self.base).alias("file")
        )
        for segment in pattern.split("/"):
            if "*" in segment:
                paths_df = self._entries(paths_df).where(
                    col("is_inside") & matches_wildcard(basename, segment)
                )
            else:
                paths_df = paths_df.select(
                    concat("file", lit(f"/{segment}")).alias("file")
                )
        return (
            self._entries(paths_df)
            .where((col("size") > 0) & ~basename.rlike(_HIDDEN_FILE_PATTERN))
            .select("file", "size")
        )

    def _entries(self, paths_df: DataFrame) -> DataFrame:
        """Expand each directory into its children and pass other paths through. Only files have a non-null size."""
        url = self._url

        def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, _ = FileSystem.from_uri(url)
            schema = pa.schema(
                {"file": pa.string(), "size": pa.int64(), "is_inside": pa.bool_()}
            )
            records = []
            for batch in batches:
                for info in fs.get_file_info(batch["file"].to_pylist()):
                    is_dir = info.type == FileType.Directory
                    entries = (
                        fs.get_file_info(FileSelector(info.path, allow_not_found=True))
                        if is_dir
                        else [info]
                    )
                    records += (
                        {"file": entry.path, "size": entry.size, "is_inside": is_dir}
                        for entry in entries
                    )
                    if len(records) >= 10_000:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records = []
            yield pa.RecordBatch.from_pylist(records, schema)

        repartitioned_df = paths_df.select("file").repartition(
            self.spark.sparkContext.defaultParallelism, "file"
        )
        return repartitioned_df.mapInArrow(
            list_paths, f"{_FILE_INDEX_SCHEMA}, is_inside boolean"
        )


def _url(spark: SparkSession, root: str) -> str:
    return quote(Folder(spark, root).uri(), safe="/:@")


def _batch_files_by_size(files_df: DataFrame, max_bytes: int) -> DataFrame:
    """Group each partition's files into batches (`part`) of at most `max_bytes`. A larger file gets its own batch."""

    def assign_part_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id, part_bytes = 0, 0
        for batch in batches:
            part_ids = []
            for size in batch["size"].to_pylist():
                part_id, part_bytes = (
                    (part_id + 1, size)
                    if part_bytes + size > max_bytes
                    else (part_id, part_bytes + size)
                )
                part_ids.append(part_id)
            yield batch.append_column("part", pa.array(part_ids, pa.int64()))

    return files_df.mapInArrow(assign_part_ids, f"{_FILE_INDEX_SCHEMA}, part bigint")
