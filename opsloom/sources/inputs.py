"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from opsloom.sources.files import Folder

SCHEMAS = {
    "institutions": "institution_id bigint, institution_name string, institution_type string, address string",
    "classes": "class_id bigint, class_name string, institution_id bigint, direction string",
    "children": """
        child_id bigint, first_name string, last_name string, birth_date string, year_of_entry int,
        age int, institution_id bigint, class_id bigint""",
    "parents": """
        parent_id bigint, first_name string, last_name string, child_id bigint, tuition_fee decimal(12,2)""",
    "gym_docs": "doc_id bigint, collection_name string, body string",
    "form_rows": "row_id bigint, polled_at timestamp, payload string",
    "ask_requests": "request_id bigint, received_at timestamp, body string",
    "log_lines": "line_id bigint, ts timestamp, job string, host string, path string, line string",
    "probes": "probe_id bigint, ts timestamp, url string, exit_code int, http_code int",
    "metric_samples": """
        ts timestamp, job string, instance string, metric string, labels map<string,string>, value double,
        received_at timestamp""",
    "host_snapshots": """
        snapshot_id bigint, host string, ts timestamp, uptime_s bigint, load_1 double, mem_total_kb bigint,
        mem_used_kb bigint,
        disks array<struct<filesystem string, size_kb bigint, used_kb bigint, mount string>>,
        processes array<struct<pid int, command string, cpu_pct double, mem_pct double>>""",
    "cloud_resources": """
        resource_id string, side string, stack_name string, kind string, name string, region string,
        state string, created_at timestamp, cidr string, public_ip string, tags map<string,string>,
        settings map<string,string>, selector map<string,string>, depends_on array<string>,
        rules array<struct<
            rule_order int, action string, protocol string, from_port int, to_port int, cidr string>>""",
}

# Maximum input size per micro-batch, in bytes. If unset, a micro-batch reads all available input.
MAX_BATCH_BYTES_CONF_KEY = "spark.opsloom.maxBytesPerBatch"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with the table's declared schema.

    With `missing_ok`, return an empty DataFrame if the table does not exist.
    """
    is_missing = missing_ok and not _table_exists(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(
        *([] if is_missing else [f"{data_dir}/{name}.parquet"])
    )


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that must preserve undeclared columns."""
    if not _table_exists(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream in which each micro-batch contains the files added since the previous one."""
    relative_path = f"{name}.parquet"
    if Folder(spark, data_dir).is_file(relative_path):
        # The file source requires a directory or a glob, so wrap a single file in a glob that matches only it.
        relative_path = "{" + relative_path + "}"
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{relative_path}")
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every new file once, oldest first."""
    # By default Spark skips a new file whose modification time is over a week older than that of the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, None)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def _table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).exists(f"{name}.parquet")
