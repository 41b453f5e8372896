from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from opsloom.sources import tables
from opsloom.sources.files import Folder
from opsloom.sources.tables import (
    MicroBatch,
    KeyedTable,
    ValidatedTable,
    Table,
    read_output,
)
from tests.support import create_df, rows


def create_key_value_df(spark, *records):
    return create_df(spark, "key string, value int", records)


def test_missing_table_raises_and_new_table_is_empty(spark, out):
    table = Table(spark, out)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(create_key_value_df(spark).schema)
    assert (table.read().columns, rows(table.read())) == (["key", "value"], [])


def test_table_can_be_overwritten_from_itself_without_deleting_files(spark, out):
    table = Table(spark, out)
    original_df = table.replace(create_key_value_df(spark, ("a", 1)))
    old_folders = table.folders()
    table.replace(original_df.withColumn("value", col("value") + 1))
    assert rows(Table(spark, out).read()) == [("a", 2)]
    assert rows(original_df) == [("a", 1)]
    assert table.superseded() == old_folders


def test_failed_write_preserves_existing_rows(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('interrupted'), id) AS id"
            )
        )
    assert rows(table.read()) == [(0,), (1,)]


def test_append_is_idempotent_per_stream_and_batch_id(spark, out):
    for batch in [
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("two", 0),
        MicroBatch("one", 0),
        MicroBatch("one", 1),
    ]:
        Table(spark, out).append(create_key_value_df(spark, batch), batch)
    assert rows(Table(spark, out).read()) == [("one", 0), ("one", 1), ("two", 0)]


def test_append_rejects_schema_mismatch(spark, out):
    table = Table(spark, out)
    table.append(create_key_value_df(spark))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))


def test_repeated_upserts_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER", 3)
    table = KeyedTable(spark, out, ["key"])
    for n in range(10):
        table.upsert(create_key_value_df(spark, ("last", n), (f"mod{n % 4}", n)))
    assert len(table.folders()) == 2
    assert rows(table.read()) == [
        ("last", 9),
        ("mod0", 8),
        ("mod1", 9),
        ("mod2", 6),
        ("mod3", 7),
    ]
    assert rows(table.read()) == rows(read_output(spark, out, compact=True))
    assert rows(spark.read.parquet(*table.folders())) == rows(table.read())


def test_upsert_keeps_max_row_per_key_for_all_readers(spark, out):
    table = KeyedTable(spark, out, ["key"], greatest=["value"])
    table.upsert(create_key_value_df(spark, ("a", 5), (None, 1), ("b", 1)))
    table.upsert(create_key_value_df(spark, ("a", 3), (None, 2)))
    assert rows(read_output(spark, out)) == [(None, 2), ("a", 5), ("b", 1)]
    assert rows(
        table.read_keys(create_key_value_df(spark, (None, 0), (None, 0), ("c", 0)))
    ) == [(None, 2)]


def test_validation_separates_accepted_and_quarantined_rows(spark, out):
    table = ValidatedTable(spark, out, partition_by=["value"])
    table.replace(
        create_key_value_df(spark, ("a", 1), ("b", 2), ("c", None)), col("value") > 1
    )
    assert (rows(table.accepted()), rows(table.quarantined())) == (
        [("b", 2)],
        [("a", 1), ("c", None)],
    )
    assert len(list(Path(out).glob("*/area=accepted/value=2"))) == 1


def test_control_file_is_never_overwritten(spark, out):
    folder = Folder(spark, out)
    folder.publish_text("marker", "перший")
    with pytest.raises(FileExistsError):
        folder.publish_text("marker", "second")
    assert folder.read_text("marker") == "перший"
