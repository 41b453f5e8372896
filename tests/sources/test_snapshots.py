import logging
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from opsloom.sources.database import Database
from opsloom.sources.snapshots import SnapshotError, Snapshots
from tests.support import START, at, create_df, rows

RECORDS = [
    (1, None, None),
    (1, None, None),
    (2, "", Decimal("-0.01")),
    (2**62, " два\r\nlines 🙂", Decimal("9.99")),
]


@pytest.fixture
def snapshots(spark, out):
    return Snapshots(spark, f"{out}/snapshots")


@pytest.fixture
def database(spark, out):
    return Database(spark, f"{out}/it's restored")


def test_snapshot_round_trip_preserves_schema_and_values(spark, snapshots, database):
    people_df = create_df(spark, "id bigint, name string, fee decimal(12,2)", RECORDS)
    name = snapshots.take({"people": people_df, "nobody": people_df.limit(0)}, START)
    assert rows(
        snapshots.manifest(name).where("size_bytes > 0").drop("size_bytes")
    ) == [
        ("nobody", "backup_2024-03-20_00-00-00", 0, "id,name,fee"),
        ("people", "backup_2024-03-20_00-00-00", 4, "id,name,fee"),
    ]
    snapshots.restore(name, database)
    assert database.describe() == {
        "nobody": people_df.dtypes,
        "people": people_df.dtypes,
    }
    assert rows(spark.sql(f"SELECT * FROM {database.name}.people")) == RECORDS


def test_restore_overwrites_existing_tables(spark, snapshots, database):
    name = snapshots.take({"numbers": spark.range(2)}, START)
    snapshots.restore(name, database)
    database.insert("numbers", spark.range(5))
    snapshots.restore(name, database)
    assert rows(database.read("numbers")) == [(0,), (1,)]


def test_restore_rejects_incomplete_snapshot_until_retaken(spark, snapshots, database):
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('interrupted'), id) AS id"
    )
    with pytest.raises(PySparkException):
        snapshots.take({"good": spark.range(3), "bad": failing_df}, START)
    with pytest.raises(SnapshotError, match="incomplete"):
        snapshots.restore("backup_2024-03-20_00-00-00", database)
    snapshots.restore(snapshots.take({"good": spark.range(3)}, START), database)
    assert database.read("good").count() == 3


def test_restore_rejects_snapshot_with_corrupt_file(spark, snapshots, database, out):
    name = snapshots.take({"numbers": spark.range(100)}, START)
    next(Path(out).glob("snapshots/*/*/*.zstd.parquet")).write_bytes(b"")
    with pytest.raises(SnapshotError, match="numbers"):
        snapshots.restore(name, database)


def test_snapshots_expire_after_eight_full_days_and_only_once(
    spark, snapshots, database, caplog
):
    expired_snapshot, retained_snapshot = (
        snapshots.take({"numbers": spark.range(1)}, ts)
        for ts in (at(days=-8), at(days=-8, seconds=1))
    )
    with caplog.at_level(logging.INFO, "opsloom"):
        assert snapshots.expire(START, days=7) == [expired_snapshot]
    assert "Snapshots expired: 1" in caplog.messages
    assert snapshots.expire(START, days=7) == []
    with pytest.raises(SnapshotError, match="expired"):
        snapshots.restore(expired_snapshot, database)
    snapshots.restore(retained_snapshot, database)


def test_drop_table_rejects_managed_table(spark, database):
    database.create()
    spark.range(1).write.saveAsTable(f"{database.name}.theirs")
    with pytest.raises(ValueError, match="would delete"):
        database.drop_table("theirs")


def test_create_rejects_existing_database_at_different_location(spark, database, out):
    database.create()
    with pytest.raises(ValueError, match="lies at"):
        Database(spark, f"{out}/elsewhere", database.name).create()


def test_rejects_sql_injection_in_database_name(spark, out):
    with pytest.raises(ValueError, match="valid name"):
        Database(spark, out, "a; DROP DATABASE b")
