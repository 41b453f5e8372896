import pytest
from pyspark.sql.functions import col, lit

from opsloom.operators.mutation import (
    apply_defaults,
    delete_one,
    insert_if_absent,
    update_one,
    update_where,
)
from tests.support import create_df, rows

SCHEMA = "id int, kind string"
RECORDS = [(1, None), (2, "x"), (3, "x")]


@pytest.fixture
def table(spark):
    return create_df(spark, SCHEMA, RECORDS)


def test_defaults_apply_only_to_missing_columns(table):
    result_df = apply_defaults(
        table, {"kind": lit("default"), "status": lit("pending")}
    )
    assert rows(result_df)[0] == (1, None, "pending")


def test_insert_if_absent_keeps_first_write_and_is_idempotent(spark, table):
    incoming_df = create_df(
        spark,
        f"{SCHEMA}, turn int",
        [(3, "taken", 1), (4, "second", 2), (4, "first", 1)],
    )
    result_df = insert_if_absent(table, incoming_df, ["id"], ["turn"])
    assert (
        rows(result_df)
        == rows(insert_if_absent(result_df, incoming_df, ["id"], ["turn"]))
        == [*RECORDS, (4, "first")]
    )


def test_update_expressions_use_original_values(table):
    updated_df = update_where(
        table,
        {"id": col("id") * 10, "kind": col("id").cast("string")},
        col("kind") == "x",
    )
    assert rows(updated_df) == [(1, None), (20, "2"), (30, "3")]


def test_update_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="knid"):
        update_where(table, {"knid": lit("y")})


def test_update_one_and_delete_one_affect_lowest_matching_key(table):
    condition = col("kind") == "x"
    assert rows(update_one(table, {"kind": lit("y")}, condition, "id")) == [
        (1, None),
        (2, "y"),
        (3, "x"),
    ]
    assert rows(delete_one(table, condition, "id")) == [(1, None), (3, "x")]


def test_update_one_and_delete_one_are_noops_without_match(table):
    condition = col("kind") == "z"
    assert (
        rows(update_one(table, {"kind": lit("y")}, condition, "id"))
        == rows(delete_one(table, condition, "id"))
        == RECORDS
    )
