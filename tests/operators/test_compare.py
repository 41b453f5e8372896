from opsloom.operators.compare import row_differences, verify_restore
from tests.support import create_df, rows

SCHEMA = "id bigint, name string"


def test_detects_differences_when_row_counts_match(spark):
    source_df = create_df(spark, SCHEMA, [(1, "a"), (1, "a"), (2, None), (3, None)])
    target_df = create_df(spark, SCHEMA, [(1, "a"), (2, None), (3, ""), (4, "d")])
    assert rows(row_differences(source_df, target_df)) == [
        (1, "a", 2, 1),
        (3, None, 1, 0),
        (3, "", 0, 1),
        (4, "d", 0, 1),
    ]


def test_verify_restore_detects_table_schema_and_row_mismatches(spark):
    df = create_df(spark, SCHEMA, [(1, "a"), (7, None), (7, None)])
    empty_df = create_df(spark, SCHEMA, [])
    source_tables = {
        "same": df,
        "empty": empty_df,
        "fewer": df,
        "retyped": df,
        "lost": empty_df,
    }
    restored_tables = {
        "same": df,
        "empty": empty_df,
        "fewer": df.distinct(),
        "retyped": df.selectExpr("int(id) AS id", "name"),
        "extra": df,
    }
    assert rows(verify_restore(source_tables, restored_tables)) == [
        ("empty", 0, 0, 0, 0, 1, True),
        ("extra", 0, 3, 0, 3, 8, False),
        ("fewer", 3, 2, 1, 0, 8, False),
        ("lost", 0, 0, 0, 0, 1, False),
        ("retyped", 3, 3, 3, 3, 8, False),
        ("same", 3, 3, 0, 0, 8, True),
    ]
