from pyspark.sql.functions import col, desc, sha1

from opsloom.operators.ranking import latest_per_key, recent, top_k
from opsloom.operators.rows import compute_once, split_by_retention, split_by
from tests.support import START, at, get_executed_plan, create_df, rows


def test_split_by_treats_null_condition_as_false(spark):
    matched_df, unmatched_df = split_by(
        create_df(spark, "n int", [(1,), (2,), (None,)]), col("n") > 1
    )
    assert (rows(matched_df), rows(unmatched_df)) == ([(2,)], [(None,), (1,)])


def test_seven_day_retention_expires_rows_at_eight_days_old(spark):
    timestamps = [(at(days=-8),), (at(days=-8, microseconds=1),), (at(days=1),)]
    retained_df, expired_df = split_by_retention(
        create_df(spark, "ts timestamp", timestamps), "ts", START, days=7
    )
    assert (rows(expired_df), rows(retained_df)) == (timestamps[:1], timestamps[1:])


def test_compute_once_prevents_expression_inlining_into_filters(spark):
    digests_df = compute_once(
        spark.range(10), digest=sha1(col("id").cast("string"))
    ).where("digest > 'a'")
    assert get_executed_plan(digests_df).count("sha1(") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert rows(top_df) == [(0, 996, 2), (0, 998, 1), (1, 997, 2), (1, 999, 1)]
    assert "Partial" in get_executed_plan(top_df).partition("Exchange")[2]


def test_latest_per_key_uses_all_order_columns(spark):
    df = create_df(
        spark,
        "key string, day int, id int",
        [("a", 2, 1), ("a", 2, 3), ("a", 1, 9), (None, 1, 1)],
    )
    assert rows(latest_per_key(df, ["key"], ["day", "id"])) == [
        (None, 1, 1),
        ("a", 2, 3),
    ]


def test_recent_counts_duplicate_rows_once(spark):
    df = create_df(
        spark,
        "key string, id int",
        [("a", 9)] * 50 + [("a", n) for n in range(5)] + [(None, 1)] * 2,
    )
    assert rows(recent(df.repartition(5), ["key"], ["id"], 3)) == [
        (None, 1, 1),
        ("a", 3, 1),
        ("a", 4, 2),
        ("a", 9, 3),
    ]
