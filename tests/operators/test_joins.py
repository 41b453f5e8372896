import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from opsloom.operators import joins
from opsloom.operators.joins import (
    broadcast_if_small,
    with_child_count,
    join_sparse,
    join_null_safe,
    mark_existing,
    with_group_aggregates,
)
from opsloom.session import settings
from tests.support import get_executed_plan, create_df, rows


def keys(spark, *values):
    return create_df(spark, "key string", zip(values))


def test_null_safe_join_matches_null_keys(spark):
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert rows(join_null_safe(keys(spark, "a", "", None), lookup_df, ["key"])) == [
        (None, 2),
        ("", None),
        ("a", 1),
    ]


def test_mark_existing_preserves_row_count_and_never_matches_null_keys(spark):
    marked_df = mark_existing(
        keys(spark, "a", "a", "A", None), keys(spark, "a", "a", None), ["key"], "known"
    )
    assert rows(marked_df) == [(None, False), ("A", False), ("a", True), ("a", True)]


def test_child_count_is_zero_for_parents_without_children(spark):
    counts_df = with_child_count(
        keys(spark, "a", "b"), keys(spark, "a", "a", "c", None), "key", "children"
    )
    assert rows(counts_df) == [("a", 2), ("b", 0)]


def test_broadcasts_only_when_measured_size_is_within_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_df, large_df = (
            broadcast_if_small(keys(spark, "a", key)) for key in ("b", "b" * 100)
        )
        assert "BroadcastHashJoin" in get_executed_plan(
            join_null_safe(keys(spark, "a"), small_df, ["key"])
        )
        assert "BroadcastHashJoin" not in get_executed_plan(
            join_null_safe(keys(spark, "a"), large_df, ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "filter_words"), [(10_000, 0), (0, 1000), (0, 2), (0, 1)]
)
def test_sparse_join_matches_regular_join_across_size_limits(
    spark, monkeypatch, how, broadcast_bytes, filter_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    left_df = create_df(
        spark,
        "n int, key string",
        enumerate([*map(str, range(300)), "7", "8", None, None]),
    )
    right_df = create_df(
        spark,
        "mark int, key string",
        enumerate([*map(str, range(0, 350, 7)), "7", None]),
    )
    result_df = join_sparse(left_df, right_df, "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert rows(result_df) == rows(expected_df)


def test_sparse_join_handles_empty_inputs_and_mismatched_key_types(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert rows(
        join_sparse(spark.range(3), create_df(spark, "id int", [(1,)]), "id")
    ) == [(1,)]
    assert rows(join_sparse(spark.range(2), spark.range(0), "id", "left_anti")) == [
        (0,),
        (1,),
    ]
    assert rows(join_sparse(spark.range(0), spark.range(2), "id", "left")) == []


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_does_not_shuffle_unmatched_rows(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_sparse(
            spark.range(40_000, numPartitions=4), spark.range(0, 40_000, 50), "id", how
        )
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*"), expr("count(DISTINCT id div 10000)")
        )
        assert (
            sum(
                count
                for _, count, source_partitions in rows(partition_stats_df)
                if source_partitions == 1
            )
            > 0.96 * 40_000
        )


def test_group_aggregates_use_skew_join_when_too_large_to_broadcast(spark):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "sha1(string(id)) AS text"
    )
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, cluster_like_conf, force=True):
        result_df = with_group_aggregates(
            skewed_df, ["key"], F.count("*").alias("size")
        ).agg(F.max("size"), F.max("text"))
        assert "skew=true" in get_executed_plan(result_df)
        assert result_df.first()[0] == 100_000
