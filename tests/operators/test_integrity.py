import random
import re
from collections import Counter

import pytest

from opsloom.operators.integrity import ColumnSpec, TableSpec, validate_rows
from opsloom.operators.ordered import MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING
from opsloom.session import settings
from tests.support import get_executed_plan, create_df, rows

NOTES_SPEC = TableSpec(
    "notes",
    [
        ColumnSpec("id", "bigint"),
        *(ColumnSpec(name, "string", required=False) for name in ("title", "body")),
    ],
)


def notes(spark, key_expr):
    return spark.range(2000).selectExpr(
        f"{key_expr} AS id", "string(id) AS title", "string(-id) AS body"
    )


@pytest.mark.parametrize("slice_rows", [1, MIN_SLICE_ROWS])
def test_duplicate_counts_and_key_conflicts_match_reference(spark, slice_rows):
    rng = random.Random(1)
    texts = [None, "", "a", "A", "a "]
    keys = [None] * 100 + [0] * 100 + [rng.randrange(1, 300) for _ in range(300)]
    records = [(key, rng.choice(texts), rng.choice(texts)) for key in keys]
    records += (
        records[::3] + [(-1, None, None)] * 100 + [(-2, None, "a"), (-2, "a", None)]
    )
    record_counts = Counter(records)
    versions_per_key = Counter(key for key, _, _ in record_counts)
    with settings(spark, {MIN_SLICE_ROWS_SETTING: str(slice_rows)}):
        validated_df = validate_rows(
            create_df(spark, NOTES_SPEC.ddl, records), NOTES_SPEC, {}
        )
    assert Counter(
        rows(validated_df, *NOTES_SPEC.names, "copies", "outcome")
    ) == Counter(
        (*record, count, "repeated_id" if versions_per_key[record[0]] > 1 else "loaded")
        for record, count in record_counts.items()
    )


def test_validates_empty_table(spark):
    assert (
        rows(validate_rows(create_df(spark, NOTES_SPEC.ddl, []), NOTES_SPEC, {})) == []
    )


def test_unskewed_keys_are_shuffled_once(spark):
    assert (
        len(
            re.findall(
                "Exchange ",
                get_executed_plan(
                    validate_rows(notes(spark, "id % 1900"), NOTES_SPEC, {})
                ),
            )
        )
        == 1
    )


@pytest.mark.parametrize("coalescing", ["false", "true"])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_rows_stay_distributed_across_partitions(
    spark, tiny_slices, hot_key, coalescing
):
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": coalescing,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings(spark, small_partition_conf):
        validated_df = validate_rows(
            notes(spark, f"if(id % 5 = 0, {hot_key}, id)"), NOTES_SPEC, {}
        )
        row_partitions = rows(
            validated_df.selectExpr("outcome", "spark_partition_id()")
        )
    partition_counts = Counter(
        partition_id
        for outcome, partition_id in row_partitions
        if outcome == "repeated_id"
    )
    assert partition_counts.total() == 400
    assert max(partition_counts.values()) < 100
