from collections import Counter
from decimal import Decimal

from opsloom.functions.masks import random_amount
from tests.support import rows

LOW, HIGH = Decimal("4000.00"), Decimal("6000.00")


def generate_amounts(keys_df, seed, low=LOW, high=HIGH):
    return [
        amount
        for _, amount in rows(keys_df, "id", random_amount(low, high, "id", seed))
    ]


def test_amounts_are_uniformly_distributed(spark):
    bucket_counts = Counter(
        min((amount - LOW) // 200, 9)
        for amount in generate_amounts(spark.range(-5000, 5000), seed=1)
    )
    assert sorted(bucket_counts) == list(range(10))
    assert all(900 < count < 1100 for count in bucket_counts.values())


def test_bounds_are_inclusive(spark):
    low, high = Decimal("1.00"), Decimal("1.02")
    assert set(generate_amounts(spark.range(100), 1, low, high)) == {
        low,
        Decimal("1.01"),
        high,
    }


def test_amounts_depend_only_on_seed_and_key(spark):
    baseline = generate_amounts(spark.range(100), seed=1)
    assert generate_amounts(spark.range(100).repartition(7), seed=1) == baseline
    assert generate_amounts(spark.range(100), seed=2) != baseline
