"""Convert scraped samples to time series.

A reading is a sample with a finite value. A point is the maximum reading for a series and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from opsloom.functions.tags import label_text
from opsloom.operators.ordered import SLICE_COLUMN, Ordering

SERIES_KEY = ("job", "instance", "metric", "label_text")

# Spark orders NaN above infinity, so this predicate excludes both.
IS_FINITE = "abs(value) < double('inf')"


def readings(samples: DataFrame) -> DataFrame:
    """Filter to samples with a finite value and add the `label_text` column of the series key."""
    return samples.where(IS_FINITE).withColumn("label_text", label_text("labels"))


def points(
    series_readings: DataFrame,
    series_key: Sequence[str] = SERIES_KEY,
    *,
    unique: bool = False
) -> DataFrame:
    """Deduplicate to the maximum `value` per series and `ts`. Set `unique` to skip the shuffle if already deduplicated."""
    if unique:
        return series_readings.select(*series_key, "ts", "value")
    return series_readings.groupBy(*series_key, "ts").agg(F.max("value").alias("value"))


def compute_counter_increases(
    series_readings: DataFrame,
    series_key: Sequence[str] = SERIES_KEY,
    *,
    unique: bool = False
) -> DataFrame:
    """Return each point with the `increase` and `seconds` since the previous point, both null for the first.

    A counter only decreases when a process restart resets it to zero, so the increase is then the current value.
    See `points` for `unique`.
    """
    ordering = Ordering.fit(series_readings, series_key, ["ts"])
    return (
        ordering.lag(
            points(series_readings, series_key, unique=unique),
            "previous",
            struct("ts", "value"),
        )
        .selectExpr(
            "*",
            "if(value < previous.value, value, value - previous.value) AS increase",
            "(unix_micros(ts) - unix_micros(previous.ts)) / 1e6 AS seconds",
        )
        .drop("previous", SLICE_COLUMN)
    )


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute the increase and per-second rate at each point of every counter (metrics ending in `_total`)."""
    counters = readings(samples.where(col("metric").endswith("_total")))
    return compute_counter_increases(counters).selectExpr(
        *SERIES_KEY, "ts", "increase", "increase / seconds AS rate_per_s"
    )
