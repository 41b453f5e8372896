from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from opsloom.functions import clock
from tests.support import START, at, evaluate_expression

INPUT_COLUMN = "x"


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_periods_and_dates_use_utc_with_inclusive_start(spark):
    timestamps = [START, at(microseconds=-1), utc_datetime(1969, 12, 31, 23, 30), None]
    assert evaluate_expression(
        spark, "timestamp", timestamps, clock.period_start(INPUT_COLUMN, clock.HOUR)
    ) == [
        START,
        at(-60),
        utc_datetime(1969, 12, 31, 23),
        None,
    ]
    expected_dates = [date(2024, 3, 20), date(2024, 3, 19), date(1969, 12, 31), None]
    assert (
        evaluate_expression(
            spark, "timestamp", timestamps, clock.to_utc_date(INPUT_COLUMN)
        )
        == expected_dates
    )


def test_age_counts_whole_days(spark):
    timestamps = [at(days=-8), at(days=-8, microseconds=1), START, at(seconds=1)]
    assert evaluate_expression(
        spark, "timestamp", timestamps, clock.age_in_days(INPUT_COLUMN, START)
    ) == [8, 7, 0, -1]


def test_format_utc_timestamp_truncates_to_seconds_and_ignores_dst(spark):
    timestamps = [utc_datetime(2024, 3, 10, 2, 30, 5, 999999)]
    assert evaluate_expression(
        spark, "timestamp", timestamps, clock.format_utc_timestamp(INPUT_COLUMN)
    ) == ["2024-03-10 02:30:05"]


def test_parse_strict_date_rejects_invalid_and_malformed_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2014-7-3",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T00",
        "0000-01-01",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark,
        "string",
        ["2024-02-29", *invalid_dates],
        clock.parse_strict_date(col(INPUT_COLUMN)),
    )
    assert actual == [date(2024, 2, 29), *[None] * len(invalid_dates)]


def test_dst_gap_and_overlap_use_pre_transition_offset(spark):
    cases = {
        "12.03.2024 9:05:00": utc_datetime(2024, 3, 12, 7, 5),
        "12.03.2024 09:05:00": utc_datetime(2024, 3, 12, 7, 5),
        "31.03.2024 3:30:00": utc_datetime(2024, 3, 31, 1, 30),
        "31.03.2024 4:30:00": utc_datetime(2024, 3, 31, 1, 30),
        "27.10.2024 3:30:00": utc_datetime(2024, 10, 27, 0, 30),
        "31.02.2024 1:00:00": None,
        "12.03.2024 24:00:00": None,
        "2.03.2024 9:05:00": None,
    }
    assert evaluate_expression(
        spark,
        "string",
        cases,
        clock.parse_day_first_timestamp(col(INPUT_COLUMN), "Europe/Kyiv"),
    ) == list(cases.values())
