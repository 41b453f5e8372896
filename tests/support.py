"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsloom.sources.inputs import SCHEMAS

START = datetime(2024, 3, 20, tzinfo=UTC)

# Outlier timestamps, as produced by an unset clock and by a clock set far ahead.
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FAR_FUTURE = datetime(2038, 1, 20, tzinfo=UTC)


def at(minutes=0, **more):
    """Return the timestamp at the given offset from START."""
    return START + timedelta(minutes=minutes, **more)


def create_arrow_table(ddl, records):
    """Build an Arrow table from tuples in column order, or from dicts in which omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark, ddl, records):
    return spark.createDataFrame(create_arrow_table(ddl, records))


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


class InputTables:
    """Test input tables, where each `add` call appends one Parquet file."""

    def __init__(self, path: Path):
        self._path = path
        self.dir = str(path)

    def add(self, table, records):
        table_dir = self._path / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(SCHEMAS[table], records),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return self.dir


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the SQL result, comparing floats with a tolerance."""
    found = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(found) == _get_column_types(expected)
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def _get_column_types(table):
    return [
        (
            column.name,
            "timestamp" if pa.types.is_timestamp(column.type) else str(column.type),
        )
        for column in table.schema
    ]


def _sorted_rows(table):
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression over column `x` for each input value, preserving input order."""
    indexed_df = create_df(spark, f"n int, x {data_type}", enumerate(values))
    return [value for _, value in rows(indexed_df, "n", expression)]


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def with_row_counter(df, accumulator):
    """Return the rows unchanged, adding the row count to an accumulator each time they are read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def make_log_rows(job, lines, path="/var/log/app.log", host="web-1", first_id=1):
    """Build log_lines rows with timestamps one minute apart."""
    return [
        (first_id + n, at(n), job, host, path, line) for n, line in enumerate(lines)
    ]


@contextmanager
def crashing(owner, method, after=0):
    """Patch a method to raise after `after` successful calls, and assert that the block fails with that error."""
    original = getattr(owner, method)
    call_counter = count()

    def failing_method(*args, **kwargs):
        if next(call_counter) >= after:
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
