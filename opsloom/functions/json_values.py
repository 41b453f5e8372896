"""Typed accessors for JSON values stored in VARIANT columns.

Spark's built-in casts coerce "35" to 35 and 30.5 to 30. These functions never coerce between JSON
types: a value that does not have the requested type is treated as missing.
"""

import operator
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    when,
)

Scalar = str | int | float | bool | None

_MAX_DIGITS = 38

_COMPARISONS = {
    "eq": operator.eq,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}


def json_type(value: Column) -> Column:
    """Return the JSON type name (string, number, boolean, null, array or object), or SQL null if missing."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(spark_type))
        .when(spark_type == "VOID", "null")
        .when(spark_type.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_whole_number(value: Column) -> Column:
    """Return a JSON number as a bigint if it is integral (3, 3.0 or 3e0) and fits in 64 bits, otherwise null."""
    long_value = value.try_cast("decimal(38,0)").try_cast("bigint")
    spark_type = schema_of_variant(value)
    # The inferred decimal scale excludes trailing zeros, so it reveals any fractional part, however small.
    is_integral = when(
        spark_type == "DOUBLE", value.try_cast("double") % 1 == 0
    ).otherwise((spark_type == "BIGINT") | spark_type.like("DECIMAL(%,0)"))
    return when(is_integral, long_value)


def compare(value: Column, op: str, operand: Scalar | Sequence[Scalar]) -> Column:
    """Compare a value to `operand` using `eq`, `ne`, `gt`, `gte`, `lt`, `lte` or `in`. Never returns null.

    Only values of the operand's type can match, except with `ne`, which is the negation of `eq`.
    Numbers compare by value and strings by code point. `None` equals both a JSON null and a missing
    value. Spark parses numbers with an exponent or more than 38 digits as the nearest double.
    """
    if op == "ne":
        return ~compare(value, "eq", operand)
    if op == "in":
        return reduce(
            operator.or_, (compare(value, "eq", item) for item in operand), lit(False)
        )
    if op not in _COMPARISONS or (operand is None and op != "eq"):
        raise ValueError(f"cannot compare with {op!r} to {operand!r}")
    if operand is None:
        return value.isNull() | is_variant_null(value)

    comparator = _COMPARISONS[op]
    if isinstance(operand, str):
        result = comparator(as_string(value), operand)
    elif isinstance(operand, bool):
        result = (schema_of_variant(value) == "BOOLEAN") & comparator(
            value.try_cast("boolean"), operand
        )
    else:
        result = _compare_number(value, comparator, Decimal(str(operand)))
    return coalesce(result, lit(False))


def _compare_number(value: Column, comparator: Callable, operand: Decimal) -> Column:
    """Compare numbers without rounding, returning null if the value is not numeric.

    No single decimal type can represent every JSON number. If the value and the operand have different
    numbers of integer digits, sign and magnitude decide the result. Otherwise, both fit in a decimal type
    with exactly that many integer digits.
    """
    base_type = substring_index(schema_of_variant(value), "(", 1)
    double_value = value.try_cast("double")
    int_digits = max(operand.adjusted() + 1, 0) if operand else 0
    if (
        not operand.is_finite()
        or int_digits - min(operand.as_tuple().exponent, 0) > _MAX_DIGITS
    ):
        return when(
            base_type.isin("BIGINT", "DECIMAL", "DOUBLE"),
            comparator(double_value, float(operand)),
        )

    def to_decimal(number: Column, digits: int) -> Column:
        return number.try_cast(f"decimal({_MAX_DIGITS},{_MAX_DIGITS - digits})")

    result = comparator(
        to_decimal(value, int_digits), to_decimal(lit(f"{operand:f}"), int_digits)
    )
    if int_digits:
        result = when(
            to_decimal(value, int_digits - 1).isNotNull(), comparator(0, operand)
        ).otherwise(result)
    return when(base_type == "DOUBLE", comparator(double_value, float(operand))).when(
        base_type.isin("BIGINT", "DECIMAL"),
        coalesce(result, comparator(double_value, 0)),
    )
