"""Helpers for representing IPv4 addresses and CIDR blocks as unsigned integers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_ADDRESS = rf"{_OCTET}(?:[.]{_OCTET}){{3}}"
_PREFIX_LENGTH = r"(?:3[0-2]|[0-2]?[0-9])"


def ipv4_to_long(column: str) -> Column:
    """Convert a dotted-quad IPv4 address to a long. Returns null for anything else, including IPv6."""
    return when(col(column).rlike(rf"\A{_ADDRESS}\z"), _parse_dotted_quad(column))


def cidr_start(column: str) -> Column:
    """Return the address of a CIDR block as a long, without masking host bits, or null if the CIDR is invalid."""
    return when(
        _is_cidr(column), _parse_dotted_quad(f"substring_index({column}, '/', 1)")
    )


def cidr_size(column: str) -> Column:
    """Return the number of addresses in a CIDR block, or null if the CIDR is invalid."""
    return when(
        _is_cidr(column),
        expr(f"shiftleft(1L, 32 - int(substring_index({column}, '/', -1)))"),
    )


def long_to_ipv4(column: str) -> Column:
    """Format a long as a dotted-quad IPv4 address without leading zeros."""
    octets = ", ".join(
        f"string(shiftright({column}, {shift}) & 255)" for shift in (24, 16, 8, 0)
    )
    return expr(f"concat_ws('.', {octets})")


def _is_cidr(column: str) -> Column:
    return col(column).rlike(rf"\A{_ADDRESS}/{_PREFIX_LENGTH}\z")


def _parse_dotted_quad(sql_expr: str) -> Column:
    terms = (
        f"try_cast(substring_index(substring_index({sql_expr}, '.', {n}), '.', -1) AS bigint) * {256 ** (4 - n)}"
        for n in (1, 2, 3, 4)
    )
    return expr(" + ".join(terms))
