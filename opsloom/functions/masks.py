"""PII masking expressions. Replacements are never derived from the original value."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring


def pseudonymize(prefix: str, key_col: str) -> Column:
    """Build a pseudonym by concatenating `prefix` and the row's key."""
    return concat(lit(prefix), col(key_col).cast("string"))


def random_amount(low: Decimal, high: Decimal, key_col: str, seed: int) -> Column:
    """Generate a monetary amount uniformly distributed between `low` and `high`, inclusive.

    Hashes the seed and key instead of using a random number generator, so task retries and
    reruns produce the same amount for each key.
    """
    hash_value = conv(
        substring(md5(pseudonymize(f"{seed}:", key_col)), 1, 8), 16, 10
    ).cast("bigint")
    cents = hash_value % (int((high - low) * 100) + 1) + int(low * 100)
    return (cents * Decimal("0.01")).cast("decimal(10,2)")
