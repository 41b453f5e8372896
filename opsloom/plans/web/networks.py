"""Map IP addresses to networks by longest prefix match, as in a routing table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from opsloom.functions.network import ipv4_to_long
from opsloom.operators.joins import broadcast_if_small, join_null_safe
from opsloom.operators.ranges import (
    BLOCK_COLUMNS,
    split_into_aligned_blocks,
    with_cidr_range,
    join_blocks,
)
from opsloom.operators.ranking import first_per_key
from opsloom.operators.rows import compute_once, split_by
from opsloom.session import checkpoint

CATCH_ALL_CIDR = "0.0.0.0/0"


def validate_networks(resources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the resources with a valid, aligned CIDR, and the rejected ones with the reason in `problem`."""
    valid_networks, rejected_networks = split_by(
        with_cidr_range(resources.select("resource_id", "cidr").dropna()),
        col("aligned"),
    )
    problem_expr = "if(lo IS NULL, 'invalid', 'unaligned') AS problem"
    return (
        valid_networks,
        rejected_networks.selectExpr("resource_id", "cidr", problem_expr).distinct(),
    )


def enrich_by_network(
    df: DataFrame, address_col: str, networks: DataFrame
) -> DataFrame:
    """Add the `cidr` and `resource_id` of the most specific network containing the address, breaking ties by lowest ID.

    Unmatched IPv4 addresses get `CATCH_ALL_CIDR`, and non-IPv4 values get nulls. Each distinct
    address is resolved only once, regardless of how many rows contain it.
    """
    df = checkpoint(df)
    addresses = compute_once(
        df.select(address_col).distinct(), _number=ipv4_to_long(address_col)
    )
    blocks = first_per_key(
        split_into_aligned_blocks(networks), BLOCK_COLUMNS, ["resource_id"]
    )
    matches = join_blocks(
        addresses.where("_number IS NOT NULL"), "_number", blocks, keep_points=True
    )
    best_matches = first_per_key(
        matches, [address_col], [isnull("resource_id"), "level"]
    )
    labels = best_matches.select(
        address_col, coalesce("cidr", lit(CATCH_ALL_CIDR)).alias("cidr"), "resource_id"
    )
    return join_null_safe(df, broadcast_if_small(labels), [address_col])
