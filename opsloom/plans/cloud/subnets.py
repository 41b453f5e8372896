"""Subnet overlaps and free blocks in the address space shared by all stacks.

A subnet's range starts at the address in its CIDR, even if that address is unaligned: 10.0.0.32/26
covers .32 to .95.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, shiftleft

from opsloom.functions.network import long_to_ipv4
from opsloom.operators.ranges import (
    BLOCK_COLUMNS,
    split_into_aligned_blocks,
    with_cidr_range,
    find_overlaps,
    join_blocks,
    with_overlap_groups,
)

# Networks with a shorter prefix are not checked for free blocks.
MIN_NETWORK_PREFIX_LENGTH = 8

# Large networks are distributed across tasks in chunks of this many slots.
SLOTS_PER_CHUNK = 4096


def find_overlapping_subnets(subnets: DataFrame) -> DataFrame:
    """Return each pair of overlapping subnets with the start and size of the overlap."""
    return find_overlaps(_get_address_ranges(subnets), "resource_id").selectExpr(
        "first_id",
        "second_id",
        "lo AS overlap_start",
        "hi - lo + 1 AS shared_addresses",
    )


def find_conflict_groups(subnets: DataFrame) -> DataFrame:
    """Return each overlapping subnet with its group of directly or transitively overlapping subnets."""
    return (
        with_overlap_groups(_get_address_ranges(subnets), "resource_id")
        .where("group_size > 1")
        .selectExpr(
            "resource_id",
            "group_id",
            "group_size",
            "group_lo AS range_start",
            "group_hi AS range_end",
        )
    )


def compute_slot_occupancy(
    networks: DataFrame, subnets: DataFrame, prefix_length: int
) -> DataFrame:
    """Split each network into aligned slots of `prefix_length` and count the subnets overlapping each slot."""
    host_bits = 32 - prefix_length
    slot_range_exprs = [
        f"shiftright(lo, {host_bits}) AS lo",
        f"shiftright(hi, {host_bits}) AS hi",
    ]
    slots = (
        _get_address_ranges(networks)
        .where(
            f"aligned AND hi - lo + 1 BETWEEN {2**host_bits} AND {2 ** (32 - MIN_NETWORK_PREFIX_LENGTH)}"
        )
        .selectExpr("resource_id AS vpc_id", *slot_range_exprs)
        .selectExpr(
            "vpc_id", "hi", f"explode(sequence(lo, hi, {SLOTS_PER_CHUNK})) AS lo"
        )
        .repartition(
            int(networks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "vpc_id",
            "lo",
        )
        .selectExpr(
            "vpc_id",
            f"explode(sequence(lo, least(hi, lo + {SLOTS_PER_CHUNK - 1}))) AS slot",
        )
    )
    # Pre-aggregate by block so a slot joins at most one row per level, however many subnets cover it.
    block_counts = (
        split_into_aligned_blocks(
            _get_address_ranges(subnets).selectExpr(*slot_range_exprs)
        )
        .groupBy(BLOCK_COLUMNS)
        .count()
    )
    return (
        join_blocks(slots, "slot", block_counts, keep_points=True)
        .groupBy("vpc_id", shiftleft("slot", host_bits).alias("address"))
        .agg(expr("coalesce(sum(count), 0) AS taken_by"))
        .select(
            "vpc_id",
            concat(long_to_ipv4("address"), lit(f"/{prefix_length}")).alias(
                "block_cidr"
            ),
            "taken_by",
            expr("taken_by = 0 AS is_free"),
        )
    )


def _get_address_ranges(resources: DataFrame) -> DataFrame:
    return with_cidr_range(resources.select("resource_id", "cidr").distinct()).where(
        "lo IS NOT NULL"
    )
