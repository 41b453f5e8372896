import random
from itertools import combinations

from opsloom.operators.ranges import (
    split_into_aligned_blocks,
    with_cidr_range,
    find_overlaps,
    join_blocks,
    with_overlap_groups,
)
from tests.support import create_df, rows

SCHEMA = "id int, lo bigint, hi bigint"


def generate_ranges(count, span):
    rng = random.Random(count)
    starts = [rng.randrange(-span, span) for _ in range(count)]
    ranges = [
        (n, lo, lo + rng.choice([0, 1, 7, 15, rng.randrange(60)]))
        for n, lo in enumerate(starts)
    ]
    return [*ranges, (count, *ranges[0][1:])]


def test_blocks_cover_range_without_gaps_or_overlaps(spark):
    ranges = [
        *generate_ranges(40, 100),
        (100, 0, 2**32 - 1),
        (101, 1, 2**40),
        (102, 5, 4),
    ]
    blocks = rows(
        split_into_aligned_blocks(create_df(spark, SCHEMA, ranges)),
        "id",
        "level",
        "block",
    )
    for range_id, lo, hi in ranges:
        block_bounds = sorted(
            (block << level, (block + 1) << level)
            for n, level, block in blocks
            if n == range_id
        )
        assert [lo, *(end for _, end in block_bounds)] == [
            *(start for start, _ in block_bounds),
            hi + 1,
        ]


def test_aligned_cidr_maps_to_single_block(spark):
    cidrs_df = with_cidr_range(
        create_df(
            spark,
            "cidr string",
            [("10.0.0.64/26",), ("10.0.0.32/26",), ("nonsense",), (None,)],
        )
    )
    assert rows(cidrs_df.where("aligned"), "cidr") == [("10.0.0.64/26",)]
    assert rows(split_into_aligned_blocks(cidrs_df), "aligned", "level") == [
        (False, 5),
        (False, 5),
        (True, 6),
    ]


def test_join_blocks_matches_points_to_containing_ranges(spark):
    ranges = generate_ranges(40, 100)
    points = [*range(-120, 180, 3), None]
    join_args = (
        create_df(spark, "point bigint", zip(points)),
        "point",
        split_into_aligned_blocks(create_df(spark, SCHEMA, ranges)),
    )
    expected = sorted(
        (point, n) for point in points[:-1] for n, lo, hi in ranges if lo <= point <= hi
    )
    assert rows(join_blocks(*join_args), "point", "id") == expected

    left_join_rows = rows(join_blocks(*join_args, keep_points=True), "point", "id")
    assert [pair for pair in left_join_rows if pair[1] is not None] == expected
    assert {point for point, _ in left_join_rows} == set(points)


def test_overlaps_match_brute_force(spark):
    ranges = generate_ranges(80, 300)
    pairs = [
        (a[0], b[0], max(a[1], b[1]), min(a[2], b[2]))
        for a, b in combinations(ranges, 2)
    ]
    assert rows(find_overlaps(create_df(spark, SCHEMA, ranges), "id")) == [
        pair for pair in pairs if pair[2] <= pair[3]
    ]


def test_overlap_groups_match_reference(spark, tiny_slices):
    ranges, groups = generate_ranges(120, 900), []
    for n, lo, hi in ranges:
        points = set(range(lo, hi + 1))
        overlapping = [group for group in groups if group[1] & points]
        groups = [group for group in groups if group not in overlapping]
        groups.append(
            (
                {n}.union(*(ids for ids, _ in overlapping)),
                points.union(*(covered for _, covered in overlapping)),
            )
        )
    expected = sorted(
        (n, min(ids), len(ids), min(covered), max(covered))
        for ids, covered in groups
        for n in ids
    )
    result_df = with_overlap_groups(create_df(spark, SCHEMA, ranges), "id")
    assert (
        rows(result_df, "id", "group_id", "group_size", "group_lo", "group_hi")
        == expected
    )
