"""Helpers for tags and labels stored as string maps. Null maps are treated as empty, null values as missing tags."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_zip_with,
    sort_array,
    transform,
    transform_keys,
)


def drop_null_tags(tags: Column | str) -> Column:
    """Remove entries with null values. A null map becomes an empty map."""
    empty_map = expr("CAST(map() AS map<string,string>)")
    return map_filter(coalesce(tags, empty_map), lambda _, value: isnotnull(value))


def has_tags(tags: Column, required: Mapping[str, str]) -> Column:
    """Check whether the map contains every key-value pair in `required`."""
    return reduce(
        operator.and_,
        (tags[key].eqNullSafe(value) for key, value in required.items()),
        lit(True),
    )


def merge_tags(defaults: Column | str, overrides: Column | str) -> Column:
    """Merge two tag maps, with `overrides` taking precedence on duplicate keys."""
    return map_zip_with(
        drop_null_tags(defaults),
        drop_null_tags(overrides),
        lambda _, old, new: coalesce(new, old),
    )


def prefix_tag_keys(tags: Column | str, prefix: str) -> Column:
    """Prepend `prefix` to every key."""
    return transform_keys(drop_null_tags(tags), lambda key, _: concat(lit(prefix), key))


def sorted_entries(tags: Column | str) -> Column:
    """Return the entries sorted by key. Unlike a map, the result can be compared and used as a grouping key."""
    return sort_array(map_entries(drop_null_tags(tags)))


def label_text(tags: Column | str) -> Column:
    """Format the entries as comma-separated `key=value` pairs, sorted by key."""
    pairs = transform(
        sort_array(map_entries(tags)), lambda tag: concat(tag.key, lit("="), tag.value)
    )
    return concat_ws(",", pairs)
