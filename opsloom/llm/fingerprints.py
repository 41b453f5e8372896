"""Compute and compare winnowed document fingerprints using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from opsloom.llm.arrays import let, running
from opsloom.llm.corpus import select_text_columns
from opsloom.llm.winnowing import Winnowing

# A run of anything except whitespace and ASCII punctuation, or a single character of a script written without spaces.
TOKEN_PATTERN = r"[0-9a-z\x{A1}-\x{2E7F}\x{A000}-\x{10FFFF}]+|[\x{2E80}-\x{9FFF}]"

# Keeps about two hashes per nine tokens and detects every shared run of 11 tokens.
# Texts of up to 16 tokens also keep a hash of every token; texts of up to 31 keep a subset of those hashes.
DEFAULT_WINNOWING = Winnowing(gram=4, window=8, short=32)


def fingerprint(text: Column, winnowing: Winnowing = DEFAULT_WINNOWING) -> Column:
    """Fingerprint the full text as structs of token `position` and `hash`, ignoring case, spacing and punctuation.

    The fingerprint is empty if the text is null or has no tokens. Otherwise it has at least one entry.
    """
    return winnowing.fingerprints(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)
    )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = DEFAULT_WINNOWING
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates. Other columns are ignored."""
    return select_text_columns(docs).select(
        "doc_id", fingerprint(col("text"), winnowing).alias("fingerprint")
    )


def likeness(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""

    def jaccard(pair: Column) -> Column:
        union_size = size(array_union(pair[0], pair[1]))
        return coalesce(
            try_divide(size(array_intersect(pair[0], pair[1])), union_size), lit(1.0)
        )

    return let(array(one["hash"], other["hash"]), jaccard)


def shared_positions(one: Column, other: Column) -> Column:
    """Return each `position` in `one` whose hash occurs in `other`, with the last matching `other_position`."""

    def tag_with_side(fingerprint_col: Column, side: int) -> Column:
        return transform(
            fingerprint_col,
            lambda entry: array(entry["hash"], lit(side), entry.position),
        )

    def align(entries: Column) -> Column:
        # After sorting by hash, each entry of `one` follows the entries of `other` with the same hash.
        last_other_indices = running(
            transform(entries, lambda entry, i: when(entry[1] == 0, i).otherwise(-1)),
            greatest,
        )

        def match_entry(entry: Column, i: Column) -> Column:
            candidate = get(entries, i)
            positions = struct(
                entry[2].cast("int").alias("position"),
                candidate[2].cast("int").alias("other_position"),
            )
            return when((entry[1] == 1) & (candidate[0] == entry[0]), positions)

        return sort_array(
            F.filter(
                zip_with(entries, last_other_indices, match_entry),
                lambda x: x.isNotNull(),
            )
        )

    return let(
        sort_array(concat(tag_with_side(other, 0), tag_with_side(one, 1))), align
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as comma-separated `position:HASH` entries."""
    entries = transform(
        fingerprint_col,
        lambda one: concat(one.position.cast("string"), lit(":"), F.hex(one["hash"])),
    )
    return array_join(entries, ",")
