"""Benchmark contamination detection for training documents, using winnowing and only DataFrame functions.

Documents and items are winnowed so that every shared window contains a shared fingerprint. Fingerprints
are joined, and each match is expanded to its surrounding windows, which are compared with the item windows
word for word. The result is exact, and phrases are only built around fingerprint matches.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from opsloom.llm.arrays import let
from opsloom.llm.corpus import (
    DOC_KEY,
    text_or_empty,
    select_text_columns,
    exclude_documents,
)
from opsloom.llm.winnowing import Winnowing
from opsloom.operators.joins import broadcast_if_small, join_sparse
from opsloom.session import stage_to_parquet

# Applied after lowercasing A-Z: matches digits, lowercase letters and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure how much of each document is covered by windows of the items (`item_id`, `text`) in `benchmark`.

    A window is `window` consecutive words of an item. A shorter item forms a single window, and an item with
    no words forms none. Returns `doc_key`, `doc_id`, `n_words`, `hit_words` (sorted, zero-based positions),
    `n_hit`, the sorted `item_ids`, and `contaminated` (at least one word and `min_percent` of all words match).

    Each input row yields one output row, based on its own text. Null text has no words. Items sharing an id count
    as one, and an item with a null id matches words but is not listed. An empty benchmark matches nothing.
    """
    items = stage_to_parquet(
        benchmark.select("item_id", _words().alias("words"))
        .where(size("words") > 0)
        .withColumn("length", least(size("words"), lit(window)))
    )
    # Safe to collect: there are at most `window` distinct lengths.
    lengths = sorted(
        row.length for row in items.select("length").distinct().collect()
    ) or [window]
    schemes = {length: _choose_winnowing(length, window) for length in lengths}

    texts = select_text_columns(docs)
    probed = stage_to_parquet(_probe_fingerprints(texts, items, schemes))
    hits = (
        probed.where("hit")
        .groupBy(DOC_KEY)
        .agg(collect_set("position").alias("positions"))
    )
    candidates = let(
        _words(), lambda words: _candidate_windows(words, col("positions"), schemes)
    )
    matches = (
        join_sparse(texts, hits, DOC_KEY)
        .select(DOC_KEY, inline(candidates))
        .join(broadcast_if_small(_item_windows(items)), "phrase")
        .groupBy(DOC_KEY)
        .agg(
            collect_set(struct("first", "last")).alias("windows"),
            collect_set("item_id").alias("item_ids"),
        )
    )

    covered = flatten(
        transform("windows", lambda span: sequence(span["first"], span["last"]))
    )
    return (
        probed.where("is_first")
        .join(matches, DOC_KEY, "left")
        .select(
            DOC_KEY,
            f"{DOC_KEY}.doc_id",
            "n_words",
            coalesce(sort_array(array_distinct(covered)), array()).alias("hit_words"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        )
        .withColumn("n_hit", size("hit_words").cast("long"))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    report = find_contamination(docs, benchmark, window=window, min_percent=min_percent)
    return exclude_documents(docs, report.where("contaminated"))


def _words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _choose_winnowing(length: int, window: int) -> Winnowing:
    """Return a winnowing scheme guaranteed to detect a match of `length` words.

    Short items share one scheme per power of two, which reduces the number of passes.
    """
    guarantee = window if length == window else 2 ** (length.bit_length() - 1)
    gram_size = min(max(1, guarantee // 2), 16)
    return Winnowing(gram_size, guarantee - gram_size + 1)


def _probe_fingerprints(
    texts: DataFrame, items: DataFrame, schemes: dict[int, Winnowing]
) -> DataFrame:
    """Return the fingerprints that match an item (`hit`), plus one `is_first` row per document with `n_words`."""
    scheme_lengths = {
        scheme: [length for length in schemes if schemes[length] == scheme]
        for scheme in schemes.values()
    }
    fingerprints = {
        scheme: scheme.fingerprints(col("words")) for scheme in scheme_lengths
    }
    item_fingerprints = coalesce(
        *(
            when(col("length").isin(scheme_lengths[scheme]), fingerprints[scheme])
            for scheme in fingerprints
        )
    )
    index = (
        items.select(inline(item_fingerprints))
        .select("hash")
        .distinct()
        .withColumn("hit", lit(True))
    )
    return (
        texts.select(DOC_KEY, _words().alias("words"))
        .select(
            DOC_KEY,
            size("words").cast("long").alias("n_words"),
            concat(*fingerprints.values()).alias("prints"),
        )
        .select(DOC_KEY, "n_words", posexplode_outer("prints").alias("number", "print"))
        .select(
            DOC_KEY, "n_words", expr("coalesce(number, 0) = 0 AS is_first"), "print.*"
        )
        .join(broadcast_if_small(index), "hash", "left")
        .where("is_first OR hit")
        .drop("hash")
    )


def _candidate_windows(
    words: Column, positions: Column, schemes: dict[int, Winnowing]
) -> Column:
    """Return all word windows, for each item window length, that contain the n-gram at one of `positions`."""

    def windows_of_length(length: int) -> Column:
        ranges = transform(
            positions,
            lambda position: sequence(
                position + schemes[length].gram - length, position
            ),
        )
        starts = F.filter(
            array_distinct(flatten(ranges)),
            lambda start: start.between(0, size(words) - length),
        )
        return _extract_phrases(words, starts, lit(length))

    return concat(*map(windows_of_length, schemes))


def _item_windows(items: DataFrame) -> DataFrame:
    starts = sequence(lit(0), size("words") - col("length"))
    windows = items.select(
        "item_id", inline(_extract_phrases(col("words"), starts, col("length")))
    )
    return windows.select("phrase", "item_id").distinct()


def _extract_phrases(words: Column, starts: Column, length: Column) -> Column:
    def build_phrase(start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, length), " ")
        return struct(
            start.alias("first"),
            (start + length - 1).alias("last"),
            text.alias("phrase"),
        )

    return transform(starts, build_phrase)
