"""Word unigram scoring with add-one smoothing, used as a baseline for language models.

The vocabulary grows with the corpus, so it is kept in a DataFrame. A bounded number of the most frequent
words are looked up map-side, which removes all hot keys, and only the rare words of each text are joined.
Words are counted by 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    size,
)

from opsloom.llm.batches import (
    split_batches,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from opsloom.llm.corpus import DOC_KEY, DOC_KEY_DDL, select_text_columns
from opsloom.llm.words import hash_words
from opsloom.session import stage_to_parquet

MAX_COMMON_WORDS = 2**19

_END_TOKEN = 0
_WORD_COUNT_BATCH_SIZE = 4_000_000


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, *, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score `docs` by the token counts of `train_docs`. Tokens are ASCII-lowercased words plus one end token per text.

    Returns `doc_key`, `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and
    `base_score`, the sum of log10((count + 1) / (training tokens + vocabulary size + 1)). Neither input is
    deduplicated. A null text yields only the end token, and either DataFrame may be empty.
    """
    partial_counts = (
        select_text_columns(train_docs)
        .select("text")
        .mapInArrow(_count_tokens, "word long, count long")
    )
    counts = stage_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size, min_common_count = _summarize_counts(
        counts, max_common_words
    )
    common = counts.where(col("count") >= min_common_count).toArrow().sort_by("count")

    schema = f"{DOC_KEY_DDL}, n_tokens long, common_sum double, rare array<long>"
    common_scores = select_text_columns(docs).mapInArrow(
        partial(_lookup_common_tokens, common), schema
    )
    staged_df = stage_to_parquet(
        common_scores.withColumn("row", monotonically_increasing_id()).withColumn(
            "n_rare", size("rare")
        )
    )
    rare_scores = (
        staged_df.select("row", explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_sum"),
        )
    )
    return staged_df.join(rare_scores, "row", "left").selectExpr(
        DOC_KEY,
        f"{DOC_KEY}.doc_id",
        "n_tokens",
        "n_tokens - n_rare + coalesce(rare_known, 0) AS n_known",
        f"{total_tokens}L AS train_tokens",
        f"common_sum + coalesce(rare_sum, 0) - n_tokens * log10({total_tokens + vocab_size + 1}) AS base_score",
    )


def _summarize_counts(counts: DataFrame, max_common_words: int) -> tuple[int, int, int]:
    """Return the total token count, the vocabulary size, and a count threshold met by at most `max_common_words` words."""
    # Log-scale histogram with at most four buckets per doubling of the count.
    histogram = counts.groupBy(expr("int(4 * log2(count))")).agg(
        F.min("count").alias("least"),
        count("*").alias("words"),
        F.sum("count").alias("tokens"),
    )
    total_tokens = 0
    vocab_size = 0
    min_common_count = 2**63 - 1
    for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.least):
        total_tokens = total_tokens + bucket.tokens
        vocab_size = vocab_size + bucket.words
        if vocab_size <= max_common_words:
            min_common_count = bucket.least
    return total_tokens, vocab_size, min_common_count


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_words(pc.ascii_lower(batch["text"]))
    return np.insert(
        words.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(chunks)
        words.sort()
        run_starts = find_run_starts(words)
        return pa.record_batch(
            {"word": words[run_starts], "count": np.diff(run_starts, append=len(words))}
        )

    buffer = []
    for batch in split_batches(batches):
        buffer.append(_hash_tokens(batch)[0])
        if sum(map(len, buffer)) >= _WORD_COUNT_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _lookup_common_tokens(
    common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Direct-mapped hash table. On a collision the more frequent word keeps the slot and the other is treated as rare.
    mask = 2 ** (len(common).bit_length() + 2) - 1
    slot_keys = np.arange(mask + 1) + 1
    log_counts = np.zeros(mask + 1)
    words = common["word"].to_numpy()
    counts = common["count"].to_numpy()
    slot_keys[words & mask] = words
    has_slot = slot_keys[words & mask] == words
    log_counts[words[has_slot] & mask] = np.log10(counts[has_slot] + 1)

    for batch in split_batches(batches):
        tokens, offsets = _hash_tokens(batch)
        slots = tokens & mask
        is_common = slot_keys[slots] == tokens
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY],
                "n_tokens": np.diff(offsets),
                "common_sum": np.add.reduceat(
                    log_counts[slots] * is_common, offsets[:-1]
                ),
                "rare": to_list_array(
                    tokens[~is_common], lengths_to_offsets(~is_common)[offsets]
                ),
            }
        )
