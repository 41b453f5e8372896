"""Detect credentials in text using regex rules and character-level Markov models.

One model is trained on random strings and one on ordinary identifiers. A long token that matches no rule
is reported when it is much more likely under the random model. The text stays in the JVM; only candidate
tokens are sent to Python for scoring.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from opsloom.llm.arrays import let
from opsloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    unpack_binary,
    segment_indices,
)
from opsloom.llm.corpus import repartition_if_small, text_or_empty, select_text_columns
from opsloom.llm.spans import (
    as_spans,
    merge_sorted_spans,
    find_matches,
    redact_spans,
    add_uncovered_spans,
)

# Detection rules. Their order breaks ties between spans with the same start offset.
SECRET_RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6

# Span kind for model-based detections.
RANDOM_KIND = "random"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}+(?:=++(?![A-Za-z0-9\"']))?"

# Plain numbers and UUIDs look random, but they are identifiers rather than credentials.
_ALLOWLIST_PATTERN = r"^([^A-Za-z]++|\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12})$"

# Symbol 0 represents both start-of-token padding and any character outside the alphabet.
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_START_PADDING = "  "


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log2 likelihood ratios (random vs. ordinary) of the third symbol given the first two."""

    log_ratios: np.ndarray

    def bits_per_character(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio (random vs. ordinary), normalized by its length."""
        data, offsets = unpack_binary(
            pc.binary_join_element_wise(_START_PADDING, tokens.cast(pa.string()), "")
        )
        lengths = np.diff(offsets) - len(_START_PADDING)
        token_indices, positions = segment_indices(lengths)
        symbols = _BYTE_TO_SYMBOL[data]
        trigram_starts = offsets[token_indices] + positions
        bits = self.log_ratios[
            symbols[trigram_starts],
            symbols[trigram_starts + 1],
            symbols[trigram_starts + 2],
        ]
        return np.bincount(token_indices, bits, len(tokens)) / np.maximum(lengths, 1)

    def scores(self, tokens: Column) -> Column:
        """Apply `bits_per_character` to a column of token arrays."""

        @arrow_udf("array<double>")
        def score(token_lists: pa.Array) -> pa.Array:
            return to_list_array(
                self.bits_per_character(token_lists.flatten()),
                lengths_to_offsets(token_lists.value_lengths().to_numpy()),
            )

        return score(tokens)


def fit_randomness_model(
    samples: DataFrame, *, smoothing: float = 20.0
) -> RandomnessModel:
    """Train both second-order Markov models on all rows of `samples` (`token`, `is_secret`).

    Each estimate is smoothed toward the lower-order estimate, weighted as `smoothing` pseudo-observations.
    Rows containing a null are skipped. With no samples the two models are identical and no token scores as random.
    """
    padded_token = concat(
        lit(_START_PADDING), regexp_replace("token", f"[^{ALPHABET}]", " ")
    )
    trigrams_df = samples.select(
        "is_secret",
        explode(regexp_extract_all(padded_token, lit("(?=(...))"))).alias("trigram"),
    )
    # Safe to collect: at most one row per label and trigram.
    trigram_counts = (
        trigrams_df.dropna().groupBy("is_secret", "trigram").count().toArrow()
    )
    symbols = _BYTE_TO_SYMBOL[
        unpack_binary(trigram_counts["trigram"].combine_chunks())[0]
    ].reshape(-1, 3)
    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    counts[trigram_counts["is_secret"].cast(pa.int8()).to_numpy(), *symbols.T] = (
        trigram_counts["count"].to_numpy()
    )

    probs = 1 / _NUM_SYMBOLS
    for marginalized_axes in [(1, 2), (1,), ()]:
        ngram_counts = counts.sum(axis=marginalized_axes, keepdims=True)
        probs = (ngram_counts + smoothing * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + smoothing
        )
    return RandomnessModel(np.log2(probs[1] / probs[0]).astype(np.float32))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, *, min_bits: float = 1.0
) -> DataFrame:
    """Return `doc_id`, `base_spans` (rule matches) and `spans` for every input row, including duplicates.

    `spans` adds tokens of 16 or more characters that score at least `min_bits` per character and are not
    contained in another span. Null and empty texts have no spans, and empty input returns an empty result.
    """
    return _with_secret_spans(select_text_columns(docs), model, min_bits).select(
        "doc_id", "base_spans", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_bits: float = 1.0,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Replace every `find_secrets` span in `text` with `placeholder`. All rows, columns and null texts are preserved."""
    df = repartition_if_small(docs).select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    redacted_text = let(
        col("spans"), lambda spans: redact_spans(col("row.text"), spans, placeholder)
    )
    scanned_df = _with_secret_spans(df, model, min_bits)
    return scanned_df.select(
        *(
            (redacted_text if name == "text" else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def find_rule_spans(text: Column) -> Column:
    """Return rule matches as spans sorted by start. Assignments with too short a value are dropped, not rescanned."""
    matches_by_kind = {
        kind: find_matches(text, pattern) for kind, pattern in SECRET_RULES.items()
    }
    matches_by_kind["assign"] = F.filter(
        matches_by_kind["assign"],
        lambda match: length(regexp_extract(match.value, SECRET_RULES["assign"], 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    return merge_sorted_spans(
        *(as_spans(matches_by_kind[kind], kind) for kind in SECRET_RULES)
    )


def _with_secret_spans(
    df: DataFrame, model: RandomnessModel, min_bits: float
) -> DataFrame:
    candidates = F.filter(
        find_matches(col("text"), CANDIDATE_PATTERN),
        lambda match: ~match.value.rlike(_ALLOWLIST_PATTERN),
    )
    return (
        df.withColumns(
            {"base_spans": find_rule_spans(col("text")), "candidates": candidates}
        )
        .withColumn(
            "bits", model.scores(transform("candidates", lambda match: match.value))
        )
        .withColumn(
            "random",
            zip_with(
                "candidates", "bits", lambda match, bits: when(bits >= min_bits, match)
            ),
        )
        .withColumn(
            "spans",
            add_uncovered_spans(
                col("base_spans"), as_spans(array_compact("random"), RANDOM_KIND)
            ),
        )
    )
