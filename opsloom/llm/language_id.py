"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labeled documents. The classifier is fitted on a bounded
sample of them with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most weights at zero,
and its probabilities are calibrated by temperature scaling (Guo et al., 2017) on held-out rows.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, posexplode

from opsloom.llm.batches import find_run_starts
from opsloom.llm.corpus import (
    DOC_KEY,
    text_or_empty,
    select_text_columns,
    deterministic_uniform,
    exclude_documents,
)
from opsloom.operators.joins import broadcast_if_small
from opsloom.session import stage_to_parquet

UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

# One in this many sampled rows is held out from training and used for calibration.
CALIBRATION_INTERVAL = 5

# Each sampled text also yields an excerpt of up to this length, so training and calibration cover short texts.
EXCERPT_CHARS = 64

# Texts longer than this are processed in blocks.
_BLOCK_CHARS = 2**18

_LETTER_PATTERN = r"\p{L}"

# Unicode has no letters beyond its fourth plane.
_LETTER_CODEPOINT_LIMIT = 0x33500

# Emails and URLs carry no language signal.
_EMAIL_OR_URL_PATTERN = re.compile(r"(?<!\S)\S*?(?:@|://)\S*")


class FtrlParams(NamedTuple):
    """FTRL-Proximal learning rate, `alpha / (beta + sqrt(sum of squared gradients))`, and elastic net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class LabeledExample(NamedTuple):
    """A labeled sparse vector."""

    label: int
    features: np.ndarray
    values: np.ndarray


class NgramCounter:
    """Counts hashed letter n-grams, ignoring case and treating each run of non-letters as a single boundary."""

    def __init__(self) -> None:
        letters = (
            ord(char.lower()[0]) if char.isalpha() else 0
            for char in map(chr, range(_LETTER_CODEPOINT_LIMIT + 1))
        )
        self._folded = np.fromiter(letters, np.uint32)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of a text and their counts, both empty if it has no letters.

        Emails and URLs are ignored unless they contain the only letters in the text.
        """
        if "@" in text or "://" in text:
            stripped = _EMAIL_OR_URL_PATTERN.sub("", text)
            text = stripped if any(map(str.isalpha, stripped)) else text
        codes = self._folded.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
        )
        codes = codes[np.append(True, (codes[1:] | codes[:-1]) > 0)]
        if len(codes) == 1:
            return np.empty((2, 0), np.int64)
        if len(codes) <= _BLOCK_CHARS:
            features = np.sort(self._features(codes))
            run_starts = find_run_starts(features)
            return features[run_starts].astype(np.int64), np.diff(
                run_starts, append=len(features)
            )
        blocks = (codes[start:] for start in range(0, len(codes), _BLOCK_CHARS))
        counts = sum(
            np.bincount(self._features(block), minlength=2**FEATURE_BITS)
            for block in blocks
        )
        return np.flatnonzero(counts), counts[counts > 0]

    @staticmethod
    def _features(codes: np.ndarray) -> np.ndarray:
        """Return the hashed features of the n-grams that start in the first block of `codes`."""
        hashes = np.ones(min(len(codes), _BLOCK_CHARS), np.uint32)
        features = []
        for offset in range(MAX_NGRAM_LENGTH):
            next_codes = codes[offset : offset + _BLOCK_CHARS]
            hashes = (hashes[: len(next_codes)] + next_codes) * np.uint32(0x9E3779B1)
            features.append(hashes >> (32 - FEATURE_BITS))
        return np.concatenate(features)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier. `slots` maps each feature to a row of `weights`; most map to row 0, which is all zeros."""

    languages: Sequence[str]
    count_grams: NgramCounter
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def classify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability. Ties go to the first in `languages`."""
        features, counts = self.count_grams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        logits = _tf_idf(features, counts, self.idf) @ self.weights.take(
            self.slots[features], axis=0
        )
        probabilities = _softmax(logits / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def prediction(self) -> Column:
        """Return a struct column of `lang_pred` and `score` computed from the `text` column."""
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

        @arrow_udf("lang_pred string, score double")
        def classify_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                [self.classify(text.as_py()) for text in batch], result_type
            )

        return classify_batch(text_or_empty())


def fit_language_classifier(
    docs: DataFrame,
    *,
    sample_size: int = 4000,
    epochs: int = 2,
    ftrl_params: FtrlParams = FtrlParams(),
) -> LanguageClassifier:
    """Fit a classifier on the `text` and `lang` of rows that have a language label and at least one letter.

    At most `sample_size` rows are used, sampled by hash and balanced across languages.
    If no rows qualify, the classifier has no languages and classifies every text as undetermined.
    """
    ngram_counter = NgramCounter()
    labeled = select_text_columns(
        docs.where(col("lang").isNotNull()), col("lang").cast("string").alias("lang")
    )
    labeled = labeled.where(col("text").rlike(_LETTER_PATTERN))
    idf = _compute_idf(labeled, ngram_counter)
    languages, training, calibration = _examples(
        _balanced_sample(labeled, sample_size), ngram_counter, idf, sample_size
    )

    seen = np.zeros(2**FEATURE_BITS, bool)
    for example in training:
        seen[example.features] = True
    feature_to_row = np.cumsum(seen, dtype=np.int32) * seen
    reindexed = [
        example._replace(features=feature_to_row[example.features])
        for example in training
    ]
    weights = fit_ftrl(
        reindexed * epochs, (feature_to_row.max() + 1, len(languages)), ftrl_params
    )

    logits = np.array(
        [
            example.values @ weights[feature_to_row[example.features]]
            for example in calibration
        ]
    )
    temperature = (
        fit_temperature(logits, np.array([example.label for example in calibration]))
        if calibration
        else 1.0
    )
    nonzero = weights.any(axis=1)
    slots = (np.cumsum(nonzero, dtype=np.int32) * nonzero)[feature_to_row]
    return LanguageClassifier(
        languages,
        ngram_counter,
        idf,
        slots,
        np.vstack([weights[:1], weights[nonzero]]),
        temperature,
    )


def predict_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including duplicates, based only on its full text.

    Text that is null or has no letters is classified as `und` with score 0. Empty input gives an empty result.
    """
    predictions = select_text_columns(docs).select(
        "doc_id", classifier.prediction().alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    classifier: LanguageClassifier,
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of `languages` (any by default) with at least `min_score`, preserving all columns.

    A classifier with no languages has no basis for rejecting a text, so by default it keeps all texts with a letter.
    """
    if languages is None and not classifier.languages:
        return docs.where(text_or_empty().rlike(_LETTER_PATTERN))
    predictions = stage_to_parquet(
        select_text_columns(docs).select(
            DOC_KEY, classifier.prediction().alias("prediction")
        )
    )
    language = col("prediction.lang_pred")
    score = col("prediction.score")
    is_allowed = (
        language != UNDETERMINED_LANGUAGE
        if languages is None
        else language.isin(list(languages))
    )
    return exclude_documents(docs, predictions.where(~is_allowed | (score < min_score)))


def fit_ftrl(
    examples: Sequence[LabeledExample], shape: tuple[int, int], ftrl_params: FtrlParams
) -> np.ndarray:
    """Run one FTRL-Proximal step per example, in order, and return the weights indexed by feature and label."""
    alpha, beta, l1, l2 = ftrl_params
    z, squared_grads = np.zeros((2, *shape), np.float32)

    def compute_weights(z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / ((beta + grad_norms) / alpha + l2)

    for label, features, values in examples:
        active_z = z.take(features, axis=0)
        active_squared_grads = squared_grads.take(features, axis=0)
        grad_norms = np.sqrt(active_squared_grads)
        weights = compute_weights(active_z, grad_norms)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        active_squared_grads += gradient**2
        z[features] = (
            active_z
            + gradient
            - (np.sqrt(active_squared_grads) - grad_norms) / alpha * weights
        )
        squared_grads[features] = active_squared_grads
    return compute_weights(z, np.sqrt(squared_grads))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss.

    Label smoothing keeps the temperature from going to zero when every row is classified correctly.
    """
    n_rows, n_classes = logits.shape
    targets = (n_rows * np.eye(n_classes)[labels] + 1 / n_classes) / (n_rows + 1)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(np.geomspace(1 / 16, 16, 161), key=loss))


def _compute_idf(labeled: DataFrame, ngram_counter: NgramCounter) -> np.ndarray:
    total_index = 2**FEATURE_BITS

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(total_index + 1, np.int64)
        for batch in batches:
            doc_counts[total_index] += len(batch)
            for text in batch["text"]:
                doc_counts[ngram_counter(text.as_py())[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = labeled.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    # Safe to collect: at most one row per hashed feature.
    totals = stage_to_parquet(
        partial_counts.groupBy("feature").agg(F.sum("documents").alias("documents"))
    ).toArrow()
    doc_counts = np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), total_index + 1
    )
    return (
        1 + np.log((1 + doc_counts[total_index]) / (1 + doc_counts[:total_index]))
    ).astype(np.float32)


def _balanced_sample(labeled: DataFrame, size: int) -> DataFrame:
    """Sample about `size` rows, stratified by language.

    `turn` approximates a row's rank within its language, so rare languages also appear early in the order.
    """
    counts = broadcast_if_small(
        labeled.groupBy("lang").agg(
            count("*").alias("rows"),
            F.min(deterministic_uniform(DOC_KEY)).alias("lowest"),
        )
    )
    approx_rank = (deterministic_uniform(DOC_KEY) - col("lowest")) * col("rows")
    ranked = labeled.join(counts, "lang").select(
        "lang", "text", approx_rank.alias("turn")
    )
    return ranked.where(col("turn") <= size / max(counts.count(), 1))


def _examples(
    sample: DataFrame, ngram_counter: NgramCounter, idf: np.ndarray, size: int
) -> tuple[list[str], list[LabeledExample], list[LabeledExample]]:
    """Return the languages, training examples and calibration examples built from at most `size` rows."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_counts = [ngram_counter(text.as_py()) for text in batch["text"]]
            features = pa.array(
                [features.astype(np.int32) for features, _ in ngram_counts],
                pa.list_(pa.int32()),
            )
            values = pa.array(
                [_tf_idf(*pair, idf) for pair in ngram_counts], pa.list_(pa.float32())
            )
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("values", values)

    length = (1 + deterministic_uniform("turn") * EXCERPT_CHARS).cast("int")
    excerpt = col("text").substr((F.length("text") / 2).cast("int"), length)
    is_calibration = (
        col("turn").cast("long") % CALIBRATION_INTERVAL == CALIBRATION_INTERVAL - 1
    )
    schema = "lang string, turn double, calibrates boolean, pos int, features array<int>, values array<float>"
    table = (
        sample.select(
            "lang",
            "turn",
            is_calibration.alias("calibrates"),
            posexplode(array("text", excerpt)),
        )
        .withColumnRenamed("col", "text")
        .mapInArrow(featurize, schema)
        .where(F.size("features") > 0)
        .orderBy("turn", "lang", "pos")
        .limit(2 * size)
        .toArrow()
    )
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    splits: dict[bool, list[LabeledExample]] = {False: [], True: []}
    for label, split, features, values in zip(
        labels, table["calibrates"], table["features"], table["values"]
    ):
        splits[split.as_py()].append(
            LabeledExample(label, features.values.to_numpy(), values.values.to_numpy())
        )
    return languages.tolist(), splits[False], splits[True]


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
