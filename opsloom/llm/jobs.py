"""Jobs that run the corpus operators on the tables in a data directory, returning one row per document or chunk."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from opsloom.llm import personal_data, secret_scan
from opsloom.llm.corpus import DOC_KEY, held_out, read_corpus_table
from opsloom.llm.decontamination import find_contamination
from opsloom.llm.language_id import fit_language_classifier, predict_languages
from opsloom.llm.lm_scoring import encode_corpus, score_documents, train_language_model
from opsloom.llm.near_duplicates import find_near_duplicates
from opsloom.llm.odd_sketches import Similarity
from opsloom.llm.packing import plan_sequences
from opsloom.llm.quotations import link_conversations
from opsloom.llm.repeats import remove_repeated_spans
from opsloom.llm.secret_samples import generate_labeled_tokens
from opsloom.llm.spans import count_spans_of_kind, format_spans
from opsloom.llm.word_frequencies import unigram_scores


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an attention model and a unigram baseline.

    Both are trained on six sevenths of the documents; the rest are flagged as `held_out`.
    """
    docs = read_corpus_table(spark, data_dir)
    corpus = encode_corpus(docs)
    scored = score_documents(corpus, train_language_model(corpus.where(~held_out(7))))
    baseline = (
        unigram_scores(docs, docs.where(~held_out(7)))
        .drop("doc_id")
        .dropDuplicates([DOC_KEY])
    )
    return scored.join(baseline, DOC_KEY).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of them; the rest are flagged as `held_out`."""
    docs = read_corpus_table(spark, data_dir)
    predictions = predict_languages(
        docs, fit_language_classifier(docs.where(~held_out(4)))
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the emails, IP addresses, card and phone numbers in each document, as counts per rule and all spans."""
    detections = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(detections.documents, personal_data.PII_RULES)


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quoted text from each message, format it as a chat turn and place it after the message it replies to."""
    return link_conversations(read_corpus_table(spark, data_dir, "conversations"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document fall in a 13-word window of a benchmark item, and which items match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, as counts per rule and all spans, including random-looking tokens."""
    docs = read_corpus_table(spark, data_dir)
    model = secret_scan.fit_randomness_model(generate_labeled_tokens(docs))
    return _build_span_report(
        secret_scan.find_secrets(docs, model), secret_scan.SECRET_RULES
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 80% of their two-word shingles."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir), Similarity(shingle_words=2)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and report each document's removed word count and a hash of the rest."""
    deduplicated = remove_repeated_spans(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(col("text")).alias("kept_sha256")
    )


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into sequences of 4,096 tokens."""
    return plan_sequences(read_corpus_table(spark, data_dir))


def _build_span_report(detections: DataFrame, kinds: Iterable[str]) -> DataFrame:
    base_spans = col("base_spans")
    return detections.select(
        "doc_id",
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
