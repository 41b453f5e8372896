import numpy as np
import pytest

from opsloom.llm import language_id
from opsloom.llm.language_id import (
    LabeledExample,
    NgramCounter,
    FtrlParams,
    fit_ftrl,
    fit_language_classifier,
    fit_temperature,
    filter_by_language,
    predict_languages,
)
from tests.llm.support import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def classifier(spark):
    docs_per_language = {"aa": 900, "bb": 60, "cc": 8}
    labeled_records = [
        (n, generate_text(40, n, lang), lang)
        for lang, n_docs in docs_per_language.items()
        for n in range(n_docs)
    ]
    unusable_records = [(1, None, "zz"), (2, "123 !", "zz"), *EDGE_CASE_ROWS]
    return fit_language_classifier(
        documents(spark, labeled_records + unusable_records), sample_size=150
    )


def test_classifies_held_out_texts_including_rare_language(spark, classifier):
    records = [
        (n, generate_text(3 + n, f"new {n}", lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    mislabeled_df = documents(
        spark, [(doc_id, text.upper(), "aa") for doc_id, text, _ in records]
    )
    predictions = rows(predict_languages(mislabeled_df, classifier))
    assert classifier.languages == ["aa", "bb", "cc"]
    assert [lang for _, lang, _ in predictions] == [lang for _, _, lang in records]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_classification_uses_full_text(classifier):
    assert (
        classifier.classify(
            generate_text(20, 1, "aa") + " " + generate_text(60_000, 2, "bb")
        )[0]
        == "bb"
    )


def test_ignores_emails_and_urls_unless_text_has_no_other_content(classifier):
    assert classifier.classify(
        "schung thering@example.com https://example.com/thed"
    ) == classifier.classify("schung")
    assert classifier.classify("thering@example.com")[0] != "und"


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, classifier):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = rows(predict_languages(docs, classifier))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0.0) for n in (None, 9001, 9002, 9003, 9008)
    ]
    filtered_df = filter_by_language(
        docs.where("doc_id BETWEEN 9001 AND 9006"), classifier
    )
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [(9004,), (9004,), (9005,), (9005,), (9006,)]
    assert rows(filter_by_language(filtered_df, classifier, languages=["bb"])) == []


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "unlabelled")], ("und", 0.0)),
        ([(1, "a", "aa")], ("aa", 1.0)),
    ],
)
def test_handles_insufficient_training_data(spark, training, expected):
    model = fit_language_classifier(documents(spark, training))
    assert rows(predict_languages(documents(spark, [(5, "words")]), model)) == [
        (5, *expected)
    ]
    assert rows(predict_languages(documents(spark, []), model)) == []


def test_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    untrained_model = fit_language_classifier(docs)
    assert rows(filter_by_language(docs, untrained_model), "doc_id") == [(1,)]
    assert rows(filter_by_language(docs, untrained_model, languages=["aa"])) == []


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    count_ngrams = NgramCounter()
    text = generate_text(200, 1, "cc")
    expected = count_ngrams(text)
    monkeypatch.setattr(language_id, "_BLOCK_CHARS", 97)
    assert np.array_equal(count_ngrams(text), expected)


def test_l1_penalty_zeroes_uninformative_feature_weights():
    examples = [
        LabeledExample(
            n % 2, np.array([n % 2, 2 + n]), np.array([0.9, 0.1], np.float32)
        )
        for n in range(100)
    ]
    weights = fit_ftrl(examples, (102, 2), FtrlParams(l1=0.1))
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]
    assert not weights[2:].any()
    assert fit_ftrl(examples, (102, 2), FtrlParams(l1=0))[2:].all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
