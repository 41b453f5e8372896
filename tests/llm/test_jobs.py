"""Tests for the LLM jobs, run against the sample tables."""

import math

import duckdb
import pytest

from opsloom.llm import jobs
from opsloom.llm.corpus import read_corpus_table
from opsloom.plans.registry import load_expected_sql
from tests.support import rows


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        jobs.contamination_report,
        jobs.near_duplicate_groups,
        jobs.repeated_passage_report,
    ],
)
def test_job_output_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_expected_sql(job))
        actual = job(spark, data_dir)
        assert actual.columns == expected.columns
        assert rows(actual) == sorted(expected.fetchall())


def test_language_prediction_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = jobs.language_predictions(spark, data_dir).join(
        read_corpus_table(spark, data_dir), "doc_id"
    )
    is_correct = [
        lang == prediction
        for lang, prediction in rows(
            predictions_df.where("held_out"), "lang", "lang_pred"
        )
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) > 0


def test_held_out_perplexity_is_close_to_training_perplexity(spark, data_dir):
    scores_df = (
        jobs.language_model_scores(spark, data_dir)
        .groupBy("held_out")
        .sum("score", "n_subwords")
    )
    train_perplexity, held_out_perplexity = (
        10 ** (-score / n_subwords) for _, score, n_subwords in rows(scores_df)
    )
    assert held_out_perplexity < 1.15 * train_perplexity < 130


def test_sequence_plan_uses_at_most_one_extra_sequence(spark, data_dir):
    sequence_lengths = [
        n_tokens
        for _, n_tokens in rows(
            jobs.sequence_plan(spark, data_dir).groupBy("sequence_id").sum("length")
        )
    ]
    assert max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
