"""Jobs for the ask_requests table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from opsloom.operators.inference import ModelConfig
from opsloom.plans.questions.answers import (
    MODEL_CONF_PREFIX,
    AnswerTable,
    get_configured_model,
)
from opsloom.plans.questions.clients import DryRunClient, UnavailableClient
from opsloom.plans.questions.prompts import PromptStyle, build_prompts
from opsloom.plans.questions.validation import (
    find_frequent_questions,
    validate_requests,
)
from opsloom.session import new_scratch_dir
from opsloom.sources.inputs import read_table_stream, read_table
from opsloom.streaming.runner import await_termination, start_stream

log = logging.getLogger(__name__)


def ask_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request body and report the rejection reason for invalid ones."""
    return validate_requests(_read_requests(spark, data_dir)).select(
        "request_id", "verdict", "question"
    )


def ask_build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat and plain prompts for every valid question."""
    return build_prompts(
        validate_requests(_read_requests(spark, data_dir)).where("verdict = 'valid'")
    )


def ask_frequent_questions(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Find the most frequently asked questions, whose answers are worth caching."""
    return find_frequent_questions(_read_requests(spark, data_dir), top)


def ask_answer_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: ModelConfig | None = None,
    style: PromptStyle = "chat",
) -> DataFrame:
    """Answer every valid question with `model`, falling back to the configured model.

    Writes and returns `answers`, including failures. A rerun retries only the failed requests.
    If no model is passed or configured, performs a dry run and writes to `dry_run_answers`.
    """
    answer_table = _create_answer_table(
        spark,
        output_dir or new_scratch_dir(spark),
        model,
        style,
        ModelConfig(DryRunClient),
    )
    answer_table.fill(_read_requests(spark, data_dir))
    return answer_table.read().drop("received_at")


def ask_answer_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: ModelConfig | None = None,
    style: PromptStyle = "plain",
    follow: bool = False,
) -> DataFrame:
    """Answer questions as they arrive with `model`, falling back to the configured model.

    Writes and returns `answers`. A timeout fails only the affected row. If no model is passed
    or configured, performs a dry run and writes to `dry_run_answers`.
    """
    dry_run_model = ModelConfig(partial(DryRunClient, times_out=True))
    answer_table = _create_answer_table(
        spark, output_dir or new_scratch_dir(spark), model, style, dry_run_model
    )
    requests = read_table_stream(spark, data_dir, "ask_requests")
    await_termination(
        start_stream(requests, answer_table.add, answer_table.path, follow=follow)
    )
    return answer_table.read().select("request_id", "received_at", "status", "answer")


def ask_model_answers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Answer every valid question with the hosted or local model configured under `spark.opsloom.model`.

    Never falls back to a dry run. If no model is configured, nothing is sent and the questions are
    stored as failed so that a rerun retries them.
    """
    model = None
    if get_configured_model(spark) is None:
        reason = f"no model is configured under {MODEL_CONF_PREFIX}"
        log.warning("Every question will be stored as failed: %s", reason)
        model = ModelConfig(partial(UnavailableClient, reason))
    return ask_answer_batch(spark, data_dir, output_dir=output_dir, model=model)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ask_requests")


def _create_answer_table(
    spark: SparkSession,
    output_dir: str,
    model: ModelConfig | None,
    style: PromptStyle,
    dry_run_model: ModelConfig,
) -> AnswerTable:
    model_and_style = (model, style) if model else get_configured_model(spark)
    if model_and_style:
        return AnswerTable(spark, f"{output_dir}/answers", *model_and_style)
    return AnswerTable(spark, f"{output_dir}/dry_run_answers", dry_run_model, style)
