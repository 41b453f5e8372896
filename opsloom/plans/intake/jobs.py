"""Jobs for the form_rows table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsloom.operators.rows import split_by
from opsloom.plans import defaults
from opsloom.plans.intake import classifier, forms, reports
from opsloom.plans.intake.desk import IntakeProcessor
from opsloom.plans.intake.ledger import Ledger, mark_as_sent, get_valid_requests
from opsloom.session import cached, checkpoint, new_scratch_dir, settings
from opsloom.sources.inputs import (
    MAX_BATCH_BYTES_CONF_KEY,
    read_table_stream,
    read_table,
)
from opsloom.sources.tables import ValidatedTable, replace_tables
from opsloom.streaming.runner import await_termination


def intake_stream_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest new form rows, deduplicating by email across all runs, and return the ledger.

    Writes `ledger`, `outbox` and `quarantine`. With `follow`, polls every minute until stopped.
    """
    return _run_intake(spark, data_dir, output_dir, follow).ledger.read()


def intake_stream_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest new form rows like `intake_stream_ledger`, and return the outbox with one notification per email."""
    return _run_intake(spark, data_dir, output_dir, follow).outbox.read()


def ledger_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    backlog_since: datetime = defaults.TWO_WEEKS_AGO,
    now: datetime = defaults.NOW,
) -> DataFrame:
    """Backfill the ledger from rows whose notifications were already sent, then merge in the unsent backlog.

    Rows polled before `backlog_since` are recorded as sent. Later rows are inserted only for new
    emails, as pending at `now`. Writes and returns `ledger`. Reruns are idempotent.
    """
    ledger = Ledger(spark, f"{output_dir or new_scratch_dir(spark)}/ledger")
    with cached(get_valid_requests(_rows(spark, data_dir))) as requests:
        notified, backlog = split_by(requests, col("polled_at") < backlog_since)
        ledger.merge(mark_as_sent(notified), now)
        ledger.merge(backlog, now)
    return ledger.read()


def form_typed_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    zone: str = forms.FORM_TIMEZONE,
) -> DataFrame:
    """Parse raw form rows into typed columns and flag those that fail validation.

    Writes `submissions`, where invalid rows are quarantined with their raw payload.
    """
    table = ValidatedTable(spark, f"{output_dir or new_scratch_dir(spark)}/submissions")
    return table.replace(
        forms.parse_submissions(_rows(spark, data_dir), zone), col("valid")
    ).drop("raw_payload")


def form_mark_existing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: datetime = defaults.TWO_WEEKS_AGO,
) -> DataFrame:
    """Flag whether the email of each row polled at or after `since` appeared before `since`.

    Writes each of these rows to either `known` or `new`.
    """
    flagged = checkpoint(forms.flag_known_emails(_rows(spark, data_dir), since))
    known, new = split_by(flagged, col("already_known"))
    stored = replace_tables(
        spark, output_dir or new_scratch_dir(spark), {"known": known, "new": new}
    )
    return stored["known"].unionByName(stored["new"])


def intake_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day, type and priority, including how many came from a new email."""
    return reports.aggregate_daily_volume(_rows(spark, data_dir))


def intake_suppressed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repeat requests suppressed by deduplication for each email, and how many were urgent."""
    return reports.count_suppressed_duplicates(_rows(spark, data_dir))


def request_type_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = defaults.ONE_WEEK_AGO,
) -> DataFrame:
    """Train a classifier on rows polled before `train_before` and predict the type of each later request."""
    training_rows, inference_rows = split_by(
        _rows(spark, data_dir), col("polled_at") < train_before
    )
    model = classifier.train_classifier(
        checkpoint(classifier.get_requests_with_description(training_rows))
    )
    return classifier.predict_request_types(
        model, classifier.get_requests_with_description(inference_rows)
    ).drop("description")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_rows")


def _run_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None, follow: bool
) -> IntakeProcessor:
    processor = IntakeProcessor(spark, output_dir or new_scratch_dir(spark))
    processor.catch_up(read_table_stream(spark, data_dir, "form_rows"))
    if follow:
        with settings(spark, {MAX_BATCH_BYTES_CONF_KEY: ""}, force=True):
            unthrottled_stream = read_table_stream(spark, data_dir, "form_rows")
        await_termination(processor.follow(unthrottled_stream))
    return processor
