"""Streaming intake: write an outbox notification and a ledger entry for each new email address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsloom.functions.text import render_template
from opsloom.operators.ranking import first_per_key
from opsloom.plans.intake.forms import ARRIVAL_ORDER, extract_form_fields
from opsloom.plans.intake.ledger import Ledger, mark_as_sent, rejection_reason
from opsloom.session import cached, run_in_parallel
from opsloom.sources.tables import MicroBatch, KeyedTable, Table
from opsloom.streaming.runner import await_termination, start_stream

# Notification message for the support team.
NOTIFICATION_TEMPLATE = """🆕 New Support Request!

👤 Name: {name}
📧 Email: {email}
🔧 Type: {request_type}
📝 Description: {description}
🚨 Priority: {priority}
🕐 Time: {sent_time}"""


class IntakeProcessor:
    """Manages the ledger, outbox and quarantine tables under one path. A separate system delivers the outbox."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self.ledger = Ledger(spark, f"{path}/ledger")
        self.outbox = KeyedTable(spark, f"{path}/outbox", ["email"])
        self.outbox.create("email string, row_id bigint, notice string")
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", ["row_id"])
        self.quarantine.create(
            "row_id bigint, polled_at timestamp, payload string, reason string"
        )
        self._waiting = Table(spark, f"{path}/waiting")

    def catch_up(self, form_rows: DataFrame) -> None:
        """Ingest the stream's entire backlog since the last run before writing any notifications for it.

        This makes the selected requests and their IDs independent of micro-batch boundaries.
        """
        if self.outbox.holds(self._announcement()):
            # The last run stopped after committing to the outbox. Finish it first so new files can't alter that batch.
            self.announce()
        await_termination(start_stream(form_rows, self.take_in, self._path))
        self.announce()

    def follow(self, form_rows: DataFrame) -> StreamingQuery:
        """Poll the stream after `catch_up`, notifying after each micro-batch. Each batch must include all new rows."""

        def process_batch(rows: DataFrame, batch: MicroBatch) -> None:
            self.take_in(rows, batch)
            self.announce()

        return start_stream(form_rows, process_batch, self._path, follow=True)

    def take_in(self, form_rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Quarantine invalid rows and stage the earliest valid row for each email."""
        with cached(
            extract_form_fields(form_rows).withColumn("reason", rejection_reason())
        ) as requests:
            first_requests = first_per_key(
                requests.where("reason IS NULL").drop("payload", "reason"),
                ["email"],
                ARRIVAL_ORDER,
            )
            rejected = (
                requests.where("reason IS NOT NULL")
                .select("row_id", "polled_at", "payload", "reason")
                .distinct()
            )
            run_in_parallel(
                form_rows.sparkSession,
                [
                    lambda: self._waiting.append(first_requests, batch),
                    lambda: self.quarantine.upsert(rejected, batch),
                ],
            )

    def announce(self) -> None:
        """Write a notification and a ledger row for the earliest staged request of each new email."""
        if not self._waiting.folders():
            return
        batch = self._announcement()
        new_requests = self.ledger.newcomers(self._waiting.read())
        self.outbox.upsert(
            new_requests.select(
                "email",
                "row_id",
                render_template(NOTIFICATION_TEMPLATE).alias("notice"),
            ),
            batch,
        )
        # Until the ledger insert commits, a retry produces the same new requests and notifications.
        self.ledger.insert(mark_as_sent(new_requests), batch)
        self._waiting.clear()

    def _announcement(self) -> MicroBatch:
        return MicroBatch("waiting", self._waiting.version())
