import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from opsloom.plans import defaults
from opsloom.plans.intake import jobs
from opsloom.plans.intake.classifier import get_requests_with_description
from opsloom.plans.intake.desk import IntakeProcessor
from opsloom.plans.intake.forms import FORM_FIELDS, REQUEST_TYPES
from opsloom.plans.intake.ledger import Ledger
from opsloom.session import settings
from opsloom.sources.inputs import (
    MAX_BATCH_BYTES_CONF_KEY,
    read_table_stream,
    read_table,
)
from opsloom.sources.tables import ValidatedTable, Table
from tests.support import at, crashing, rows


# All senders and requests in these tests are synthetic.
def make_form_row(row_id, minute, email, **fields):
    default_fields = {
        "name": "Ira",
        "request_type": "Billing",
        "priority": "Low",
        "sent_time": "20.03.2024 2:00:00",
    }
    payload = {
        FORM_FIELDS[column]: value
        for column, value in {**default_fields, "email": email, **fields}.items()
    }
    return row_id, at(minute), json.dumps(payload)


def test_deduplicates_by_email_across_polls_and_restarts(spark, inputs, out):
    polls = [
        [
            make_form_row(1, 0, "a@example.com"),
            make_form_row(2, 0, "b@example.com", priority="x" * 51),
        ],
        [
            make_form_row(1, 0, "a@example.com"),
            make_form_row(5, 1, "b@example.com"),
            make_form_row(4, 1, "c@example.com"),
            make_form_row(3, 2, "b@example.com"),
        ],
        [
            make_form_row(6, 3, "A@example.com"),
            make_form_row(7, 3, "a@example.com"),
            make_form_row(2, 0, "b@example.com", priority="x" * 51),
            (8, at(3), "{"),
        ],
    ]
    for poll in polls:
        ledger_df = jobs.intake_stream_ledger(
            spark, inputs.add("form_rows", poll), output_dir=out
        )

    assert rows(ledger_df, "id", "email", "status", "created_at") == [
        (1, "a@example.com", "sent", at(0)),
        (2, "c@example.com", "sent", at(1)),
        (3, "b@example.com", "sent", at(1)),
        (4, "A@example.com", "sent", at(3)),
    ]
    processor = IntakeProcessor(spark, out)
    assert rows(processor.outbox.read(), "row_id") == [(1,), (4,), (5,), (6,)]
    assert rows(processor.quarantine.read(), "row_id", "reason") == [
        (2, "priority is too long"),
        (8, "no email"),
    ]


@pytest.mark.parametrize(
    ("batch_bytes", "crash_in"), [("", None), ("1", None), ("1", (Table, "clear"))]
)
def test_out_of_order_backlog_result_is_independent_of_batch_size(
    spark, inputs, out, batch_bytes, crash_in
):
    for row_id, email in [(3, "a"), (2, "b"), (1, "a")]:
        inputs.add("form_rows", [make_form_row(row_id, row_id, email)])
    with settings(spark, {MAX_BATCH_BYTES_CONF_KEY: batch_bytes}):
        if crash_in:
            with crashing(*crash_in):
                jobs.intake_stream_ledger(spark, inputs.dir, output_dir=out)
        ledger_df = jobs.intake_stream_ledger(spark, inputs.dir, output_dir=out)
    assert rows(ledger_df, "id", "email", "created_at") == [
        (1, "a", at(1)),
        (2, "b", at(2)),
    ]
    assert rows(IntakeProcessor(spark, out).outbox.read(), "email", "row_id") == [
        ("a", 1),
        ("b", 2),
    ]
    assert Table(spark, f"{out}/ledger").notes() == {"last_id": 2}


def test_crash_between_outbox_and_ledger_writes_does_not_duplicate_notifications(
    spark, inputs, out
):
    inputs.add(
        "form_rows",
        [make_form_row(1, 0, "a@example.com", name="O'Neil {email}", priority=3)],
    )
    with crashing(Ledger, "insert"):
        jobs.intake_stream_notices(spark, inputs.dir, output_dir=out)
    processor = IntakeProcessor(spark, out)
    outbox_dirs_before = processor.outbox.folders()

    [(_, _, notification)] = rows(
        jobs.intake_stream_notices(spark, inputs.dir, output_dir=out)
    )

    assert processor.outbox.folders() == outbox_dirs_before
    assert rows(processor.ledger.read(), "id", "email") == [(1, "a@example.com")]
    assert notification.split("\n")[2:7] == [
        "👤 Name: O'Neil {email}",
        "📧 Email: a@example.com",
        "🔧 Type: Billing",
        "📝 Description: ",
        "🚨 Priority: ",
    ]


def test_follow_mode_query_stays_active_after_first_batch(spark, inputs, out):
    processor = IntakeProcessor(spark, out)
    inputs.add("form_rows", [make_form_row(1, 0, "a@example.com")])
    query = processor.follow(read_table_stream(spark, inputs.dir, "form_rows"))
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        assert query.isActive
        assert processor.ledger.read().count() == 1
    finally:
        query.stop()


def test_backfill_assigns_defaults_and_sequential_ids_and_is_idempotent(
    spark, inputs, out
):
    inputs.add(
        "form_rows",
        [
            make_form_row(9, 0, "a@example.com"),
            make_form_row(1, 5, "a@example.com"),
            make_form_row(2, 5, "b@example.com", name=None),
        ],
    )
    expected = [
        ("a@example.com", 1, "Ira", "Billing", "Low", "sent", at(0)),
        ("b@example.com", 2, None, "Billing", "Low", "pending", at(60)),
    ]
    for now in (at(60), at(120)):
        ledger_df = jobs.ledger_backfill_merge(
            spark, inputs.dir, output_dir=out, backlog_since=at(5), now=now
        )
        assert rows(ledger_df) == expected


def test_invalid_submissions_are_quarantined_with_their_payload(spark, inputs, out):
    invalid_rows = [
        make_form_row(2, 0, ""),
        make_form_row(3, 0, "e", priority="low"),
        make_form_row(4, 0, "e", sent_time="yesterday"),
        (5, at(), None),
    ]
    jobs.form_typed_submissions(
        spark,
        inputs.add(
            "form_rows", [make_form_row(1, 0, " "), *invalid_rows, *invalid_rows]
        ),
        output_dir=out,
    )
    table = ValidatedTable(spark, f"{out}/submissions")
    assert rows(table.accepted(), "row_id", "submitted_at", "description") == [
        (1, at(0), None)
    ]
    assert rows(table.quarantined(), "row_id", "raw_payload") == [
        (row_id, payload) for row_id, _, payload in invalid_rows
    ]


def test_duplicates_within_incoming_rows_are_not_marked_as_existing(spark, inputs, out):
    inputs.add(
        "form_rows",
        [
            make_form_row(1, 0, "a"),
            make_form_row(2, 0, ""),
            make_form_row(3, 5, "a"),
            make_form_row(4, 5, "b"),
            make_form_row(5, 6, "b"),
            make_form_row(6, 6, ""),
        ],
    )
    jobs.form_mark_existing(spark, inputs.dir, output_dir=out, since=at(5))
    assert rows(Table(spark, f"{out}/known").read(), "row_id") == [(3,)]
    assert rows(Table(spark, f"{out}/new").read(), "row_id", "email") == [
        (4, "b"),
        (5, "b"),
        (6, None),
    ]


def test_suppressed_count_excludes_the_notified_request(spark, inputs):
    high_priority_rows = [
        make_form_row(row_id, minute, "a", priority="High")
        for row_id, minute in [(7, 0), (7, 0), (1, 1)]
    ]
    inputs.add(
        "form_rows",
        [
            *high_priority_rows,
            make_form_row(2, 2, "a"),
            make_form_row(3, 0, "b"),
            make_form_row(3, 0, "b"),
        ],
    )
    assert rows(jobs.intake_suppressed_repeats(spark, inputs.dir)) == [
        ("a", 7, 2, 1, at(2))
    ]


def test_classifier_beats_majority_class_baseline_on_holdout_rows(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    train_df = read_table(spark, data_dir, "form_rows").where(
        col("polled_at") < defaults.ONE_WEEK_AGO
    )
    [((majority_class,), _)] = Counter(
        rows(get_requests_with_description(train_df).dropna(), "stated_type")
    ).most_common(1)
    holdout_rows = rows(
        jobs.request_type_classifier(spark, data_dir).dropna(subset="stated_type")
    )
    accuracy = sum(stated == predicted for _, stated, predicted in holdout_rows) / len(
        holdout_rows
    )
    baseline_accuracy = sum(
        stated == majority_class for _, stated, _ in holdout_rows
    ) / len(holdout_rows)
    assert accuracy > baseline_accuracy + 0.25


def test_classifier_uses_only_description_and_always_predicts_once_trained(
    spark, inputs
):
    train_rows = [
        make_form_row(1, 0, "a", description="refund invoice"),
        make_form_row(
            2, 0, "a", description="сторінка зависає", request_type="Technical Issue"
        ),
    ]
    holdout_rows = [
        make_form_row(
            3, 9, "a", description="Сторінка ЗАВИСАЄ!", request_type="Feature Request"
        ),
        make_form_row(4, 9, "a", description="未知 🙂", request_type="other"),
        make_form_row(5, 9, "a", description="?"),
        make_form_row(6, 9, "a", description=""),
    ]
    inputs.add("form_rows", train_rows + holdout_rows)
    predictions = rows(
        jobs.request_type_classifier(spark, inputs.dir, train_before=at(5))
    )
    assert predictions[0] == (3, "Feature Request", "Technical Issue")
    assert [
        (row_id, stated, predicted in REQUEST_TYPES)
        for row_id, stated, predicted in predictions[1:]
    ] == [
        (4, None, True),
        (5, "Billing", True),
    ]
    untrained_df = jobs.request_type_classifier(spark, inputs.dir, train_before=at(0))
    assert rows(untrained_df, "predicted_type") == [(None,)] * 5


def test_daily_volume_counts_email_as_new_on_day_of_first_valid_row(spark, inputs):
    second_day_rows = [
        make_form_row(1, 0, "a"),
        make_form_row(1, 0, "a"),
        make_form_row(2, 0, "A"),
        make_form_row(3, 0, "b", priority=None),
        make_form_row(4, 0, "b"),
    ]
    inputs.add(
        "form_rows",
        [
            *second_day_rows,
            make_form_row(9, -1, "a"),
            make_form_row(8, -1, "A", name="x" * 256),
            make_form_row(7, -1, ""),
        ],
    )
    assert rows(jobs.intake_daily_volume(spark, inputs.dir)) == [
        (at(-1).date(), "Billing", "Low", 1, 1),
        (at(0).date(), "Billing", None, 1, 1),
        (at(0).date(), "Billing", "Low", 3, 1),
    ]
