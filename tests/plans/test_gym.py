import json
from datetime import date

from opsloom.plans.gym import jobs
from opsloom.plans.gym.store import DocumentStore
from opsloom.sources.tables import Table
from tests.support import rows


def add(inputs, collection, documents, first_id=1):
    return inputs.add(
        "gym_docs",
        [
            (first_id + n, collection, json.dumps(body))
            for n, body in enumerate(documents)
        ],
    )


def test_load_preserves_raw_bodies_and_skips_existing_ids(spark, inputs, out):
    unsafe_name = "../Клієнти 1"
    body = '{ "age": "35", "part": 30.50, "gone": null, "age": 1e400 }'
    inputs.add(
        "gym_docs",
        [
            (1, unsafe_name, body),
            (2, "", "{}"),
            (3, "clients", "[{}]"),
            (4, "clients", None),
        ],
    )
    jobs.gym_load_documents(spark, inputs.dir, output_dir=out)
    inputs.add("gym_docs", [(5, unsafe_name, body)])

    assert rows(jobs.gym_load_documents(spark, inputs.dir, output_dir=out)) == [
        (1, unsafe_name, "loaded", 3),
        (2, "", "loaded", 0),
        (3, "clients", "rejected", None),
        (4, "clients", "rejected", None),
        (5, unsafe_name, "loaded", 3),
    ]
    store = DocumentStore(spark, f"{out}/documents")
    assert rows(store.collection(unsafe_name), "doc_id", "body") == [
        (1, body),
        (5, body),
    ]
    assert rows(store.quarantined(), "doc_id", "body") == [(3, "[{}]"), (4, None)]


def test_clients_over_30_matches_only_numeric_ages(spark, inputs):
    add(
        inputs,
        "clients",
        [
            {"age": 35},
            {"age": 30.0},
            {"age": 30.5},
            {"age": "35"},
            {"card": {"age": 40}},
        ],
    )
    add(inputs, "trainers", [{"age": 50}], first_id=9)
    assert rows(jobs.gym_clients_over_30(spark, inputs.dir), "doc_id") == [(1,), (3,)]


def test_update_one_changes_only_target_field_of_first_duplicate(spark, inputs, out):
    monthly_membership = {
        "client_id": 3,
        "type": "monthly",
        "note": None,
        "extras": {"pool": [True, "1"]},
    }
    documents = [
        {**monthly_membership, "client_id": "3"},
        monthly_membership,
        monthly_membership,
    ]
    result_df = jobs.gym_update_one(
        spark, add(inputs, "memberships", documents), output_dir=out
    )
    assert rows(result_df) == [
        (1, "monthly", 4, False),
        (2, "premium", 4, True),
        (3, "monthly", 4, False),
    ]
    stored_documents = [
        json.loads(body)
        for _, body in rows(Table(spark, f"{out}/memberships").read(), "doc_id", "body")
    ]
    assert stored_documents == [
        documents[0],
        {**monthly_membership, "type": "premium"},
        monthly_membership,
    ]


def test_delete_one_removes_only_first_duplicate(spark, inputs):
    add(
        inputs,
        "workouts",
        [
            {"difficulty": "Medium"},
            {"difficulty": "medium"},
            {"difficulty": "medium"},
            [],
        ],
    )
    assert rows(jobs.gym_delete_one(spark, inputs.dir), "doc_id") == [(1,), (3,)]


def test_field_profile_includes_empty_documents_in_denominator(spark, inputs):
    add(
        inputs,
        "c",
        [{"a": 1, "": None}, {"a": {"nested": 1}}, {"a": 2.5}, {}, "no document"],
    )
    assert rows(jobs.gym_field_profile(spark, inputs.dir)) == [
        ("c", "", "null", 1, 0.25),
        ("c", "a", "number", 2, 0.5),
        ("c", "a", "object", 1, 0.25),
    ]


def test_memberships_join_clients_on_whole_number_ids(spark, inputs):
    def make_membership(client_id, start_date, end_date):
        return {"client_id": client_id, "start_date": start_date, "end_date": end_date}

    add(
        inputs,
        "clients",
        [
            {"client_id": 1.0, "name": 5},
            {"client_id": 1, "name": "Later"},
            {"client_id": "2"},
        ],
    )
    memberships = [
        make_membership(1, "2024-04-01", "2024-04-01"),
        make_membership(1, "2024-01-01", "2024-06-30"),
        make_membership(1, "2024-02-30", "2024-12-31"),
        make_membership(2, "2024-01-01", "2024-12-31"),
        make_membership(1.5, "2024-01-01", "2024-12-31"),
    ]
    add(inputs, "memberships", memberships, first_id=11)
    assert rows(jobs.gym_active_members(spark, inputs.dir)) == [
        (1, None, 2, date(2024, 6, 30))
    ]
    assert rows(jobs.gym_dangling_memberships(spark, inputs.dir)) == [
        (14, 2, "unknown_client"),
        (15, None, "no_client_id"),
    ]


def test_find_one_returns_lowest_matching_id_or_no_row(spark, inputs):
    add(inputs, "clients", [{"age": 31}, {"age": 31}], first_id=20)
    add(
        inputs,
        "clients",
        [{"age": 30}, {"age": "35"}, None, [{"age": 40}], {"age": 30.5}],
    )
    add(inputs, "workouts", [{"difficulty": "Medium"}, {"age": 50}], first_id=-9)
    add(
        inputs,
        "memberships",
        [{"client_id": "3"}, {"client_id": 3.0}, {"client_id": 3}],
        first_id=30,
    )
    result_df = jobs.gym_find_one(spark, inputs.dir)
    assert rows(result_df, "collection_name", "doc_id") == [
        ("clients", 5),
        ("memberships", 31),
    ]
