"""Check query plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from opsloom.plans.registry import discover_jobs


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(name):
        discover_jobs()[name](spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "access_distinct_clients",
            "ts:timestamp,path:string,line:string",
            "EqualTo(path,",
        ),
        (
            "gym_clients_over_30",
            "doc_id:bigint,collection_name:string,body:string",
            "EqualTo(collection_name,",
        ),
        (
            "kv_values_as_of",
            "line_id:bigint,ts:timestamp,job:string,host:string,line:string",
            "LessThanOrEqual(ts,",
        ),
        (
            "log_search",
            "line_id:bigint,ts:timestamp,host:string,path:string,line:string",
            "StringStartsWith(path,",
        ),
        ("metric_quantiles", "ts:timestamp,metric:string,value:double", "In(metric,"),
    ],
)
def test_single_scan_uses_column_pruning_and_predicate_pushdown(
    plan_of, name, columns, pushed
):
    plan = plan_of(name)
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [columns]
    assert pushed in re.search("PushedFilters: .*", plan)[0]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ask_build_prompts", 0),
        ("gym_find_comparisons", 0),
        ("drift_property_changes", 1),
        ("probe_failure_streaks", 2),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "access_traffic_hourly",
        "firewall_connection_audit",
        "log_volume",
        "role_error_rates",
    ],
)
def test_raw_log_text_is_not_shuffled(plan_of, name):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", plan_of(name), re.MULTILINE
    )
    assert exchange_inputs
    assert not any(re.search(r"\bline#", columns) for columns in exchange_inputs)


@pytest.mark.parametrize(
    "name",
    ["ask_validate_requests", "gym_find_comparisons", "intake_suppressed_repeats"],
)
def test_json_is_parsed_once_per_row(plan_of, name):
    assert plan_of(name).count("parseJson") == 1
