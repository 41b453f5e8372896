import io
import json
import urllib.error
import urllib.request
from collections import Counter
from functools import partial

import pytest
from pyspark import TaskContext

from opsloom.operators.inference import ModelConfig, Prompt
from opsloom.plans.questions import clients, jobs
from opsloom.plans.questions.answers import PROVIDERS, get_configured_model
from opsloom.plans.questions.prompts import CHAT_SYSTEM_PROMPT, PLAIN_PROMPT_PREFIX
from opsloom.session import settings
from opsloom.sources.tables import KeyedTable, read_output
from tests.support import at, crashing, rows


# All questions, responses and API keys in these tests are synthetic.
def add_ask_requests(inputs, bodies, first_id=1):
    return inputs.add(
        "ask_requests",
        [(first_id + n, at(-n), json.dumps(body)) for n, body in enumerate(bodies)],
    )


def make_echo_model(**options):
    """Return a stub model that echoes its input, but raises on "crash" and returns a non-text response on "draw"."""

    def client(prompt, timeout_s):
        if "crash" in prompt.user_text:
            raise OSError("cut off at \ud83d")
        return (
            {"type": "image"}
            if "draw" in prompt.user_text
            else json.dumps([*prompt, timeout_s])
        )

    return ModelConfig(lambda: client, **options)


def test_validation_reports_first_failing_check(spark, inputs):
    cases = [
        ({"question": " "}, "valid"),
        ({"question": "5"}, "valid"),
        ([{"question": "x"}], "not_an_object"),
        ({"question": "", "extra": None}, "unknown_field"),
        ({"Question": "x"}, "unknown_field"),
        ({}, "missing"),
        ({"question": None}, "missing"),
        ({"question": 5}, "not_a_string"),
        ({"question": ""}, "empty"),
    ]
    actual = rows(
        jobs.ask_validate_requests(
            spark, add_ask_requests(inputs, [body for body, _ in cases])
        )
    )
    assert [row[1:] for row in actual] == [
        (status, body["question"] if status == "valid" else None)
        for body, status in cases
    ]


def test_frequent_questions_ignore_case_and_whitespace_but_not_punctuation(
    spark, inputs
):
    add_ask_requests(
        inputs,
        [
            {"question": text}
            for text in [
                "why",
                " ",
                "\t",
                " ",
                "Де  замовлення?",
                "де\nЗАМОВЛЕННЯ? ",
                "why?",
            ]
        ],
    )
    assert rows(jobs.ask_frequent_questions(spark, inputs.dir, top=2)) == [
        ("why", 2, 1, 1),
        ("де замовлення?", 1, 2, 5),
    ]


def test_failures_are_isolated_per_row_and_only_failed_rows_are_retried(
    spark, inputs, out
):
    add_ask_requests(
        inputs,
        [
            {"question": "hello"},
            {"question": "crash"},
            {"question": "draw"},
            {"question": 5},
        ],
    )
    first_run_df = jobs.ask_answer_batch(
        spark,
        inputs.dir,
        output_dir=out,
        model=make_echo_model(tasks=2, calls_per_task=4),
    )
    echoed = json.dumps([CHAT_SYSTEM_PROMPT, "hello", 1024, 60.0])
    assert rows(first_run_df) == [
        (1, "answered", "hello", echoed, None),
        (2, "failed", "crash", None, "OSError: cut off at ?"),
        (3, "failed", "draw", None, "the reply is not text"),
        (4, "rejected", None, None, "not_a_string"),
    ]
    second_run_df = jobs.ask_answer_batch(
        spark, inputs.dir, output_dir=out, model=ModelConfig(lambda: lambda *_: "")
    )
    assert [answer for _, answer in rows(second_run_df, "request_id", "answer")] == [
        echoed,
        "",
        "",
        None,
    ]


def test_prompts_contain_each_valid_question_verbatim(spark, inputs):
    question = ' {x} %s "é"\n'
    add_ask_requests(
        inputs, [{"question": question}, {"question": question}, {"question": ""}, None]
    )
    assert rows(jobs.ask_build_prompts(spark, inputs.dir)) == [
        (request_id, *prompt)
        for request_id in (1, 2)
        for prompt in [
            ("chat", CHAT_SYSTEM_PROMPT, question, 1024),
            ("plain", None, PLAIN_PROMPT_PREFIX + question, None),
        ]
    ]


def test_single_input_file_is_repartitioned_across_all_cores(spark, inputs):
    cores = spark.sparkContext.defaultParallelism
    partition_id_model = ModelConfig(
        lambda: lambda *_: str(TaskContext.get().partitionId())
    )
    answers_df = jobs.ask_answer_batch(
        spark,
        add_ask_requests(inputs, [{"question": "x"}] * 2 * cores),
        model=partition_id_model,
    )
    assert len(set(rows(answers_df, "answer"))) == cores


@pytest.mark.parametrize("job", [jobs.ask_answer_batch, jobs.ask_answer_stream])
def test_crash_loses_only_uncommitted_chunk(spark, inputs, out, job):
    def run_job(response):
        model = ModelConfig(lambda: lambda *_: response, tasks=1, calls_per_commit=10)
        return Counter(
            answer
            for (answer,) in rows(
                job(spark, inputs.dir, output_dir=out, model=model), "answer"
            )
        )

    add_ask_requests(inputs, [{"question": "x"}] * 30)
    with crashing(KeyedTable, "upsert", after=2):
        run_job("first")
    committed_count = read_output(spark, f"{out}/answers").count()
    assert 10 < committed_count < 30
    assert run_job("second") == {
        "first": committed_count,
        "second": 30 - committed_count,
    }


def test_stream_processes_each_request_once_including_late_arrivals(spark, inputs, out):
    jobs.ask_answer_stream(
        spark,
        add_ask_requests(inputs, [{"question": "crash"}]),
        output_dir=out,
        model=make_echo_model(),
    )
    add_ask_requests(inputs, [None, {"question": "late"}], first_id=2)
    assert rows(
        jobs.ask_answer_stream(
            spark, inputs.dir, output_dir=out, model=make_echo_model()
        )
    ) == [
        (1, at(0), "failed", None),
        (2, at(0), "rejected", None),
        (
            3,
            at(-1),
            "answered",
            json.dumps([None, PLAIN_PROMPT_PREFIX + "late", None, 60.0]),
        ),
    ]


def test_dry_run_answers_are_not_reused_by_real_run(spark, inputs, out):
    add_ask_requests(inputs, [{"question": "x" * 2000}, {"question": "x" * 2001}])
    assert rows(jobs.ask_answer_batch(spark, inputs.dir, output_dir=out), "status") == [
        ("answered",),
        ("failed",),
    ]
    real_run_df = jobs.ask_answer_batch(
        spark, inputs.dir, output_dir=out, model=ModelConfig(lambda: lambda *_: "real")
    )
    assert rows(real_run_df, "answer") == [("real",), ("real",)]


def test_requests_fail_without_configured_model(spark, inputs):
    [(status, error)] = rows(
        jobs.ask_model_answers(
            spark, add_ask_requests(inputs, [{"question": "hello"}])
        ),
        "status",
        "error",
    )
    assert status == "failed"
    assert "no model is configured" in error


@pytest.fixture
def service(monkeypatch):
    """Mock urlopen to record requests and return the queued responses or raise the queued HTTP errors, in order."""
    requests, responses = [], []

    def urlopen(request, timeout):
        requests.append((request, timeout))
        response = responses.pop(0)
        if isinstance(response, int):
            raise urllib.error.HTTPError(
                request.full_url, response, "refused", {}, None
            )
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(clients, "RETRY_PAUSES", (0, 0))
    monkeypatch.setenv("OPSLOOM_MODEL_API_KEY", "made-up-key")
    return requests, responses


def connect(spark, provider):
    model_conf = {"provider": provider, "url": "http://model.invalid/", "name": "small"}
    with settings(
        spark,
        {f"spark.opsloom.model.{key}": value for key, value in model_conf.items()},
    ):
        model, style = get_configured_model(spark)
    return model.connect(), style


def test_hosted_client_sends_chat_request_and_extracts_only_text(spark, service):
    requests, responses = service
    responses += [
        429,
        {"content": [{"type": "text", "text": "hi"}]},
        {"content": [{"type": "image"}]},
    ]
    client, style = connect(spark, "hosted")
    prompt = Prompt("be brief", "hello", 1024)
    assert (style, client(prompt, 5), client(prompt, 5)) == (
        "chat",
        "hi",
        {"type": "image"},
    )
    request, timeout = requests[0]
    assert (request.full_url, request.get_header("X-api-key"), timeout) == (
        "http://model.invalid/v1/messages",
        "made-up-key",
        5,
    )
    assert json.loads(request.data) == {
        "model": "small",
        "max_tokens": 1024,
        "system": "be brief",
        "messages": [{"role": "user", "content": "hello"}],
    }


def test_local_client_sends_plain_prompt(spark, service):
    requests, responses = service
    responses.append({"response": "hi"})
    client, style = connect(spark, "local")
    assert (style, client(Prompt(None, "hello", None), 60)) == ("plain", "hi")
    assert json.loads(requests[0][0].data) == {
        "model": "small",
        "prompt": "hello",
        "stream": False,
    }


@pytest.mark.parametrize("codes", [[400], [500, 503, 500]])
def test_bad_request_is_not_retried_and_server_error_retries_are_limited(
    spark, service, codes
):
    requests, responses = service
    responses += codes
    with pytest.raises(urllib.error.HTTPError):
        connect(spark, "local")[0](Prompt(None, "hello", None), 60)
    assert len(requests) == len(codes)


def test_configured_provider_is_called_from_spark_tasks(spark, inputs, monkeypatch):
    def transport(request, timeout):
        """Stub the HTTP call inside Spark tasks."""
        return io.BytesIO(
            json.dumps(
                {"response": f"{request.full_url} {timeout} {request.data.decode()}"}
            ).encode()
        )

    monkeypatch.setitem(
        PROVIDERS, "local", (partial(clients.LocalClient, transport=transport), "plain")
    )
    model_conf = {
        "provider": "local",
        "url": "http://model.invalid",
        "name": "small",
        "timeoutSeconds": "5",
    }
    with settings(
        spark,
        {f"spark.opsloom.model.{key}": value for key, value in model_conf.items()},
    ):
        answers_df = jobs.ask_model_answers(
            spark, add_ask_requests(inputs, [{"question": "hello"}])
        )
    payload = json.dumps(
        {"model": "small", "prompt": PLAIN_PROMPT_PREFIX + "hello", "stream": False}
    )
    assert rows(answers_df, "status", "answer") == [
        ("answered", f"http://model.invalid/api/generate 5.0 {payload}")
    ]


def test_unknown_provider_raises(spark):
    with pytest.raises(ValueError, match="hosted, local"):
        connect(spark, "locla")
