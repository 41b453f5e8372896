"""Generate answers and persist them so that no request is billed twice."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from opsloom.operators.inference import ModelConfig, call_model
from opsloom.plans.questions.clients import HostedClient, LocalClient
from opsloom.plans.questions.prompts import PromptStyle, prompt_columns
from opsloom.plans.questions.validation import validate_requests
from opsloom.session import new_scratch_dir
from opsloom.sources.tables import MicroBatch, KeyedTable, Table

ANSWER_SCHEMA = """
    request_id bigint, received_at timestamp, status string, question string, answer string, error string"""

MODEL_CONF_PREFIX = "spark.opsloom.model"

# Maps each provider to its client class and prompt style.
PROVIDERS = {"hosted": (HostedClient, "chat"), "local": (LocalClient, "plain")}


def answer_questions(
    requests: DataFrame, model: ModelConfig, style: PromptStyle
) -> DataFrame:
    """Call the model and mark each request answered, failed or rejected. Rejected requests are never sent."""
    prompts = validate_requests(requests).select(
        "*", *prompt_columns(col("question"), style)
    )
    return call_model(prompts, model).selectExpr(
        "request_id",
        "received_at",
        "CASE WHEN verdict != 'valid' THEN 'rejected' WHEN answer IS NULL THEN 'failed' ELSE 'answered' END status",
        "question",
        "answer",
        "if(verdict != 'valid', verdict, error) AS error",
    )


class AnswerTable:
    """Table of the latest result for each request, populated by a single model."""

    def __init__(
        self, spark: SparkSession, path: str, model: ModelConfig, style: PromptStyle
    ):
        self.path = path
        self._model = model
        self._style = style
        self._table = KeyedTable(spark, path, ["request_id"])
        self._table.create(ANSWER_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per request."""
        return self._table.read()

    def add(self, requests: DataFrame, batch: MicroBatch | None = None) -> None:
        """Answer new requests and upsert the results in chunks. A replayed batch skips committed chunks."""
        spark, model = requests.sparkSession, self._model
        num_chunks = math.ceil(
            requests.count()
            / (model.task_count(spark) * model.calls_per_task * model.calls_per_commit)
        )
        pending = requests.withColumn(
            "chunk", pmod(F.hash("request_id"), lit(max(num_chunks, 1)))
        )
        if num_chunks > 1:
            pending = Table(
                spark, new_scratch_dir(spark), partition_by=["chunk"]
            ).replace(pending)
        for chunk_id in range(num_chunks):
            answers = answer_questions(
                pending.where(col("chunk") == chunk_id), model, self._style
            )
            self._table.upsert(
                answers,
                batch and MicroBatch(f"{batch.stream_id}/{chunk_id}", batch.number),
            )

    def fill(self, requests: DataFrame) -> None:
        """Process the requests that have no stored result or whose previous call failed."""
        self.add(
            requests.join(
                self.read().where("status != 'failed'"), "request_id", "left_anti"
            )
        )


def get_configured_model(spark: SparkSession) -> tuple[ModelConfig, PromptStyle] | None:
    """Return the model and prompt style configured by `provider`, `url` and `name` under `spark.opsloom.model`, if any.

    `timeoutSeconds`, `tasks`, `callsPerTask` and `callsPerCommit` are optional. There is no default
    provider, so a missing or misspelt setting cannot send questions to an unintended service.
    """

    def get_conf(key: str) -> str | None:
        return spark.conf.get(f"{MODEL_CONF_PREFIX}.{key}", None)

    provider = get_conf("provider")
    url = get_conf("url")
    model_name = get_conf("name")
    if provider is None:
        return None
    if provider not in PROVIDERS or not url or not model_name:
        raise ValueError(
            f"{MODEL_CONF_PREFIX} needs a url, a name and one of the providers {', '.join(PROVIDERS)}"
        )
    client_cls, style = PROVIDERS[provider]
    model = ModelConfig(
        partial(client_cls, url.rstrip("/"), model_name),
        timeout_s=float(get_conf("timeoutSeconds") or ModelConfig.timeout_s),
        tasks=int(get_conf("tasks") or 0) or None,
        calls_per_task=int(get_conf("callsPerTask") or ModelConfig.calls_per_task),
        calls_per_commit=int(
            get_conf("callsPerCommit") or ModelConfig.calls_per_commit
        ),
    )
    return model, style
