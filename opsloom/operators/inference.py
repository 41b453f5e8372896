"""Batch LLM inference with one model call per DataFrame row."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Pickle this module's task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Prompt(NamedTuple):
    """A single-turn request to a model."""

    system_text: str | None
    user_text: str
    max_tokens: int | None


# Takes a prompt and a timeout in seconds, and returns the response. A non-`str` response is treated as an error.
Client = Callable[[Prompt, float], object]


@dataclass(frozen=True)
class ModelConfig:
    """Connection and concurrency settings for a model.

    `connect` runs once per task, so the client itself need not be picklable. At most
    `tasks * calls_per_task` requests are in flight at once; `tasks` defaults to one per core.
    """

    connect: Callable[[], Client]
    timeout_s: float = 60.0
    tasks: int | None = None
    calls_per_task: int = 1
    # Results are committed after about this many sequential calls, which bounds the work repeated after a crash.
    calls_per_commit: int = 2000

    def task_count(self, spark: SparkSession) -> int:
        """Return the number of Spark tasks that call the model."""
        return self.tasks or spark.sparkContext.defaultParallelism


def call_model(prompts: DataFrame, model: ModelConfig) -> DataFrame:
    """Call the model for each row, replacing the `Prompt` columns with `answer` and `error`.

    Each call sets exactly one of the two. Rows with a null `user_text` pass through without a call, and
    a failed call does not affect other rows. Every evaluation of the result calls the model again, so
    materialize it before use.
    """
    passthrough_fields = [
        field for field in prompts.schema if field.name not in Prompt._fields
    ]
    schema = StructType(
        [
            *passthrough_fields,
            StructField("answer", StringType()),
            StructField("error", StringType()),
        ]
    )
    repartitioned = prompts.repartition(model.task_count(prompts.sparkSession))
    return repartitioned.mapInArrow(partial(_call_model_on_batches, model), schema)


def _call_model_on_batches(
    model: ModelConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    send_prompt = partial(_call_client, model.connect(), model.timeout_s)
    with ThreadPoolExecutor(model.calls_per_task) as pool:
        map_fn = pool.map if model.calls_per_task > 1 else map
        for batch in batches:
            results = list(
                map_fn(
                    send_prompt,
                    map(Prompt, *(batch[name].to_pylist() for name in Prompt._fields)),
                )
            )
            yield (
                batch.drop_columns(list(Prompt._fields))
                .append_column(
                    "answer", pa.array([answer for answer, _ in results], pa.string())
                )
                .append_column(
                    "error", pa.array([error for _, error in results], pa.string())
                )
            )


def _call_client(
    client: Client, timeout_s: float, prompt: Prompt
) -> tuple[str | None, str | None]:
    if prompt.user_text is None:
        return None, None
    try:
        response = client(prompt, timeout_s)
    except Exception as error:
        return None, _replace_lone_surrogates(f"{type(error).__name__}: {error}")
    return (
        (_replace_lone_surrogates(response), None)
        if isinstance(response, str)
        else (None, "the reply is not text")
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which can appear in a truncated response and cannot be encoded as UTF-8."""
    return text.encode(errors="replace").decode()
