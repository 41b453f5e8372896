"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT [--resume]

Each stage is written to Parquet and read back by the next, so completed stages survive executor loss and
restarts. All stages accept empty input, and all but the last preserve the input columns.
The last stage returns the packing plan; the CLI also writes the token ids to `OUTPUT/sequences`.
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from opsloom.llm.corpus import read_corpus_table
from opsloom.llm.decontamination import drop_contaminated
from opsloom.llm.language_id import fit_language_classifier, filter_by_language
from opsloom.llm.near_duplicates import drop_near_duplicates
from opsloom.llm.packing import fill_plan, plan_sequences
from opsloom.llm.secret_samples import generate_labeled_tokens
from opsloom.llm.secret_scan import fit_randomness_model, redact_secrets
from opsloom.session import build_session, new_scratch_dir
from opsloom.sources.files import Folder

PLACEHOLDER = "<SECRET>"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a probability above 0.5 of being in one of the languages in the `lang` column.

    Texts that are null, empty or contain no letters are dropped. A null `lang` only excludes the row from
    training; if every `lang` is null, there are no known languages and all other texts are kept.
    Duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_language_classifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster that shares 80% of its five-word shingles.

    Duplicate rows are reduced to one. Null and empty texts are never clustered, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark.

    Each row is evaluated on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. All rows are kept, and null texts remain null.

    If an `n_chars` column exists, it is recomputed for texts that contain a placeholder.
    """
    redacted_df = redact_secrets(
        docs,
        fit_randomness_model(generate_labeled_tokens(docs)),
        placeholder=PLACEHOLDER,
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = when(col("text").contains(PLACEHOLDER), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences. A null or empty text is one EOS token."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", blank_out_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`. Each is kept in `<output_dir>/<its name>` for `read_stage`.

    A stage that is there already is an error, unless this is to `resume` a run on the same input: then it
    is taken as it is. What an unfinished stage left behind is never read.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    df = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        df = _materialize_stage(
            spark, f"{output_dir}/{name}", partial(stage_fn, spark, df, sf_dir), resume
        )
    return df


def write_sequences(
    spark: SparkSession, output_dir: str, *, resume: bool = False
) -> DataFrame:
    """Write the token ids of a completed run as the stage `<output_dir>/sequences`, one row per sequence."""
    docs, plan = (
        read_stage_output(spark, f"{output_dir}/{name}") for name, _ in STAGES[-2:]
    )
    return _materialize_stage(
        spark, f"{output_dir}/sequences", partial(fill_plan, plan, docs), resume
    )


def read_stage_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed stage from the Parquet directory under `path` that has a `_SUCCESS` marker."""
    attempt = _find_successful_attempt(spark, path)
    if not attempt:
        raise FileNotFoundError(f"there is no finished stage at {path}")
    return spark.read.parquet(f"{path}/{attempt}")


def _find_successful_attempt(spark: SparkSession, path: str) -> str | None:
    stage_dir = Folder(spark, path)
    return next(
        (name for name in stage_dir.names() if stage_dir.exists(f"{name}/_SUCCESS")),
        None,
    )


def _materialize_stage(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame], resume: bool
) -> DataFrame:
    if not _find_successful_attempt(spark, path):
        # Write each attempt to its own directory so that a failure needs no cleanup.
        writer = compute().write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{path}/rows-{uuid.uuid4().hex}")
    elif not resume:
        raise FileExistsError(
            f"{path} holds the result of an earlier run; resume that run or name a new folder"
        )
    return read_stage_output(spark, path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue a stopped run on the same tables",
    )
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.tables, arguments.output, resume=arguments.resume)
    write_sequences(session, arguments.output, resume=arguments.resume)
