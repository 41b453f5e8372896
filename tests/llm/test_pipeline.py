import pytest

import corpus_pipeline
from corpus_pipeline import read_stage_output
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, rows

BENCHMARK_ITEM = generate_text(30, "item")


def run(spark, tmp_path, records):
    docs = documents(spark, records).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (None, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        read_stage_output(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.columns == docs.columns for stage_df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    clean_records = [
        (n, generate_text(100, n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    dirty_records = [
        (100, clean_records[0][1] + " again", "aa"),
        (101, f"{generate_text(50, 101)} {BENCHMARK_ITEM}", "aa"),
        # Fake password, used only for this test.
        (102, f"{generate_text(50, 102)} password=made-up-1", "aa"),
    ]
    edge_cases = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] in (None, 9001, 9002, 9004, 9005, 9006, 9008)
    ]
    language_filtered_df, deduplicated_df, decontaminated_df, redacted_df, packed_df = (
        run(spark, tmp_path, clean_records + dirty_records + edge_cases)
    )

    def collect_ids(stage_df):
        return [doc_id for (doc_id,) in rows(stage_df, "doc_id")]

    assert collect_ids(language_filtered_df) == [
        None,
        *range(20),
        100,
        101,
        102,
        9004,
        9004,
        9005,
        9005,
        9006,
    ]
    assert collect_ids(deduplicated_df) == [
        None,
        *range(20),
        101,
        102,
        9004,
        9005,
        9005,
        9006,
    ]
    assert collect_ids(decontaminated_df) == [
        None,
        *range(20),
        102,
        9004,
        9005,
        9005,
        9006,
    ]
    assert (
        collect_ids(redacted_df)
        == collect_ids(packed_df.where("piece = 0"))
        == collect_ids(decontaminated_df)
    )
    redacted_text = f"{generate_text(50, 102)} <SECRET>"
    assert rows(redacted_df.exceptAll(decontaminated_df), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    corpus_pipeline.write_sequences(spark, f"{tmp_path}/out")
    sequence_lengths_df = read_stage_output(
        spark, f"{tmp_path}/out/sequences"
    ).selectExpr("sequence_id", "length(ids) div 4")
    assert rows(sequence_lengths_df) == rows(
        packed_df.groupBy("sequence_id").sum("length")
    )


def test_secret_redaction_preserves_columns_and_clean_rows(spark):
    docs = create_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(1, "clean", None), (2, "clean", 99), (3, None, 0)],
    )
    assert rows(corpus_pipeline.blank_out_secrets(spark, docs, "")) == rows(docs)
    assert corpus_pipeline.blank_out_secrets(
        spark, docs.drop("n_chars"), ""
    ).columns == ["doc_id", "text"]


def test_handles_empty_corpus(spark, tmp_path):
    assert [stage_df.count() for stage_df in run(spark, tmp_path, [])] == [0] * 5


def test_resume_reruns_only_failed_stage(spark, tmp_path, out, monkeypatch):
    def run_with_filters(first_filter, second_filter, **options):
        stages = [
            ("first", lambda spark, docs, sf_dir: docs.where(first_filter)),
            ("second", lambda spark, docs, sf_dir: docs.where(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), out, **options)

    documents(spark, [(n, "text") for n in range(4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(Exception, match="disk is full"):
        run_with_filters(
            "doc_id > 0", "if(doc_id = 3, raise_error('disk is full'), true)"
        )
    with pytest.raises(FileExistsError, match="earlier run"):
        run_with_filters("doc_id > 0", "doc_id < 3")
    assert rows(run_with_filters("false", "doc_id < 3", resume=True), "doc_id") == [
        (1,),
        (2,),
    ]


def test_resume_ignores_parquet_output_without_success_marker(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", lambda spark, docs, sf_dir: docs)]
    )
    spark.range(3).write.parquet(f"{tmp_path}/documents.parquet")
    incomplete_dir = tmp_path / "out/only/rows-0"
    spark.range(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(incomplete_dir))
    assert rows(corpus_pipeline.run(spark, str(tmp_path), out, resume=True)) == [
        (0,),
        (1,),
        (2,),
    ]
    (complete_dir,) = set(incomplete_dir.parent.iterdir()) - {incomplete_dir}
    assert (complete_dir / "_SUCCESS").exists() and incomplete_dir.exists()
