"""Tests for the corpus pipeline on injected documents and edge-case rows. All PII is synthetic."""

import pytest

import corpus_pipeline
from straintrace.llm import corpus, quality
from tests.llm.texts import DOCUMENT_SCHEMA, with_clashing_columns
from tests.support import assert_same_rows


def test_each_stage_handles_its_injected_document(spark, table, medium_dir, tmp_path):
    inputs = {
        name: corpus.read_table(spark, medium_dir, name)
        for name in ("labels", "benchmark")
    }
    docs = corpus.read_table(spark, medium_dir, "documents")
    high_quality_docs = docs.join(inputs["labels"], "doc_id").filter(
        "quality = 1 and n_chars > 3000"
    )
    samples = (
        high_quality_docs.filter("text not rlike '[0-9]'")
        .select("text")
        .distinct()
        .orderBy("text")
        .take(4)
    )
    clean_text, low_quality_text, leak_text, pii_text = (
        " ".join(reversed(row.text.split(" "))) for row in samples
    )
    injected_texts = {
        -6: clean_text,
        -5: clean_text,
        -4: clean_text.replace(" ", "  ", 5),
        -3: low_quality_text.upper().replace(" ", "!! "),
        -2: f"{leak_text} {inputs['benchmark'].first().text}",
        -1: f"{pii_text} write to someone@mail.example.org",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in injected_texts.items()
    ]
    inputs["documents"] = docs.union(table(rows, DOCUMENT_SCHEMA))
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in result if row.doc_id < 0} == {
        -6: clean_text,
        -1: f"{pii_text} write to [EMAIL]",
    }
    assert len(result) > 0.7 * docs.count()
    for row in result:
        assert row.round_trip and (row.n_chars, row.n_tokens) == (
            len(row.text),
            len(row.token_ids),
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, small_dir, odd_documents, name, stage
):
    docs = with_clashing_columns(odd_documents)
    result = stage(spark, docs, small_dir)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "tokens" or result.columns == docs.columns
    assert {row[: len(docs.columns)][5:] for row in result.collect()} == {
        docs.first()[5:]
    }
    assert not stage(spark, docs.filter("doc_id < 0"), small_dir).collect()


def test_stages_retain_expected_null_empty_and_duplicate_rows(spark, table, small_dir):
    sample_docs = corpus.read_table(spark, small_dir, "documents").filter(
        "text not rlike '[0-9@]'"
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        sample_docs = stage(spark, sample_docs, small_dir)
    clean_text = sample_docs.orderBy("doc_id").first().text
    rows = [(1, None), (2, ""), (3, clean_text), (3, clean_text), (4, clean_text)]
    docs = table(rows, "doc_id long, text string")
    expected_by_stage = {"quality": rows[2:], "near_duplicates": [rows[0], rows[2]]}
    if (
        quality.score_quality(docs, corpus.train_quality_model(spark, small_dir))
        .first()
        .score
        >= 0.5
    ):
        expected_by_stage["quality"] = rows
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir).select(*docs.columns)
        assert_same_rows(result, expected_by_stage.get(name, rows))


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_drop_stage(doc_id):
        return lambda spark, docs, sf_dir: docs.filter(docs.doc_id != doc_id)

    def failing_stage(spark, docs, sf_dir):
        raise ConnectionError

    def publish(first_stage, second_stage, resume):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        report = corpus_pipeline.publish(
            spark, str(tmp_path), str(tmp_path / "out"), resume
        )
        output_docs = corpus.read_table(spark, report.collect()[-1].folder, "documents")
        return [row[:4] for row in report.collect()], {
            row.doc_id for row in output_docs.collect()
        }

    spark.range(4, numPartitions=1).toDF("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_report = [("first", 4, 3, True), ("second", 3, 2, False)]
    # In the second iteration, the second stage's existing output is stale because the first stage was rerun.
    for dropped_id in (0, 1):
        with pytest.raises(ConnectionError):
            publish(make_drop_stage(dropped_id), failing_stage, resume=False)
        assert publish(failing_stage, make_drop_stage(3), resume=True) == (
            expected_report,
            {0, 1, 2} - {dropped_id},
        )
