import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    extra_columns_preserved,
    read_parquet_rows,
    with_extra_columns,
)
from tripflow.llm.queries import read_table

SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)
# A synthetic benchmark question.
QUESTION = "Which of these four docks is nearest to the old ferry landing on the river?"


def write_tables(data_dir, docs: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(docs, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, sample, tmp_path):
    words = [
        word
        for doc in read_parquet_rows(sample)
        if doc["lang"] == "en"
        for word in doc["text"].split()
        if word.isalpha()
    ]
    clean_texts = [" ".join(words[n::800]) for n in range(60)]
    texts = [f"Welcome to our site\n{text}" for text in clean_texts]
    texts += [
        None,
        "",
        "12 34",
        "Это совсем другой язык. " * 40,
        clean_texts[1],
        f"{clean_texts[2]} and more",
    ]
    texts += [f"{' '.join(words[70::800])} {QUESTION.upper()}", " ".join(words[::2])]
    docs = [
        dict(doc_id=n, text=text, lang="en" if n < 60 else None, source="site")
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, [*docs, docs[5]])

    docs_df = with_extra_columns(
        read_table(spark, data_dir, "documents"),
        "score",
        "n_lines",
        "kept",
        "contaminated",
    )
    remaining_ids = set(range(len(texts)))
    removed_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        result_df = spark.read.parquet(f"{data_dir}/{name}")
        assert result_df.dtypes == docs_df.dtypes and extra_columns_preserved(
            retained_rows := result_df.collect()
        )
        removed_ids_by_stage.append(
            remaining_ids - {row.doc_id for row in retained_rows}
        )
        docs_df = result_df
        remaining_ids = remaining_ids - removed_ids_by_stage[-1]
    assert removed_ids_by_stage == [{60, 61, 62, 63}, set(), {64, 65}, {66}]
    expected = [
        (n, text, len(text)) for n, text in [*enumerate(clean_texts), (67, texts[67])]
    ]
    assert (
        sorted((row.doc_id, row.text, row.n_chars) for row in retained_rows) == expected
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).filter("start = 0").collect()
    ) == sorted(remaining_ids)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []


def test_pipeline_resumes_after_last_completed_stage(
    spark, sample, tmp_path, monkeypatch
):
    docs = [
        {name: doc[name] for name in SCHEMA.names}
        for doc in read_parquet_rows(sample)[:40]
    ]
    data_dir = write_tables(tmp_path, docs)
    output_dir = str(tmp_path / "built [1]")
    stages = corpus_pipeline.STAGES

    def failing_stage(_spark, df, _data_dir):
        return df.filter("assert_true(doc_id is null, 'the stage broke off') is null")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], ("near_dedup", failing_stage)]
    )
    with pytest.raises(Exception, match="the stage broke off"):
        corpus_pipeline.run_pipeline(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    output_paths = corpus_pipeline.run_pipeline(spark, data_dir, output_dir)

    retained_rows, sequence_rows = (
        pq.read_table(output_paths[name]).to_pylist()
        for name in ("decontamination", "sequences")
    )
    assert {doc_id for row in sequence_rows for doc_id in row["doc_ids"]} == {
        row["doc_id"] for row in retained_rows
    }
    assert {len(row["ids"]) for row in sequence_rows} == {4 * 1024}
    assert corpus_pipeline.run_pipeline(spark, data_dir, output_dir) == output_paths
