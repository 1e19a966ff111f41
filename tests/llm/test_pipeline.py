"""End-to-end tests for the corpus pipeline. The credential in the test data is fake."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, records, to_tuples, write_rows

BENCHMARK_ITEM = generate_text(25, 900)
HIGH_QUALITY_DOCS = [(n, generate_text(60 + 5 * n, n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(60 + 9 * n, 100 + n).replace(" ", "### "))
    for n in range(20)
]
DUPLICATE_DOCS = [
    (200, HIGH_QUALITY_DOCS[30][1]),
    (201, HIGH_QUALITY_DOCS[30][1].replace(" ", "\t", 1)),
    HIGH_QUALITY_DOCS[5],
    (None, HIGH_QUALITY_DOCS[6][1]),
]
CONTAMINATED_DOC = (
    300,
    generate_text(90, 300) + BENCHMARK_ITEM + generate_text(30, 301),
)
DOC_WITH_SECRET = (400, generate_text(200, 400) + "password: made-up-secret")
BLANK_DOCS = [(500, None), (501, "")]


def write_inputs(spark, data_dir, rows, labels, items):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    write_rows(data_dir / "labels.parquet", "doc_id bigint, quality int", labels)
    write_rows(data_dir / "benchmark.parquet", "item_id bigint, text string", items)
    return docs


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, encode, monkeypatch
):
    labels = [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS + BLANK_DOCS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS
    ]
    rows = [
        *HIGH_QUALITY_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        DOC_WITH_SECRET,
        *BLANK_DOCS,
    ]
    docs = write_inputs(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])
    output_dir = f"{tmp_path}/out"
    stages = corpus_pipeline.STAGES

    def failing_stage(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    completed_stages = [(name, failing_stage) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[3:])
    chunks = records(corpus_pipeline.run(spark, str(tmp_path), output_dir))

    final_docs = [
        *HIGH_QUALITY_DOCS,
        (400, generate_text(200, 400) + "[REDACTED]"),
        BLANK_DOCS[0],
    ]
    expected_by_stage = [
        [
            *HIGH_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            DOC_WITH_SECRET,
            *BLANK_DOCS,
        ],
        [*HIGH_QUALITY_DOCS, CONTAMINATED_DOC, DOC_WITH_SECRET, BLANK_DOCS[0]],
        [*HIGH_QUALITY_DOCS, DOC_WITH_SECRET, BLANK_DOCS[0]],
        final_docs,
    ]
    for (name, _), expected_docs in zip(stages, expected_by_stage):
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        assert stage_df.dtypes == docs.dtypes
        expected_rows = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected_docs
        ]
        assert_same_rows(stage_df.select("doc_id", "text", "n_chars"), expected_rows)
    token_ids_by_doc = {doc_id: [] for doc_id, _ in final_docs}
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: encode(text)[:-1] + [1] for doc_id, text in final_docs
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert to_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
