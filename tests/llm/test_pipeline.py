"""Tests for the corpus pipeline on the sample data, with synthetic documents injected to exercise each stage."""

from random import Random

from corpus_pipeline import STAGES, main
from sparkrisk.llm.tables import read_corpus_table
from sparkrisk.scratch import store
from tests.llm.corpus import read_rows, write_corpus


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(
    spark, tmp_path, small
):
    documents = read_rows(small, "documents")
    labels = read_rows(small, "labels")
    rng = Random(1)
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    words = " ".join(
        row["text"]
        for row in documents
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ).split()
    clean_text, duplicate_text, shared_passage, prefix, suffix = (
        " ".join(rng.choices(words, k=n)) for n in (200, 9000, 60, 99, 99)
    )
    injected_docs = {
        -1: clean_text,
        -2: "12 34 !!",
        -3: "Thre " * 200,
        -4: duplicate_text,
        -5: f"{duplicate_text} the",
        -6: duplicate_text,
        -7: f"{prefix}\n{shared_passage}",
        -8: f"{shared_passage}\n{suffix}",
    }
    rows = [tuple(row.values()) for row in documents]
    rows += [
        (doc_id, text, "en", "", len(text)) for doc_id, text in injected_docs.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[tuple(row.values()) for row in labels]
    )

    documents_df, stage_outputs = read_corpus_table(spark, data_dir, "documents"), []
    expected_dtypes = documents_df.dtypes
    for _, stage in STAGES[:-1]:
        documents_df = store(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == expected_dtypes
        stage_outputs.append(
            {row.doc_id: row.text for row in documents_df.where("doc_id < 0").collect()}
        )
    assert [
        sorted(injected_docs.keys() - output.keys()) for output in stage_outputs[:3]
    ] == [[-2], [-3, -2], [-5, -4, -3, -2]]
    assert stage_outputs[3] == {
        -1: clean_text,
        -6: duplicate_text,
        -7: prefix,
        -8: suffix,
    }
    assert documents_df.where("n_chars != length(text)").isEmpty()

    packed_df = STAGES[-1][1](spark, documents_df, data_dir)
    assert set(packed_df.select("doc_id").collect()) == set(
        documents_df.select("doc_id").collect()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    main(["--tables", write_corpus(tmp_path), "--output", str(tmp_path / "packed")])
    packed_df = spark.read.parquet(str(tmp_path / "packed"))
    assert (packed_df.collect(), packed_df.columns[-3:]) == (
        [],
        ["sequence_id", "offset", "ids"],
    )
