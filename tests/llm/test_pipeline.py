"""Tests for the corpus pipeline. The documents and the token in one of them are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparing import records, rows, values
from tests.llm.corpus import SYLLABLES, documents, generate_text, write_corpus
from tramlake.llm.tables import read_table

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 8)
]
BENCHMARK_ITEM = generate_text("item", 18)
INJECTED_DOCS = [
    (30, None, "north"),
    (31, "12 34 !!", None),
    (32, "Съешь же ещё этих мягких французских булок", None),
    (40, CLEAN_DOCS[0][1], "north"),
    (41, CLEAN_DOCS[1][1] + " Belza.", "south"),
    CLEAN_DOCS[2],
    (50, f"{generate_text(50, 90)} {BENCHMARK_ITEM.upper()}", "north"),
    (60, f'{generate_text(60, 90)} token = "k3y-0f-0ne-0wner"', None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    docs = [
        (doc_id, text, lang, None if doc_id % 5 else "forum", len(text or ""))
        for doc_id, text, lang in CLEAN_DOCS + INJECTED_DOCS
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, [(1, BENCHMARK_ITEM)])


def test_each_stage_cleans_documents_and_preserves_other_columns(
    spark, folder, tmp_path
):
    colliding_columns = (
        "score",
        "rejected",
        "kept",
        "class_id",
        "n_hit",
        "secrets",
        "token_ids",
    )
    docs = read_table(spark, folder, "documents").withColumns(
        dict.fromkeys(colliding_columns, lit("mine"))
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes and set(rows(docs, *colliding_columns)) == {
            ("mine",) * len(colliding_columns)
        }
        ids_by_stage.append(values(docs, "doc_id"))

    injected_ids_by_stage = [[2, 40, 41, 50, 60], [50, 60], [60], [60]]
    assert ids_by_stage == [
        sorted([*range(len(CLEAN_DOCS)), *injected_ids])
        for injected_ids in injected_ids_by_stage
    ]
    *clean, redacted = rows(docs, "doc_id", "text", "lang", "n_chars")
    assert [row[:3] for row in clean] == CLEAN_DOCS
    assert redacted[1].endswith('token = "[REDACTED]"') and redacted[2:] == (
        "north",
        len(redacted[1]),
    )


def test_output_tokens_decode_to_cleaned_texts(spark, folder):
    result = records(corpus_pipeline.run(spark, folder))
    assert sorted(row["doc_id"] for row in result) == [*range(len(CLEAN_DOCS)), 60]
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in result
    )


def test_rerun_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch, capsys):
    started_stages = []

    def keep_even_ids(spark, docs, sf_dir):
        started_stages.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once_then_keep_low_ids(spark, docs, sf_dir):
        started_stages.append("early")
        return docs.filter(
            "doc_id < 10"
            if started_stages.count("early") > 1
            else "raise_error('cluster lost') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", keep_even_ids), ("early", fail_once_then_keep_low_ids)],
    )
    with pytest.raises(Exception, match="cluster lost"):
        corpus_pipeline.main([folder, str(tmp_path)], spark)
    documents(["left by a killed job"]).write.parquet(
        str(tmp_path / "early" / "attempt-0")
    )

    for _ in range(2):
        corpus_pipeline.main([folder, str(tmp_path)], spark)
        assert capsys.readouterr().out.splitlines()[-2:] == [
            "even: 18 documents",
            "early: 6 documents",
        ]
    assert started_stages == ["even", "early", "early"]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    unlabelled_df = documents(["some text", "123", None]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert values(
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, folder),
        "doc_id",
    ) == [0]


def test_empty_corpus_produces_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
