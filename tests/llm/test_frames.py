"""Tests for behavior shared by all corpus operators: column name collisions, empty tables and invalid UTF-8."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.comparing import records, rows
from tests.llm.corpus import documents, write_corpus
from tramlake.llm.__main__ import QUERIES, main
from tramlake.llm.frames import (
    add_columns,
    map_rows,
    left_join_results,
    sample_per_group,
    text_or_empty,
)


def test_results_overwrite_same_named_columns_and_preserve_others():
    extra_columns = {
        "SIZE": ["old"],
        "a.b": [1],
        "argument_0": [[2]],
        "column_0": [3.5],
        "_key": [True],
    }
    sized_df = add_columns(
        documents(["abc"], **extra_columns),
        text_or_empty(),
        map_rows(lambda text: (len(text),)),
        "size int",
    )
    joined_df = left_join_results(
        sized_df, col("doc_id"), documents(["new"]).toDF("id", "column_0")
    )
    expected = {
        "doc_id": 0,
        "text": "abc",
        "a.b": 1,
        "argument_0": [2],
        "_key": True,
        "size": 3,
        "column_0": "new",
    }
    assert records(joined_df) == [expected]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The bytes are corrupted on purpose for the test.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert rows(
        add_columns(
            invalid_df, text_or_empty(), map_rows(lambda text: (text,)), "text string"
        )
    ) == [("a�b",)]


def test_batch_is_processed_in_slices_and_survives_task_retry():
    def get_slice_sizes(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return [[len(texts)] * len(texts)]

    long_docs = documents(["x" * 400_000] * 8).coalesce(1)
    sizes = rows(
        add_columns(long_docs, text_or_empty(), get_slice_sizes, "size int"), "size"
    )
    assert len(sizes) == 8 and max(sizes) <= (3,)


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    numbers_df = spark.range(3000).selectExpr(
        "id % 2 AS kind", "if(id < 2000, 0, id) AS value"
    )
    sample = rows(sample_per_group(numbers_df, "kind", "value", 10))
    assert len(set(sample)) == 20
    assert sample == rows(
        sample_per_group(numbers_df.repartition(5), "kind", "value", 10)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_empty_result(spark, tmp_path, name):
    main([name, write_corpus(tmp_path), str(tmp_path / "result")], spark)
    assert spark.read.parquet(str(tmp_path / "result")).collect() == []
