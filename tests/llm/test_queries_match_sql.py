"""Check that corpus queries return exactly the same rows as their reference SQL, where it exists."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_table, run_sql
from tramlake.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark", "embeddings")
    }
    assert_same_table(
        query(spark, sample_dir), run_sql(REFERENCE_SQL[query], sample_dir, **tables)
    )
