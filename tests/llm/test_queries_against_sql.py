"""Test corpus queries that have a SQL equivalent against that SQL, run in DuckDB."""

import duckdb
import pytest

from tests.comparison import assert_same_table
from tonewire.llm import expected_sql, queries

EXPECTED_SQL_BY_QUERY = {
    queries.repeated_passages: expected_sql.REPEATED_PASSAGES_SQL,
    queries.embedding_duplicates: expected_sql.EMBEDDING_DUPLICATES_SQL,
    queries.jaccard_groups: expected_sql.JACCARD_GROUPS_SQL,
    queries.boilerplate_free_documents: expected_sql.BOILERPLATE_FREE_DOCUMENTS_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(EXPECTED_SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)
