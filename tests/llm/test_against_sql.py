"""Jobs with a SQL equivalent return exactly the same rows and column types as the reference query."""

import duckdb
import pyarrow as pa
import pytest

from paraloom.llm import queries, queries_sql
from tests.support.compare import assert_same_table

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.line_dedup: queries_sql.LINE_DEDUP_SQL,
    queries.exact_top_k: queries_sql.EXACT_TOP_K_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus_dir}/{name}.parquet')"
            )
        assert_same_table(
            job(spark, corpus_dir), pa.table(connection.sql(SQL_BY_QUERY[job]))
        )
