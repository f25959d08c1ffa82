"""Compare queries that are fully expressible in SQL with their reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from kerbclock.llm import queries, statements
from kerbclock.llm.tables import CORPUS_TABLES
from tests.support.comparison import assert_rows_equal


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["benchmark_overlap", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    result = query(spark, corpus_dir)
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(
                str(Path(corpus_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_rows_equal(result.collect(), expected.fetchall())
