"""Test that corpus queries with a SQL equivalent match their reference SQL run in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from subsight.llm import queries
from subsight.plans.sql_checks import check_sql
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_document_rows, make_edge_case_rows


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, sample_rows, tmp_path, query):
    texts = [text for _, text, _ in [*sample_rows, *make_edge_case_rows()]]
    table = documents(spark, make_document_rows(texts)).toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", table)
        expected = connection.sql(check_sql(query.__name__)).to_arrow_table()
    actual = query(spark, str(tmp_path)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
