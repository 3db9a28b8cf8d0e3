"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from linkreel import catalog, sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = sorted(catalog.queries().keys() & sql.statement_names())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        catalog.queries()[name](spark, sample), sample, sql.render_statement(name)
    )
