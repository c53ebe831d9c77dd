"""Check that every query with a ``*_SQL`` equivalent returns exactly the same result as that statement."""

import pytest

from shelfwatch.queries import alerts, discovery, history, identity, reports, storing
from tests.support import assert_matches_sql

QUERY_SQL_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (alerts, discovery, history, identity, reports, storing)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)
