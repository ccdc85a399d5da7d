"""Catalogue reports against DuckDB statements of the same results."""

import pytest

from docmirror.plans import audits as P
from tests.oracle import assert_same

CASES = [(n, getattr(P, n.upper() + "_SQL")) for n in (
    "person_filmography", "co_credits", "related_films", "genre_film_stats", "genre_name_conflicts", "namesakes",
    "dangling_links", "duplicate_links", "unknown_roles", "unlinked_entities")]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)
