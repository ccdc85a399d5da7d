"""Document builds against DuckDB statements of the same results."""

import pytest

from docmirror.plans import documents as P
from tests.oracle import assert_same

CASES = [
    ("movie_documents", P.MOVIE_DOCUMENTS_SQL),
    ("genre_documents", P.GENRE_DOCUMENTS_SQL),
    ("person_documents", P.PERSON_DOCUMENTS_SQL),
    ("lookup_by_ids", P.LOOKUP_BY_IDS_SQL),
    ("films_without_links", P.FILMS_WITHOUT_LINKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)
