"""Change-side jobs against DuckDB statements of the same results."""

import pytest

from docmirror.plans import changes as P
from tests.oracle import assert_same

CASES = [
    ("watermark_state", P.WATERMARK_STATE_SQL),
    ("watermark_text", P.WATERMARK_TEXT_SQL),
    ("changed_rows", P.CHANGED_ROWS_SQL),
    ("high_watermark", P.HIGH_WATERMARK_SQL),
    ("affected_films", P.AFFECTED_FILMS_SQL),
    ("fanout_per_change", P.FANOUT_PER_CHANGE_SQL),
    ("page_by_modified", P.PAGE_BY_MODIFIED_SQL),
    ("page_by_id", P.PAGE_BY_ID_SQL),
    ("paged_change_scan", P.PAGED_CHANGE_SCAN_SQL),
    ("dedupe_change_feed", P.DEDUPE_CHANGE_FEED_SQL),
    ("late_changes", P.LATE_CHANGES_SQL),
    ("changes_by_day", P.CHANGES_BY_DAY_SQL),
    ("canonical_uuid", P.CANONICAL_UUID_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)
