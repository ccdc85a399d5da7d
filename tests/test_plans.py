"""Physical plans: filters reach the scan, no Python row UDF or cartesian
product in the document builds, and partial aggregation before shuffles."""

from docmirror.operators import changes as C
from docmirror.plans import documents
from docmirror.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_changed_rows_filter_pushed_to_scan(spark, sf001):
    import datetime as dt
    df = C.changed(read_table(spark, sf001, "film_work"), dt.datetime(2024, 1, 1))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(modified), GreaterThan(modified" in p


def test_movie_documents_plan(spark, sf001):
    p = plan(documents.movie_documents(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "partial_collect_set" in p
    assert "In(role, [actor,director,writer])" in p


def test_scan_prunes_columns(spark, sf001):
    p = plan(documents.person_documents(spark, sf001))
    assert "ReadSchema: struct<person_id:string>" in p
