"""Approximate reports checked against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from docmirror.plans import changes
from docmirror.sources.tables import read_table


def test_lag_quantiles_within_rank_bound(spark, sf001):
    feed = read_table(spark, sf001, "change_feed").where(F.col("modified").isNotNull())
    lags = {}
    for r in feed.select("source_table", "modified", "received_at").collect():
        lags.setdefault(r[0], []).append((r[2] - r[1]).total_seconds())
    got = {r["source_table"]: r for r in changes.change_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for t, values in lags.items():
        values.sort()
        n = len(values)
        assert got[t]["records"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-6 <= got[t][col] <= values[hi - 1] + 1e-6
