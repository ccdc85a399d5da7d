"""Change-feed streams: a stopped and restarted stream ends where an
uninterrupted one does, and neither repeats nor loses a record."""

import datetime as dt
import os


from docmirror import schemas
from docmirror.operators.delivery import read_rejects
from docmirror.sources import store
from docmirror.streaming import feed as S
from tests import fixture


def _feed_rows():
    t = dt.datetime(2021, 3, 1)
    F1, P3, G2 = fixture.F(1), fixture.P(3), fixture.G(2)
    return [
        # seq, table, row, modified, received_at; a redelivery, a late record, an odd id
        (1, "film_work", F1, dt.datetime(2021, 1, 1), t),
        (2, "person", P3, dt.datetime(2021, 2, 1), t + dt.timedelta(seconds=5)),
        (1, "film_work", F1, dt.datetime(2021, 1, 1), t + dt.timedelta(seconds=9)),
        (3, "genre", "{" + G2.upper() + "}", dt.datetime(2021, 2, 1), t + dt.timedelta(seconds=20)),
        (4, "person", P3, dt.datetime(2021, 1, 20), t + dt.timedelta(seconds=30)),
        (5, "person", fixture.P(9), dt.datetime(2021, 2, 2), t + dt.timedelta(seconds=40)),
    ]


def _write_feed_files(spark, folder, rows, per_file=2):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i:i + per_file], schemas.CHANGE_FEED).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part-{i:04d}"))
    return folder + "/*"


def test_dedupe_restart(spark, tmp_path):
    rows = _feed_rows()
    # Rows made up for the test, written as three files read one per batch.
    feed = _write_feed_files(spark, str(tmp_path / "feed"), rows)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = S.start_dedupe(spark, feed, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    # Restart with nothing new: nothing is emitted twice.
    S.start_dedupe(spark, feed, out, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted((r["seq"], r["received_at"]) for r in S.read_dedupe(spark, out).collect())
    assert [s for s, _ in got] == [1, 2, 3, 4, 5]
    assert got[0][1] == dt.datetime(2021, 3, 1)


def test_latest_keeps_newest_modified(spark, tmp_path):
    feed = _write_feed_files(spark, str(tmp_path / "feed"), _feed_rows())
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    S.start_latest(spark, feed, table, ck, max_files_per_trigger=1).awaitTermination()
    got = {(r["source_table"], r["row_id"]): (r["modified"], r["records"])
           for r in store.read_table(spark, table, S.LATEST_TABLE).collect()}
    assert got[("person", fixture.P(3))] == (dt.datetime(2021, 2, 1), 2)
    assert got[("film_work", fixture.F(1))] == (dt.datetime(2021, 1, 1), 2)
    assert got[("genre", fixture.G(2))][1] == 1


def _collections(spark, sink):
    return sorted((r["_index"], r["_id"], r["_source"]) for i in schemas.COLLECTIONS
                  for r in store.read_collection(spark, sink, i).collect())


def test_sync_stream_restart_equals_uninterrupted(spark, tmp_path):
    base = fixture.write(spark, str(tmp_path / "src"))
    rows = _feed_rows()
    feed = _write_feed_files(spark, str(tmp_path / "feed"), rows)
    one_sink = str(tmp_path / "one")
    S.start_sync(spark, feed, base, one_sink, str(tmp_path / "ck1"),
                 max_files_per_trigger=1).awaitTermination()
    # Interrupted: first only part of the feed, then a restart on the whole feed.
    part_dir = str(tmp_path / "feed2")
    feed2 = _write_feed_files(spark, part_dir, rows[:2])
    two_sink, ck2 = str(tmp_path / "two"), str(tmp_path / "ck2")
    S.start_sync(spark, feed2, base, two_sink, ck2, max_files_per_trigger=1).awaitTermination()
    for i in range(2, len(rows), 2):
        spark.createDataFrame(rows[i:i + 2], schemas.CHANGE_FEED).coalesce(1) \
            .write.parquet(os.path.join(part_dir, f"part-{i:04d}"))
    S.start_sync(spark, feed2, base, two_sink, ck2, max_files_per_trigger=1).awaitTermination()
    one = _collections(spark, one_sink)
    assert one == _collections(spark, two_sink)
    ids = sorted((i, d) for i, d, _ in one)
    assert ids == [("genres", fixture.G(2)), ("movies", fixture.F(1)), ("movies", fixture.F(2)),
                   ("movies", fixture.F(6)), ("persons", fixture.P(3))]


def test_sync_stream_ignores_missing_rows(spark, tmp_path):
    base = fixture.write(spark, str(tmp_path / "src"))
    # P9 does not exist; F5's link to it must not make the stream rebuild F5.
    rows = [(1, "person", fixture.P(9), dt.datetime(2021, 2, 2), dt.datetime(2021, 3, 1)),
            (2, "film_work", fixture.F(99), dt.datetime(2021, 2, 2), dt.datetime(2021, 3, 1))]
    feed = _write_feed_files(spark, str(tmp_path / "feed"), rows)
    sink = str(tmp_path / "sink")
    S.start_sync(spark, feed, base, sink, str(tmp_path / "ck")).awaitTermination()
    assert _collections(spark, sink) == []


def test_latest_restart_equals_uninterrupted(spark, tmp_path):
    rows = _feed_rows()
    feed = _write_feed_files(spark, str(tmp_path / "feed"), rows)
    one = str(tmp_path / "one")
    S.start_latest(spark, feed, one, str(tmp_path / "ck1"),
                   max_files_per_trigger=1).awaitTermination()
    part_dir = str(tmp_path / "feed2")
    feed2 = _write_feed_files(spark, part_dir, rows[:2])
    two, ck2 = str(tmp_path / "two"), str(tmp_path / "ck2")
    S.start_latest(spark, feed2, two, ck2, max_files_per_trigger=1).awaitTermination()
    for i in range(2, len(rows), 2):
        spark.createDataFrame(rows[i:i + 2], schemas.CHANGE_FEED).coalesce(1) \
            .write.parquet(os.path.join(part_dir, f"part-{i:04d}"))
    S.start_latest(spark, feed2, two, ck2, max_files_per_trigger=1).awaitTermination()

    def table(path):
        return sorted(tuple(r) for r in store.read_table(spark, path, S.LATEST_TABLE).collect())

    assert table(one) == table(two)


def test_new_checkpoint_on_an_existing_sink_loses_nothing(spark, tmp_path):
    """Batch numbers start anew with a checkpoint; later changes must still arrive, and only once."""
    base = fixture.write(spark, str(tmp_path / "src"))
    rows = _feed_rows()
    old = _write_feed_files(spark, str(tmp_path / "old"), rows[:2])
    every = _write_feed_files(spark, str(tmp_path / "all"), rows)
    sink, table, out = (str(tmp_path / n) for n in ("sink", "table", "out"))
    for feed, ck in ((old, str(tmp_path / "ck1")), (every, str(tmp_path / "ck2"))):
        S.start_sync(spark, feed, base, sink, ck + "s").awaitTermination()
        S.start_latest(spark, feed, table, ck + "l").awaitTermination()
        S.start_dedupe(spark, feed, out, ck + "d").awaitTermination()
    assert ("genres", fixture.G(2)) in {(i, d) for i, d, _ in _collections(spark, sink)}
    latest = store.read_table(spark, table, S.LATEST_TABLE).collect()
    assert sorted(r["records"] for r in latest) == [1, 1, 2, 2]
    assert sorted(r["seq"] for r in S.read_dedupe(spark, out).collect()) == [1, 2, 3, 4, 5]


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop between a batch's write and its commit does."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_change_nothing(spark, tmp_path):
    base = fixture.write(spark, str(tmp_path / "src"))
    # The film without a description is rejected in the replayed batch.
    t = dt.datetime(2021, 3, 1)
    feed = _write_feed_files(spark, str(tmp_path / "feed"), [*_feed_rows(), (6, "film_work", fixture.F(4), t, t)])
    sink, table, out = (str(tmp_path / n) for n in ("sink", "table", "out"))

    def run():
        S.start_sync(spark, feed, base, sink, str(tmp_path / "s")).awaitTermination()
        S.start_latest(spark, feed, table, str(tmp_path / "l")).awaitTermination()
        S.start_dedupe(spark, feed, out, str(tmp_path / "d")).awaitTermination()
        return (_collections(spark, sink), sorted(map(repr, read_rejects(spark, sink).collect())),
                sorted(map(repr, store.read_table(spark, table, S.LATEST_TABLE).collect())),
                sorted(map(repr, S.read_dedupe(spark, out).collect())))

    first = run()
    assert len(first[1]) == 1
    for checkpoint in "sld":
        _forget_last_commit(str(tmp_path / checkpoint))
    assert run() == first
