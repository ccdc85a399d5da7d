"""The JDBC reader against an in-memory embedded Derby database (in-process; no server)."""

import duckdb
import pytest

from docmirror import schemas
from docmirror.operators.changes import changed_ids
from docmirror.plans import sync
from docmirror.sources import store
from docmirror.sources.jdbc import id_range_predicates, read_catalog, read_jdbc_table
from tests import fixture

URL = "jdbc:derby:memory:docmirror_test;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_predicates_cover_every_key():
    preds = id_range_predicates("id", 16)
    assert len(preds) == 16
    keys = [fixture.F(1), fixture.P(3), "f" * 8 + fixture.F(1)[8:], "7" + fixture.F(2)[1:], "", "zebra", None]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (id VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [[k] for k in keys])
    assert [sum(con.execute(f"SELECT count(*) FROM t WHERE ({p}) AND id IS NOT DISTINCT FROM ?", [k]).fetchone()[0]
                for p in preds) for k in keys] == [1] * len(keys)
    # The same ranges hold for a column of the type uuid.
    con.execute("CREATE TABLE u AS SELECT CAST(id AS UUID) AS id FROM t WHERE length(id) = 36")
    assert sum(con.execute(f"SELECT count(*) FROM u WHERE {p}").fetchone()[0] for p in preds) == 4


def _sql(v):
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    if hasattr(v, "isoformat"):
        return f"TIMESTAMP('{v:%Y-%m-%d %H:%M:%S}')"
    return str(v)


COLUMNS = {
    "film_work": "id VARCHAR(64), title VARCHAR(200), description VARCHAR(2000), rating DOUBLE, length INT, modified TIMESTAMP",
    "person": "id VARCHAR(64), full_name VARCHAR(200), modified TIMESTAMP",
    "genre": "id VARCHAR(64), name VARCHAR(200), description VARCHAR(2000), modified TIMESTAMP",
    "person_film_work": "film_work_id VARCHAR(64), person_id VARCHAR(64), role VARCHAR(64)",
    "genre_film_work": "film_work_id VARCHAR(64), genre_id VARCHAR(64)",
}


@pytest.fixture
def database(spark):
    """Runs statements in the embedded database, which starts with the catalogue of the fixture."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception as e:
        pytest.skip(f"embedded Derby unavailable: {e}")
    conn = jvm.java.sql.DriverManager.getConnection(URL)
    stmt = conn.createStatement()
    for name, columns in COLUMNS.items():
        try:
            stmt.execute(f"DROP TABLE {name}")
        except Exception:
            pass
        stmt.execute(f"CREATE TABLE {name} ({columns})")
        for r in fixture.TABLES[name]:
            stmt.execute(f"INSERT INTO {name} VALUES (" + ", ".join(_sql(v) for v in r) + ")")
    yield stmt.execute
    conn.close()


def test_reads_in_id_ranges(spark, database):
    got = read_jdbc_table(spark, URL, "film_work", properties=PROPS)
    assert got.rdd.getNumPartitions() == 16
    assert [f.dataType for f in got.schema] == [f.dataType for f in schemas.FILM_WORK]
    assert sorted(r["id"] for r in got.collect()) == sorted(r[0] for r in fixture.FILM_WORK)
    changed = got.where("modified > TIMESTAMP '2021-01-02 00:00:00'")
    assert sorted(r["id"] for r in changed.collect()) == [fixture.F(5)]


def test_passes_on_a_database_equal_passes_on_files(spark, database, tmp_path):
    base = fixture.write(spark, str(tmp_path / "files"))
    catalog = read_catalog(spark, URL, properties=PROPS)
    for name, source in (("file", base), ("db", catalog)):
        sync.run_full_sync(spark, source, str(tmp_path / name), str(tmp_path / f"{name}-state"))
    assert documents(spark, tmp_path / "db") == documents(spark, tmp_path / "file") != []
    database(f"UPDATE genre SET name = 'Play', modified = TIMESTAMP('2021-03-01 00:00:00') WHERE id = '{fixture.G(1)}'")
    result = sync.run_incremental_sync(spark, catalog, str(tmp_path / "db"), str(tmp_path / "db-state"))
    assert sorted((r["_index"], r["_id"]) for r in result.written.collect()) == [
        ("genres", fixture.G(1)), ("movies", fixture.F(1))]
    result.discard()
    assert not [d for d in (tmp_path / "db").rglob("documents") if d.is_dir()]


def test_cursor_bounds_reach_the_database(spark, database):
    table = read_catalog(spark, URL, properties=PROPS).film_work
    day = fixture.d("2021-01-02")
    plan = changed_ids(table, day, day)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(MODIFIED," in plan and "LessThanOrEqual(MODIFIED," in plan


def documents(spark, sink):
    return sorted((r["_index"], r["_id"], r["_source"]) for i in schemas.COLLECTIONS
                  for r in store.read_collection(spark, str(sink), i).collect())
