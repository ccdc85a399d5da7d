"""Related films against a brute-force count, on a catalogue made up for the test."""

import random
import uuid

import pytest

from docmirror.operators.audits import related_films


def key(kind, n):
    return str(uuid.UUID(int=(kind << 64) + n))


@pytest.mark.parametrize("busy", [0, 3, 20, 1000])
def test_any_split_of_people_counts_everybody(spark, busy):
    """One person is on nearly all films, some on many; who counts as busy changes nothing."""
    r = random.Random(4)
    ratings = {key(1, i): r.choice([None, float("nan"), 0.0, 5.5, 7.0]) for i in range(80)}
    links = [(f, key(2, p), r.choice(["actor", "writer"])) for f in ratings for p in range(40)
             if r.random() < (0.9 if p == 0 else 0.4 if p < 4 else 0.04)]
    links += links[:30] + [(f.upper(), p, "director") for f, p, _ in links[:20]]  # repeated, and spelled otherwise
    links += [(key(1, 0), key(2, 7), "producer"), (key(1, 0), key(2, 99), "actor"), (key(1, 99), key(2, 0), "actor"),
              (key(1, 1), None, "actor")]
    cast = {f: {p for film, p, role in links if film.lower() == f and role != "producer" and p and p != key(2, 99)}
            for f in ratings}

    def order(f, g):
        rating = ratings[g]
        return -len(cast[f] & cast[g]), -(rating if rating and rating == rating else 0.0), g

    want = {(f, i + 1, g, len(cast[f] & cast[g])) for f in ratings for i, g in enumerate(sorted(
        (g for g in ratings if g != f and cast[f] & cast[g]), key=lambda g: order(f, g))[:10])}
    got = related_films(spark.createDataFrame(list(ratings.items()), "id string, rating double"),
                        spark.createDataFrame([(key(2, p),) for p in range(40)], "id string"),
                        spark.createDataFrame(links, "film_work_id string, person_id string, role string"), busy=busy)
    assert {tuple(x) for x in got.collect()} == want


def joined_rows(plan):
    """Most rows that one join of a finished query put out."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return joined_rows(plan.executedPlan())
    inner = [plan.plan()] if kind.endswith("QueryStageExec") else [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("numOutputRows").value() if kind.endswith("JoinExec") else 0
    return max([own, *map(joined_rows, inner)])


def test_films_of_one_person_are_not_all_paired(spark):
    """A thousand films of one person, made up for the test, would be a million pairs."""
    films = spark.range(1000).selectExpr("format_string('00000000-0000-4000-8000-%012d', id) AS id", "0.0D AS rating")
    links = films.selectExpr("id AS film_work_id", f"'{key(2, 1)}' AS person_id", "'actor' AS role")
    got = related_films(films, spark.createDataFrame([(key(2, 1),)], "id string"), links)
    assert len(got.collect()) == 10_000
    assert joined_rows(got._jdf.queryExecution().executedPlan()) <= 20_000
