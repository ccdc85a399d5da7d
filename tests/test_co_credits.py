"""Pairs of people are counted in tasks of a bounded size."""

from pyspark.sql import functions as F

from docmirror.operators.audits import co_credits


def test_tasks_follow_the_number_of_pairs(spark):
    films, people = [f"f{i}" for i in range(2)], [f"p{i:02d}" for i in range(30)]
    args = (spark.createDataFrame([(f,) for f in films], "id string"), spark.createDataFrame([(p,) for p in people], "id string"),
            spark.createDataFrame([(f, p, "actor") for f in films for p in people], "film_work_id string, person_id string, role string"))
    got = co_credits(*args, pairs_per_task=100).withColumn("task", F.spark_partition_id()).collect()
    assert {(r["person_a"], r["person_b"], r["shared_films"]) for r in got} == {(a, b, 2) for a in people for b in people if a < b}
    assert len({r["task"] for r in got}) > 4
