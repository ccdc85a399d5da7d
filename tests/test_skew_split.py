"""The hot-key split join gives the same rows as the plain join."""

from pyspark.sql import functions as F

from docmirror.operators import documents as D
from docmirror.operators.joins import hot_keys, split_join
from docmirror.sources.tables import Catalog


def test_hot_keys_bounded(spark):
    df = spark.createDataFrame([("hot",)] * 50 + [(f"k{i}",) for i in range(50)] + [(None,)] * 30,
                               "k string")
    assert hot_keys(df, "k", max_keys=4) == ["hot"]
    assert hot_keys(df.where("k is null"), "k") == []


def test_split_join_matches_plain_join(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("z", 5)],
                                 "k string, v int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B")], "k string, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        split = sorted(map(tuple, split_join(fact, dim, "k", how, ["a"]).collect()), key=repr)
        assert split == plain, how


def test_movie_documents_with_hot_people(spark, sf001):
    cat = Catalog.load(spark, sf001)
    hot = D.person_hot_keys(cat.person_film_work)
    assert 0 < len(hot) <= 1000
    args = (cat.film_work, cat.person, cat.genre, cat.person_film_work, cat.genre_film_work)
    plain = D.movie_documents(*args).select(F.to_json(F.struct("*")).alias("j"))
    split = D.movie_documents(*args, hot=hot).select(F.to_json(F.struct("*")).alias("j"))
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    assert "BroadcastHashJoin" in split._jdf.queryExecution().executedPlan().toString()
