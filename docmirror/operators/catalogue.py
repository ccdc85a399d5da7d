"""Clean the relational tables that the documents are built from.

Broken links get films rejected, repeated ones inflate counts, and people
entered twice appear twice on a film.  The functions here find such rows;
nothing is dropped without a trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.functions.ids import uuid_key
from docmirror.operators.components import components
from docmirror.operators.joins import split_join
from docmirror.session import staged

#: Link table -> (column naming the target, entity table of the targets).
LINK_TABLES = {"person_film_work": ("person_id", "person"), "genre_film_work": ("genre_id", "genre")}


def checked_links(cat, hot: list | None = None) -> DataFrame:
    """Every link row with what is wrong with it.

    ``(link_table, film_work_id, target_id, role, reason)``: ids are canonical,
    ``role`` is as stored (null for genres).  ``reason`` is null for a sound link and
    otherwise ``missing_film``, ``missing_target`` or ``missing_both``; a null id
    exists nowhere.  ``hot`` lists people to join by broadcast.
    """
    films = cat.film_work.select(uuid_key("id").alias("film_work_id")).distinct().withColumn("has_film", F.lit(True))
    out = None
    for table, (column, entity) in LINK_TABLES.items():
        links = getattr(cat, table)
        role = F.col("role") if "role" in links.columns else F.lit(None).cast("string")
        rows = links.select(F.lit(table).alias("link_table"), uuid_key("film_work_id").alias("film_work_id"),
                            uuid_key(column).alias("target_id"), role.alias("role"))
        targets = getattr(cat, entity).select(uuid_key("id").alias("target_id")).distinct().withColumn("has_target", F.lit(True))
        part = split_join(rows, targets, "target_id", "left", hot if entity == "person" else None)
        out = part if out is None else out.unionByName(part)
    no_film, no_target = F.col("has_film").isNull(), F.col("has_target").isNull()
    reason = (F.when(no_film & no_target, "missing_both").when(no_film, "missing_film").when(no_target, "missing_target"))
    return out.join(films, "film_work_id", "left").select(
        "link_table", "film_work_id", "target_id", "role", reason.alias("reason"))


def counted_links(checked: DataFrame) -> DataFrame:
    """The rows of :func:`checked_links`, equal ones as one with their number in ``copies``.

    The rows lie together by film already, so counting them moves none.
    """
    return checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("copies"))


def broken_links(counted: DataFrame) -> DataFrame:
    """The links of :func:`counted_links` that have a ``reason``, each as often as its table holds it."""
    broken = counted.where(F.col("reason").isNotNull())
    return broken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")


def sound_links(checked: DataFrame) -> DataFrame:
    """The sound links of :func:`checked_links`, each once."""
    return checked.where(F.col("reason").isNull()).drop("reason").distinct()


def name_key(column: str):
    """A name for comparison: no outer white space, single inner spaces, lower case; null when blank."""
    spaced = F.regexp_replace(F.regexp_replace(column, r"(?U)\s+", " "), "^ | $", "")
    return F.when(spaced != "", F.lower(spaced))


def same_people(film_work: DataFrame, person: DataFrame, person_film_work: DataFrame,
                hot: list | None = None) -> DataFrame:
    """``(id, kept_id, name)``: for each person row the one kept for it, and that one's name.

    Two people are one when their names agree (see :func:`name_key`) and one film
    links both, in whatever roles; this carries over from one to the next.  The
    row changed last is kept, then the one with the least id.
    """
    people = person.select(uuid_key("id").alias("person"), "full_name", "modified", name_key("full_name").alias("name_key"))
    shared = people.groupBy("name_key").agg(F.count(F.lit(1)).alias("n")).where("name_key is not null and n > 1")
    # Only people who share their name with someone can match.
    namesakes = people.select("person", "name_key").join(shared.select("name_key"), "name_key", "left_semi")
    films = film_work.select(uuid_key("id").alias("film"))
    credits = person_film_work.select(uuid_key("film_work_id").alias("film"), uuid_key("person_id").alias("person"))
    named = staged(split_join(credits.where("person is not null"), namesakes, "person", "inner", hot)
                   .join(films, "film", "left_semi").distinct(), "namesakes")
    first = named.groupBy("film", "name_key").agg(F.min("person").alias("b"))
    groups = components(named.join(first, ["film", "name_key"]).select(F.col("person").alias("a"), "b"))
    rows = people.join(groups.withColumnRenamed("node", "person"), "person", "left").withColumn(
        "root", F.coalesce("root", "person"))
    newest = F.struct(F.col("modified").isNull(), -F.unix_micros("modified"), F.col("person"))
    kept = rows.groupBy("root").agg(F.min_by(F.struct("person", "full_name"), newest).alias("kept"))
    return rows.join(kept, "root").select(F.col("person").alias("id"), F.col("kept.person").alias("kept_id"),
                                          F.col("kept.full_name").alias("name"))


def merged_people(person: DataFrame, person_film_work: DataFrame, same: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The person table without the rows merged away, and the links naming the people kept (``same``: see :func:`same_people`)."""
    gone = same.where("id != kept_id").select("id", "kept_id")
    people = person.join(gone.select(F.col("id").alias("_gone")), uuid_key("id") == F.col("_gone"), "left_anti")
    links = person_film_work.withColumn("_id", uuid_key("person_id")).join(
        gone.select(F.col("id").alias("_id"), "kept_id"), "_id", "left")
    return people, links.select("film_work_id", F.coalesce("kept_id", "person_id").alias("person_id"), "role")
