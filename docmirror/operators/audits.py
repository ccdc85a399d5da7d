"""Data-quality and catalogue reports over the links and entities.

All ids are matched through :func:`uuid_key`, so differently spelled ids of
one entity meet.  Counting per person uses distinct (person, film) pairs
first, so a person credited on a large share of the links is counted by a
partial aggregation, never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmirror.functions.ids import uuid_key
from docmirror.operators.documents import ROLE_FIELDS
from docmirror.operators.ranking import global_position
from docmirror.session import staged


def _films(film_work: DataFrame) -> DataFrame:
    return film_work.select(uuid_key("id").alias("film"))


def person_filmography(film_work: DataFrame, person: DataFrame,
                       person_film_work: DataFrame) -> DataFrame:
    """Per credited person: distinct existing films overall and per recognised role.

    Links are reduced to one row per (person, film) with role flags, then
    summed per person; every step is algebraic, so a person credited on a
    large share of the films is aggregated partially on each map task.
    """
    from docmirror.operators.documents import person_documents
    people = person_documents(person, person_film_work)
    links = (person_film_work.select(uuid_key("film_work_id").alias("film"),
                                     uuid_key("person_id").alias("id"), "role")
             .where(F.col("id").isNotNull())
             .join(_films(film_work), "film", "left_semi"))
    roles = ("actor", "writer", "director")
    per_film = links.groupBy("id", "film").agg(
        *[F.max((F.col("role") == r).cast("int")).alias(r) for r in roles])
    counts = per_film.groupBy("id").agg(
        F.count(F.lit(1)).alias("films"),
        *[F.sum(F.coalesce(F.col(r), F.lit(0))).alias(f"as_{r}") for r in roles])
    return (people.join(counts, "id", "left")
            .select("id", "name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("films", "as_actor", "as_writer", "as_director")]))


def co_credits(film_work: DataFrame, person: DataFrame, person_film_work: DataFrame,
               min_films: int = 2, pairs_per_task: int = 500_000) -> DataFrame:
    """Pairs of people credited together on at least ``min_films`` distinct films.

    Only people credited on at least ``min_films`` films can be in a pair, so
    the others are dropped first.  Pairs are then formed per film by an
    equi-join on the film key.  They far outnumber the credits, so how many tasks
    count them follows from their own number: about ``pairs_per_task`` each.
    """
    links = (person_film_work.where(F.col("role").isin(list(ROLE_FIELDS)))
             .select(uuid_key("film_work_id").alias("film"), uuid_key("person_id").alias("pid"))
             .join(_films(film_work), "film", "left_semi")
             .join(person.select(uuid_key("id").alias("pid")), "pid", "left_semi")
             .distinct())
    # Written between the joins, so that no task holds the sorted rows of all of them.
    links = staged(links, "credits")
    busy = (links.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_films).select("pid"))
    links = staged(links.join(busy, "pid", "left_semi"), "shared-credits")
    cast = F.count(F.lit(1))
    total = links.groupBy("film").agg((cast * (cast - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    a = links.select("film", F.col("pid").alias("person_a"))
    b = links.select("film", F.col("pid").alias("person_b"))
    pairs = (a.join(b, "film").where(F.col("person_a") < F.col("person_b"))
             .repartition(int(total // pairs_per_task) + 1, "person_a", "person_b"))
    return (pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("shared_films"))
            .where(F.col("shared_films") >= min_films))


def genre_film_stats(film_work: DataFrame, genre: DataFrame, genre_film_work: DataFrame) -> DataFrame:
    """Per linked genre: its distinct existing films, rated films, mean rating and length."""
    from docmirror.operators.documents import genre_documents
    genres = genre_documents(genre, genre_film_work).select(F.col("id").alias("genre_id"), "name")
    links = (genre_film_work.select(uuid_key("film_work_id").alias("film"),
                                    uuid_key("genre_id").alias("genre_id"))
             .where(F.col("genre_id").isNotNull()).distinct())
    films = film_work.select(uuid_key("id").alias("film"), "rating", "length")
    stats = (links.join(films, "film", "inner").groupBy("genre_id")
             .agg(F.count(F.lit(1)).alias("films"), F.count("rating").alias("rated_films"),
                  F.avg("rating").alias("avg_rating"), F.avg("length").alias("avg_length")))
    return (genres.join(stats, "genre_id", "left")
            .select("genre_id", "name", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
                    F.coalesce("rated_films", F.lit(0)).cast("bigint").alias("rated_films"),
                    "avg_rating", "avg_length"))


def genre_name_conflicts(genre: DataFrame) -> DataFrame:
    """Genre names that coincide once trimmed and lower-cased."""
    keyed = (genre.where(F.col("name").isNotNull())
             .select(F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+\z", "")).alias("name_key"),
                     uuid_key("id").alias("id"), "name"))
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("genres"), F.sort_array(F.collect_list("id")).alias("ids"),
                 F.sort_array(F.collect_set("name")).alias("names"))
            .where(F.col("genres") >= 2))


def namesakes(person: DataFrame) -> DataFrame:
    """Full names held by more than one person row."""
    return (person.where(F.col("full_name").isNotNull())
            .groupBy("full_name")
            .agg(F.count(F.lit(1)).alias("persons"),
                 F.sort_array(F.collect_list(uuid_key("id"))).alias("ids"))
            .where(F.col("persons") >= 2))


def dangling_links(film_work: DataFrame, person: DataFrame, genre: DataFrame,
                   person_film_work: DataFrame, genre_film_work: DataFrame) -> DataFrame:
    """Link rows whose film, target, or both do not exist, grouped with their row counts.

    Link rows are first counted per distinct (film, target) -- a partial
    aggregation -- and only those groups are checked against the entities.
    """
    films = film_work.select(uuid_key("id").alias("film_key"), F.lit(True).alias("film_ok"))

    def one(links, target_col, entity, name):
        groups = (links.select(uuid_key("film_work_id").alias("film_key"),
                               uuid_key(target_col).alias("target_key"))
                  .groupBy("film_key", "target_key").agg(F.count(F.lit(1)).alias("rows")))
        ents = entity.select(uuid_key("id").alias("target_key"), F.lit(True).alias("target_ok"))
        checked = groups.join(films, "film_key", "left").join(ents, "target_key", "left")
        film_missing = F.col("film_ok").isNull()
        target_missing = F.col("target_ok").isNull()
        missing = (F.when(film_missing & target_missing, "both")
                   .when(film_missing, "film").when(target_missing, "target"))
        return (checked.where(film_missing | target_missing)
                .select(F.lit(name).alias("link_table"), F.col("film_key").alias("film_work_id"),
                        F.col("target_key").alias("target_id"), missing.alias("missing"), "rows"))

    return (one(person_film_work, "person_id", person, "person_film_work")
            .unionByName(one(genre_film_work, "genre_id", genre, "genre_film_work")))


def duplicate_links(person_film_work: DataFrame, genre_film_work: DataFrame) -> DataFrame:
    """Link rows repeated for the same film, target and (for people) role."""
    p = (person_film_work.select(F.lit("person_film_work").alias("link_table"),
                                 uuid_key("film_work_id").alias("film_work_id"),
                                 uuid_key("person_id").alias("target_id"), "role"))
    g = (genre_film_work.select(F.lit("genre_film_work").alias("link_table"),
                                uuid_key("film_work_id").alias("film_work_id"),
                                uuid_key("genre_id").alias("target_id"),
                                F.lit(None).cast("string").alias("role")))
    return (p.unionByName(g).groupBy("link_table", "film_work_id", "target_id", "role")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def unknown_roles(person_film_work: DataFrame) -> DataFrame:
    """Role values the movie documents ignore, with link, film and people counts."""
    other = person_film_work.where(~F.coalesce(F.col("role").isin(list(ROLE_FIELDS)), F.lit(False)))
    return (other.groupBy("role")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.countDistinct(uuid_key("film_work_id")).alias("films"),
                 F.countDistinct(uuid_key("person_id")).alias("people")))


def unlinked_entities(person: DataFrame, genre: DataFrame, person_film_work: DataFrame,
                      genre_film_work: DataFrame) -> DataFrame:
    """People and genres no link row names."""
    # Distinct first: a partial aggregation shrinks a heavily linked id to one row
    # per task before the anti-join, so no reducer scans all of its links.
    pl = (person_film_work.select(uuid_key("person_id").alias("id"))
          .where(F.col("id").isNotNull()).distinct())
    gl = (genre_film_work.select(uuid_key("genre_id").alias("id"))
          .where(F.col("id").isNotNull()).distinct())
    p = (person.select(uuid_key("id").alias("id"), F.col("full_name").alias("name"))
         .join(pl, "id", "left_anti").select(F.lit("person").alias("entity"), "id", "name"))
    g = (genre.select(uuid_key("id").alias("id"), "name")
         .join(gl, "id", "left_anti").select(F.lit("genre").alias("entity"), "id", "name"))
    return p.unionByName(g)


def related_films(film_work: DataFrame, person: DataFrame, person_film_work: DataFrame,
                  most: int = 10, busy: int = 32) -> DataFrame:
    """The ``most`` films that share the most credited people with each film.

    Equal numbers rank by higher rating (null or NaN counts as 0), then by id.

    Films are grouped by the people they share: first by one person, then by two,
    and so on.  All films of a small group are compared with each other.  In a group
    of more than ``busy`` films, those that share nobody else rank by their place
    alone, so its ``most + 1`` first films serve all of them; the others meet
    again in a group with one more person.  Groups of more people may be larger before
    they are divided again (by four each time), which bounds how often that happens.
    Everybody counts, so the result does not depend on ``busy``.
    """
    rating = F.coalesce(F.nanvl(F.col("rating").cast("double"), F.lit(0.0)), F.lit(0.0))
    films = film_work.groupBy(uuid_key("id").alias("id")).agg((-F.max(rating)).alias("_below"))
    # A film's place in the order of equal numbers stands for it from here on.
    films = staged(global_position(films, ["_below", "id"], name="film").select("id", "film"), "film-places")
    credits = (person_film_work.where(F.col("role").isin(list(ROLE_FIELDS)))
               .select(uuid_key("film_work_id").alias("id"), uuid_key("person_id").alias("pid")).distinct()
               .join(person.select(uuid_key("id").alias("pid")), "pid", "left_semi").join(films, "id"))
    credits = staged(credits.select("film", "pid"), "credits")
    # People are numbered from the one on the fewest films, so groups get small early.
    people = global_position(credits.groupBy("pid").count(), ["count", "pid"], name="number")
    casts = (credits.join(people.select("pid", F.col("number").cast("int").alias("number")), "pid")
             .groupBy("film").agg(F.sort_array(F.collect_list("number")).alias("cast")))

    def first(rows: DataFrame, n: int, key: str, *order) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return rows.withColumn("rank", place).where(F.col("rank") <= n)

    members = casts.select("film", "cast", F.posexplode("cast").alias("at", "number")).withColumn("group", F.array("number"))
    both = F.array_intersect("cast", "other")
    related, size, limit = None, 1, max(busy, most + 1)
    while members is not None:
        sizes = members.groupBy("group").count().where(F.col("count") > 1)
        groups = staged(members.join(sizes, "group").select("group", "film", "cast", "at", "count"), "film-groups")
        small, large = groups.where(F.col("count") <= limit), groups.where(F.col("count") > limit)
        # Two films meet in several groups; they count in the one of the first people they share.
        others = small.select("group", F.col("film").alias("related"), F.col("cast").alias("other"))
        pairs = (small.join(others, "group").where("film < related").withColumn("both", both)
                 .where(F.slice("both", 1, size) == F.col("group"))
                 .select(F.inline(F.array(*[F.struct(F.col(a).alias("film"), F.col(b).alias("related"), F.size("both").alias("shared"))
                                            for a, b in (("film", "related"), ("related", "film"))]))))
        best = first(large, most + 1, "group", "film").select("group", F.col("film").alias("related"), F.col("cast").alias("other"))
        listed = (large.join(best, "group").where("film != related").where(F.size(both) == size)
                  .select("film", "related", F.lit(size).alias("shared")))
        found = pairs.unionByName(listed)
        related = found if related is None else related.unionByName(found)
        members = None if large.isEmpty() else (
            large.select("film", "cast", "group", F.posexplode("cast").alias("next", "number"), "at").where("next > at")
            .select("film", "cast", F.col("next").alias("at"), F.concat("group", F.array("number")).alias("group")))
        size, limit = size + 1, 4 * limit
    return (first(related, most, "film", F.desc("shared"), "related")
            .join(films, "film").join(films.select(F.col("film").alias("related"), F.col("id").alias("related_id")), "related")
            .select("id", "rank", "related_id", F.col("shared").cast("bigint").alias("shared_people")))
