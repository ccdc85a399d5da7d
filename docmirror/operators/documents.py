"""Build the three document collections from the relational catalogue.

Movie documents are the heart of the sync.  Instead of joining films to both
link tables at once (which multiplies each film's people by its genres before
de-duplicating), the rows of both link tables, each joined to its target, are
stacked and aggregated per film in one pass; the per-film result is then
left-joined to the films.  The aggregation is keyed by film, so its partial
(map-side) step runs before the shuffle and a film's arrays are bounded by
its links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror import schemas
from docmirror.functions.ids import packed_key, unpacked_key, uuid_key
from docmirror.operators.joins import hot_keys, split_join

#: Person roles a movie document recognises, matched exactly, and the
#: (name array, object array) fields each one fills.
ROLE_FIELDS = {
    "director": ("director", "directors"),
    "actor": ("actors_names", "actors"),
    "writer": ("writers_names", "writers"),
}



def empty_refs() -> Column:
    return F.array().cast(schemas.T.ArrayType(schemas.REF))


def empty_names() -> Column:
    return F.array().cast(schemas.T.ArrayType(schemas.S))


def ref(id_col, name_col) -> Column:
    """A nested ``{id, name}`` object."""
    return F.struct(F.col(id_col).alias("id") if isinstance(id_col, str) else id_col.alias("id"),
                    F.col(name_col).alias("name") if isinstance(name_col, str) else name_col.alias("name"))


def sorted_set(col: Column) -> Column:
    """Distinct non-null values of ``col`` in the group, sorted ascending.

    Objects sort by id, then name, with nulls first.
    """
    return F.sort_array(F.collect_set(col))


def film_keys(film_work: DataFrame) -> DataFrame:
    return film_work.select(uuid_key("id").alias("film"), "modified")


def credited_people(person_film_work: DataFrame, person: DataFrame, roles=None,
                    hot: list | None = None) -> DataFrame:
    """(film, role, pid, full_name) credits; films and people have packed keys.

    A link to a missing person keeps its row with a null ``pid`` and null name.
    ``hot`` lists person keys to join by broadcast (see :mod:`joins`).
    """
    roles = list(ROLE_FIELDS) if roles is None else roles
    # Repeated link rows are not removed here: the per-film collect_set that
    # follows drops repeats anyway, so a de-duplicating shuffle would be wasted.
    links = (person_film_work
             .where(F.col("role").isin(roles))
             .select(packed_key("film_work_id").alias("film"),
                     uuid_key("person_id").alias("person"), "role"))
    people = person.select(uuid_key("id").alias("person"), F.col("full_name"),
                           packed_key("id").alias("pid"))
    return split_join(links, people, "person", "left", hot, keep_key=False)


def film_links(genre_film_work: DataFrame, genre: DataFrame, person_film_work: DataFrame,
               person: DataFrame, hot: list | None = None) -> DataFrame:
    """Every link of every film with its target, as ``(film, kind, rid, rname)``; ids are packed keys.

    ``kind`` is ``genre`` for genre links and the role for person links.
    Links to missing genres are dropped; links to missing people keep a null
    ``rid`` and ``rname``.  Repeats are left in: the per-film sets drop them.
    """
    genres = genre.select(packed_key("id").alias("gid"), F.col("name").alias("gname"))
    g = (genre_film_work
         .select(packed_key("film_work_id").alias("film"), packed_key("genre_id").alias("gid"))
         .where(F.col("gid").isNotNull())
         .join(genres, "gid", "inner")
         .select("film", F.lit("genre").alias("kind"), F.col("gid").alias("rid"),
                 F.col("gname").alias("rname")))
    p = (credited_people(person_film_work, person, hot=hot)
         .select("film", F.col("role").alias("kind"), F.col("pid").alias("rid"),
                 F.col("full_name").alias("rname")))
    return g.unionByName(p)


def film_arrays(links: DataFrame) -> DataFrame:
    """Per film, the genre array and the six person arrays, in one aggregation.

    Only the objects are gathered: the names are read from them, so they move once.
    """
    kind = F.col("kind")
    aggs = [sorted_set(F.when(kind == "genre", ref("rid", "rname"))).alias("genre")]
    for role, (_, refs_field) in ROLE_FIELDS.items():
        aggs.append(sorted_set(F.when(kind == role, ref("rid", "rname"))).alias(refs_field))
    names = {names_field: F.sort_array(F.array_distinct(F.array_compact(F.col(refs_field)["name"])))
             for names_field, refs_field in ROLE_FIELDS.values()}
    return links.groupBy("film").agg(*aggs).withColumns(names)


def person_hot_keys(person_film_work: DataFrame) -> list:
    """Person keys credited on so many link rows that their join must be split."""
    return hot_keys(person_film_work.select(uuid_key("person_id").alias("person")), "person")


def movie_documents(film_work: DataFrame, person: DataFrame, genre: DataFrame,
                    person_film_work: DataFrame, genre_film_work: DataFrame,
                    hot: list | None = None, key: str | None = None) -> DataFrame:
    """One twelve-field movie document per film, before validation.

    Missing rating and length become 0.0 and 0; arrays with nothing are empty.
    ``key`` names a further column with the packed id, by which the documents lie
    when they are built: a join on it does not move them.
    """
    films = film_work.select(packed_key("id").alias("film"), uuid_key("id").alias("id"), "rating", "length",
                             "title", "description")
    # Links move to their film as they are, since a film has few equal ones, and get long ids only there.
    links = film_links(genre_film_work, genre, person_film_work, person, hot).repartition("film")
    arrays = film_arrays(links.withColumn("rid", unpacked_key("rid")))
    doc = films.join(arrays, "film", "left")
    cols = {
        "id": F.col("id"),
        "imdb_rating": F.coalesce(F.col("rating"), F.lit(0.0)),
        "length": F.coalesce(F.col("length"), F.lit(0)),
        "genre": F.coalesce(F.col("genre"), empty_refs()),
        "title": F.col("title"),
        "description": F.col("description"),
    }
    for names_field, refs_field in ROLE_FIELDS.values():
        cols[names_field] = F.coalesce(F.col(names_field), empty_names())
        cols[refs_field] = F.coalesce(F.col(refs_field), empty_refs())
    return doc.select([cols[f.name].cast(f.dataType).alias(f.name) for f in schemas.MOVIE.fields]
                      + ([F.col("film").alias(key)] if key else []))


def genre_documents(genre: DataFrame, genre_film_work: DataFrame) -> DataFrame:
    """One document per genre with link rows; ``films_count`` counts link rows.

    The count is a partial aggregation per genre before the join, so a genre
    linked to most films still shuffles one row per map task.
    """
    counts = (genre_film_work.select(uuid_key("genre_id").alias("gid"))
              .where(F.col("gid").isNotNull())
              .groupBy("gid").agg(F.count(F.lit(1)).alias("films_count")))
    genres = genre.select(uuid_key("id").alias("gid"), "name", "description")
    return (genres.join(counts, "gid", "inner")
            .select(F.col("gid").alias("id"), "name", "description",
                    F.col("films_count").cast("int").alias("films_count")))


def person_documents(person: DataFrame, person_film_work: DataFrame) -> DataFrame:
    """One document per person with at least one link row, any role."""
    linked = (person_film_work.select(uuid_key("person_id").alias("pid"))
              .where(F.col("pid").isNotNull()).distinct())
    people = person.select(uuid_key("id").alias("pid"), F.col("full_name").alias("name"))
    return (people.join(linked, "pid", "left_semi")
            .select(F.col("pid").alias("id"), "name"))


def catalog_documents(cat, hot: list | None = None, key: str | None = None) -> dict[str, DataFrame]:
    """The three collections' documents, keyed by collection name; ``key`` as in :func:`movie_documents`."""
    others = {"genres": genre_documents(cat.genre, cat.genre_film_work),
              "persons": person_documents(cat.person, cat.person_film_work)}
    if key:
        others = {index: d.withColumn(key, packed_key("id")) for index, d in others.items()}
    return {"movies": movie_documents(cat.film_work, cat.person, cat.genre, cat.person_film_work,
                                      cat.genre_film_work, hot=hot, key=key)} | others
