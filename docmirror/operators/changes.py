"""Change detection: cursors, changed rows, affected films, paging, feed cleaning.

The cursors are few (one per source table), so the driver reads them and
turns them into literal bounds; ``modified > bound`` then reaches the Parquet
scan (or the JDBC query) as a pushed filter.  Everything downstream of the
bounds is set-based: changed ids are semi-joined to the link tables, never
collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmirror.functions.cursor import format_cursor, parse_cursor
from docmirror.functions.ids import packed_key, unpacked_key, uuid_key
from docmirror.operators.joins import split_join
from docmirror.operators.ranking import global_position

#: Entity tables that carry ``modified`` and the cursor key of each.
ENTITY_TABLES = ("film_work", "person", "genre")


def cursor_key(table: str) -> str:
    return f"{table}_last_modified"


# --- saved cursors --------------------------------------------------------------

def watermark_text(sync_state: DataFrame) -> DataFrame:
    """Each saved row with its value parsed and written back."""
    parsed = sync_state.withColumn("last_modified", parse_cursor("value"))
    return parsed.select("key", "value", "saved_at", "last_modified",
                         format_cursor("last_modified").alias("text"))


def watermark_state(sync_state: DataFrame) -> DataFrame:
    """Current cursor per key: the latest save, ties broken by the latest value."""
    parsed = sync_state.withColumn("last_modified", parse_cursor("value"))
    return (parsed.groupBy("key")
            .agg(F.max_by(F.struct("last_modified", "saved_at"),
                          F.struct("saved_at", "last_modified")).alias("cur"),
                 F.count(F.lit(1)).alias("saves"))
            .select("key", F.col("cur.last_modified").alias("last_modified"),
                    F.col("cur.saved_at").alias("saved_at"), "saves"))


def read_cursors(sync_state: DataFrame | None) -> dict[str, datetime | None]:
    """Current cursor per entity table, read to the driver (at most one row per key)."""
    out = {t: None for t in ENTITY_TABLES}
    if sync_state is None:
        return out
    keys = {cursor_key(t): t for t in ENTITY_TABLES}
    rows = (watermark_state(sync_state.where(F.col("key").isin(list(keys))))
            .select("key", "last_modified").collect())
    for r in rows:
        out[keys[r["key"]]] = r["last_modified"]
    return out


# --- changed rows ---------------------------------------------------------------

def changed(table: DataFrame, lo: datetime | None, hi: datetime | None = None) -> DataFrame:
    """Rows with ``lo < modified <= hi``; open bounds when None.  Null modified never qualifies."""
    cond = F.col("modified").isNotNull()
    if lo is not None:
        cond = cond & (F.col("modified") > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("modified") <= F.lit(hi))
    return table.where(cond)


def changed_ids(table: DataFrame, lo, hi=None) -> DataFrame:
    return changed(table, lo, hi).select(uuid_key("id").alias("id"), "modified")


def changed_rows(tables: dict[str, DataFrame], cursors: dict, bounds: dict | None = None) -> DataFrame:
    """``(source_table, id, modified)`` of every entity row after its cursor."""
    out = None
    for t in ENTITY_TABLES:
        part = changed_ids(tables[t], cursors.get(t), (bounds or {}).get(t)).select(
            F.lit(t).alias("source_table"), "id", "modified")
        out = part if out is None else out.unionByName(part)
    return out


def high_watermark(tables: dict[str, DataFrame], cursors: dict) -> DataFrame:
    """New cursor per table: greatest modified after the old cursor, else the old one."""
    out = None
    for t in ENTITY_TABLES:
        old = cursors.get(t)
        new = changed(tables[t], old).agg(F.max("modified").alias("m"))
        part = new.select(F.lit(cursor_key(t)).alias("key"),
                          F.coalesce(F.col("m"), F.lit(old).cast("timestamp")).alias("last_modified"))
        out = part if out is None else out.unionByName(part)
    return out


def table_bounds(tables: dict[str, DataFrame]) -> dict[str, datetime | None]:
    """Greatest modified per entity table now: the upper bound that fixes one pass."""
    out = {}
    for t in ENTITY_TABLES:
        out[t] = tables[t].agg(F.max("modified")).collect()[0][0]
    return out


# --- fan-out through links --------------------------------------------------------

def link_keys(links: DataFrame, target_col: str) -> DataFrame:
    """``(film, target)`` keys of a link table."""
    return links.select(uuid_key("film_work_id").alias("film"),
                        uuid_key(target_col).alias("target"))


def films_linked_to(links: DataFrame, target_col: str, targets: DataFrame,
                    hot: list | None = None) -> DataFrame:
    """Distinct film keys having a link row to one of ``targets`` (column ``id``)."""
    keys = links.select(packed_key("film_work_id").alias("film"),
                        uuid_key(target_col).alias("target")).where(F.col("target").isNotNull())
    hit = split_join(keys, targets.select(F.col("id").alias("target")).distinct(), "target",
                     "left_semi", hot, keep_key=False)
    return hit.distinct().select(unpacked_key("film").alias("film"))


def affected_films(film_work: DataFrame, person_film_work: DataFrame,
                   genre_film_work: DataFrame, changed_films: DataFrame,
                   changed_people: DataFrame, changed_genres: DataFrame,
                   hot_people: list | None = None) -> DataFrame:
    """``(id, modified, via_film, via_person, via_genre)`` of every film to rebuild."""
    t, f = F.lit(True), F.lit(False)
    reasons = (changed_films.select(F.col("id").alias("film"), t.alias("vf"), f.alias("vp"),
                                    f.alias("vg"))
               .unionByName(films_linked_to(person_film_work, "person_id", changed_people,
                                            hot_people)
                            .select("film", f.alias("vf"), t.alias("vp"), f.alias("vg")))
               .unionByName(films_linked_to(genre_film_work, "genre_id", changed_genres)
                            .select("film", f.alias("vf"), f.alias("vp"), t.alias("vg"))))
    flags = reasons.groupBy("film").agg(F.bool_or("vf").alias("via_film"),
                                        F.bool_or("vp").alias("via_person"),
                                        F.bool_or("vg").alias("via_genre"))
    films = film_work.select(uuid_key("id").alias("film"), "modified")
    return (films.join(flags, "film", "inner")
            .select(F.col("film").alias("id"), "modified", "via_film", "via_person", "via_genre"))


def fanout_per_change(film_work: DataFrame, links: DataFrame, target_col: str,
                      changed_targets: DataFrame, source_table: str,
                      hot: list | None = None) -> DataFrame:
    """Per changed person or genre, the number of distinct existing films linked to it."""
    films = film_work.select(uuid_key("id").alias("film"))
    keys = (link_keys(links, target_col).where(F.col("target").isNotNull())
            .join(films, "film", "left_semi"))
    targets = changed_targets.select(F.col("id").alias("target")).distinct()
    counts = (split_join(keys, targets, "target", "left_semi", hot)
              .groupBy("target").agg(F.countDistinct("film").alias("films")))
    return (targets.join(counts, "target", "left")
            .select(F.lit(source_table).alias("source_table"), F.col("target").alias("id"),
                    F.coalesce("films", F.lit(0)).cast("bigint").alias("films")))


# --- paging ---------------------------------------------------------------------

def page_by_modified(film_work: DataFrame, cursor, size: int = 100) -> DataFrame:
    """The oldest ``size`` film changes after ``cursor``, by (modified, id); a top-k plan."""
    cand = changed(film_work, cursor).select(uuid_key("id").alias("id"), "modified")
    page = cand.orderBy("modified", "id").limit(size)
    return page.withColumn("rank", F.row_number().over(Window.orderBy("modified", "id")))


def page_by_id(candidates: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` candidates with the smallest id, from the lowest id on."""
    page = candidates.select("id", "modified").orderBy("id").limit(size)
    return page.withColumn("rank", F.row_number().over(Window.orderBy("id")))


def paged_change_scan(film_work: DataFrame, cursor, size: int = 100) -> DataFrame:
    """Every film change after ``cursor`` in pages of ``size`` by (modified, id).

    Paging on the pair (modified, id) loses no row to tied timestamps; the
    page of each row follows from its global position, computed in parallel.
    """
    cand = changed(film_work, cursor).select(uuid_key("id").alias("id"), "modified")
    ranked = global_position(cand, ["modified", "id"])
    return ranked.select("id", "modified",
                         (F.floor(F.col("position") / size) + 1).cast("int").alias("page"),
                         (F.col("position") % size + 1).cast("int").alias("pos"))


# --- change feed ------------------------------------------------------------------

def dedupe_change_feed(change_feed: DataFrame) -> DataFrame:
    """One record per (table, row, modified), the first to arrive, with its copy count."""
    keyed = change_feed.withColumn("rid", uuid_key("row_id"))
    return (keyed.groupBy("source_table", "rid", "modified")
            .agg(F.min_by(F.struct("seq", "received_at"), F.struct("received_at", "seq")).alias("first"),
                 F.count(F.lit(1)).alias("copies"))
            .select(F.col("first.seq").alias("seq"), "source_table", F.col("rid").alias("row_id"),
                    "modified", F.col("first.received_at").alias("received_at"), "copies"))


def cursor_intervals(sync_state: DataFrame) -> DataFrame:
    """The cursor in force per key between consecutive saves.

    ``(key, cursor, valid_from, valid_to)``; the last interval is open.  Built
    from the state log only, which holds one row per save.
    """
    parsed = sync_state.withColumn("cursor", parse_cursor("value"))
    saves = (parsed.groupBy("key", "saved_at")
             .agg(F.max_by("cursor", "cursor").alias("cursor")))
    w = Window.partitionBy("key").orderBy("saved_at")
    return saves.select("key", "cursor", F.col("saved_at").alias("valid_from"),
                        F.lead("saved_at").over(w).alias("valid_to"))


def cursor_in_force(records: DataFrame, sync_state: DataFrame, time_col: str = "received_at",
                    bucket_seconds: int = 86_400) -> DataFrame:
    """Attach the cursor in force at each record's ``time_col`` (an as-of join).

    Intervals are cut into time buckets and joined on (key, bucket) plus the
    range condition, so each record meets only the few intervals of its
    bucket instead of every save of its key.
    """
    iv = cursor_intervals(sync_state)
    b = F.lit(bucket_seconds)
    # The open last interval reaches the newest record (one scalar, read once).
    newest = records.agg(F.max(time_col)).collect()[0][0]
    end = F.coalesce("valid_to", F.lit(newest).cast("timestamp"), F.col("valid_from"))
    first = F.floor(F.unix_seconds("valid_from") / b)
    last = F.floor(F.unix_seconds(end) / b)
    iv_b = iv.select("*", F.explode(F.sequence(first.cast("bigint"),
                                               F.greatest(first, last).cast("bigint")))
                     .alias("bucket"))
    rec_bucket = F.floor(F.unix_seconds(time_col) / b)
    rec = records.withColumn("bucket", rec_bucket.cast("bigint")) \
        .withColumn("key", F.concat(F.col("source_table"), F.lit("_last_modified")))
    cond = [rec["key"] == iv_b["key"], rec["bucket"] == iv_b["bucket"],
            iv_b["valid_from"] <= rec[time_col],
            iv_b["valid_to"].isNull() | (rec[time_col] < iv_b["valid_to"])]
    joined = rec.join(iv_b, cond, "left")
    return joined.select(rec["*"], iv_b["cursor"]).drop("bucket", "key")


def late_changes(change_feed: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Records whose modified was already at or behind the cursor in force on arrival."""
    with_cursor = cursor_in_force(change_feed, sync_state)
    late = (F.col("cursor").isNotNull() & F.col("modified").isNotNull()
            & (F.col("modified") <= F.col("cursor")))
    return with_cursor.where(late).select("seq", "source_table", "row_id", "modified",
                                          "received_at", "cursor")


def changes_by_day(change_feed: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Deliveries, distinct records and late deliveries per table and UTC day of arrival."""
    from docmirror.operators.bulk import utc_date
    with_cursor = cursor_in_force(change_feed, sync_state)
    late = (F.col("cursor").isNotNull() & F.col("modified").isNotNull()
            & (F.col("modified") <= F.col("cursor")))
    return (with_cursor.groupBy("source_table", utc_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct("seq").alias("records"),
                 F.count(F.when(late, 1)).alias("late")))


def change_lag_quantiles(change_feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of arrival lag (seconds) per table, exact record counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per group: the
    relative rank error is at most 1/``accuracy``, well inside one percent.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("modified")) / F.lit(1e6)
    return (change_feed.where(F.col("modified").isNotNull())
            .select("source_table", lag.alias("lag"))
            .groupBy("source_table")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("source_table", "records", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def drop_seen(batch: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(id, modified)`` pairs into those not yet handled and the grown seen set.

    Pairs compare null-safely, so a row without ``modified`` is seen once; a
    newer ``modified`` of a seen id passes.  Returns ``(new, seen ∪ new)``.
    """
    pairs = batch.select("id", "modified").distinct()
    cond = (pairs["id"].eqNullSafe(seen["id"])) & (pairs["modified"].eqNullSafe(seen["modified"]))
    new = pairs.join(seen, cond, "left_anti")
    return new, seen.select("id", "modified").unionByName(new)


#: Steps in which a pass offers films for rebuilding, in order, and the flag of
#: :func:`affected_films` that tells which films each one offers.
OFFER_STEPS = {"genre": "via_genre", "person": "via_person", "film_work": "via_film"}


def first_offers(affected: DataFrame) -> DataFrame:
    """``(step, id, modified, passed)``: every film each step of a pass offers, and whether it is passed on.

    A film is passed on where its pair of id and modified (nulls are equal) comes up
    first.  All steps are judged in one aggregation, so no step waits for the set of
    films seen before it.
    """
    steps = F.array_compact(F.array(*[F.when(F.col(flag), F.struct(F.lit(n).alias("n"), F.lit(step).alias("step")))
                                      for n, (step, flag) in enumerate(OFFER_STEPS.items())]))
    offers = affected.select("id", "modified", F.explode(steps).alias("offer")).distinct()
    pairs = offers.groupBy("id", "modified").agg(F.sort_array(F.collect_set("offer")).alias("offers"))
    return (pairs.select("id", "modified", F.posexplode("offers").alias("place", "offer"))
            .select("offer.step", "id", "modified", (F.col("place") == 0).alias("passed")))
