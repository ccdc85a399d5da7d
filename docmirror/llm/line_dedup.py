"""Boilerplate lines: drop lines that many of a site's pages repeat.

Only built-in functions are used.  The lines over the ratio are few per site
(at most the mean number of lines per page divided by the ratio), so the text
itself never moves line by line: each page filters its own lines against its
site's short list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.llm.tables import staged


def _line_key(line: Column) -> Column:
    """128-bit key of a line without surrounding white space; null for a blank line."""
    text = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(text != "", F.unhex(F.md5(text)))


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """The lines that over ``ratio`` of a host's pages hold: one row per host with ``_drop``, their keys.

    Equal pages of a host count as one, so that copies of a page do not turn
    its own lines into boilerplate.
    """
    page = pages.select(F.col(host).alias("_host"), F.md5(F.coalesce(text, F.lit(""))).alias("_page"),
                        F.split(F.col(text), "\n").alias("_lines"))
    totals = page.groupBy("_host").agg(F.count_distinct("_page").alias("_total"))
    held = (page.select("_host", F.unhex("_page").alias("_page"), F.explode("_lines").alias("_line"))
            .select("_host", "_page", _line_key(F.col("_line")).alias("_key")).where(F.col("_key").isNotNull())
            .groupBy("_host", "_key").agg(F.count_distinct("_page").alias("_n"))
            .where(F.col("_n") >= min_pages))
    return (held.join(totals, held["_host"].eqNullSafe(totals["_host"]))
            .where(F.col("_n") > ratio * F.col("_total"))
            .groupBy(held["_host"]).agg(F.collect_list("_key").alias("_drop")))


def drop_boilerplate(pages: DataFrame, host: str, text: str = "text", ratio: float = 0.01,
                     min_pages: int = 5) -> DataFrame:
    """Remove from ``text`` the lines that more than ``ratio`` of the host's pages hold.

    Otherwise different pages hardly ever share a whole line by chance, and most
    boilerplate stands in one section or template of a site only, so one page in
    a hundred is enough.  A line also needs ``min_pages`` different pages to count,
    so small hosts lose nothing by chance.  Lines are compared without surrounding white space;
    blank lines stay.  Adds ``n_lines`` and ``n_dropped``.  Null hosts form one
    host; a null text stays null with no lines, and an empty one has one blank
    line.  Every input row gives one row, repeated rows included.  Input columns
    with the names of added ones are replaced.
    """
    pages = pages.drop("n_lines", "n_dropped")
    drop = staged(boilerplate_lines(pages, host, text, ratio, min_pages), "boilerplate")
    lines = F.split(F.col(text), "\n")
    marked = pages.join(drop, F.col(host).eqNullSafe(F.col("_host")), "left")
    kept = F.when(F.col("_drop").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_drop", _line_key(x)), F.lit(False))))
    marked = marked.withColumn("_kept", kept).withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
    return (marked.withColumn("n_dropped", F.when(F.col(text).isNull(), F.lit(0).cast("long"))
                              .otherwise(F.col("n_lines") - F.size("_kept")))
            .withColumn(text, F.array_join("_kept", "\n"))
            .select(*pages.columns, "n_lines", "n_dropped"))
