"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, base)``, works
on all rows the step before kept and returns a DataFrame; all but the last keep
the columns of ``docs``, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.line_dedup import drop_boilerplate
from docmirror.llm.mixing import mix_sources, mixed_rows
from docmirror.llm.near_dedup import near_duplicates
from docmirror.llm.packing import pack_documents
from docmirror.llm.quality import judge_quality
from docmirror.llm.queries import with_word_count
from docmirror.llm.tables import staged, text_table


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all others inside ``_row``, where a step's own columns can't clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.struct(F.lit(0))).alias("_row"))


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that :func:`_apart` made."""
    inside = set(rows.schema["_row"].dataType.names)
    return rows.select(*[F.col("_row")[c].alias(c) if c in inside else F.col(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    # Written with all statistics: were they pruned, Spark would work them out again inside each other.
    return _together(staged(judge_quality(_apart(docs, "text", "lang")), "quality").where("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take lines out of documents that over one percent of their source's documents repeat."""
    return _together(drop_boilerplate(_apart(docs, "source", "text"), "source"), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    groups = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.first("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")).where("not _kept or _rows > 1")
    marked = _apart(docs, "doc_id", "text").join(groups, "doc_id", "left").where(F.coalesce("_kept", F.lit(True)))
    once = marked.where(F.coalesce("_rows", F.lit(1)) == 1)
    return _together(once.unionByName(marked.where("_rows > 1").dropDuplicates(["doc_id", "text"])), docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    sized = with_word_count(_apart(docs, "doc_id", "source", "text"), "_words")
    return _together(mixed_rows(mix_sources(sized, "source", "_words", ["doc_id"])), docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens; the vocabulary lies in ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_dedup),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's rows are written and read again."""
    docs = text_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
