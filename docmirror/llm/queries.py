"""The operators of this subpackage applied to the tables of a folder.

Each function takes ``(spark, base)`` and returns one row per input row (or
piece, or ranked match) with its id and figures to check the result by.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.filter_audit import audit_filters
from docmirror.llm.html_text import extract_text
from docmirror.llm.line_dedup import drop_boilerplate
from docmirror.llm.mixing import mix_sources
from docmirror.llm.near_dedup import near_duplicates
from docmirror.llm.packing import pack_documents
from docmirror.llm.pieces import decode_ids, encode_texts
from docmirror.llm.quality import SPACES, judge_quality
from docmirror.llm.resampling import resample
from docmirror.llm.sharding import shard_by_metadata
from docmirror.llm.suffix_dedup import remove_repeats
from docmirror.llm.tables import staged, text_table
from docmirror.llm.topk import integer_vectors, search
from docmirror.llm.warc import round_trip


def site_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that over one percent of their source's documents repeat."""
    docs = text_table(spark, base, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, "source").select("doc_id", "n_lines", "n_dropped", "text")


def shards_by_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Place every document in one of 16 shards of near-equal bytes."""
    docs = text_table(spark, base, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "length": F.log(F.col("size").cast("double"))}
    placed = shard_by_metadata(rows, dimensions, ["doc_id", "text_crc32"], "size", shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = judge_quality(text_table(spark, base, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def with_word_count(docs: DataFrame, name: str = "size") -> DataFrame:
    """Add the number of words of ``text``: runs of characters other than white space."""
    spaced = F.translate(F.coalesce("text", F.lit("")), SPACES, " " * len(SPACES))
    return docs.withColumn(name, F.size(F.array_remove(F.split(spaced, " +"), "")).cast("long"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = with_word_count(text_table(spark, base, "documents")).select("doc_id", "source", "size")
    mixed = mix_sources(docs, "source", "size", ["doc_id", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; the vocabulary lies in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(text_table(spark, base, "documents"), tokenizer)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its digest and the record it revisits."""
    read = round_trip(text_table(spark, base, "pages"), "page_id", "url", "html")
    return read.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = staged(integer_vectors(text_table(spark, base, "embeddings"), "vec_id", "embedding"), "vectors")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(text_table(spark, base, "pages").select("page_id", "url", "html"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates(text_table(spark, base, "documents"), words=4)


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that start earlier in the corpus."""
    cut = remove_repeats(text_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def encoded_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document as SentencePiece ids and back, told by digests; the model lies in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = decode_ids(encode_texts(text_table(spark, base, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like(spark: SparkSession, base: str) -> DataFrame:
    """Five percent of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = resample(text_table(spark, base, "documents"), text_table(spark, base, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def filter_orders(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters keep and remove per source, in every order."""
    return audit_filters(text_table(spark, base, "documents").select("doc_id", "source", "text"), text_table(spark, base, "labels"))
