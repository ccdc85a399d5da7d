"""Each stage of the corpus pipeline on rows made up for the test, with columns named like the stages' own."""

import random
from collections import Counter

import corpus_pipeline
import pytest

OTHERS = ("kept", "target", "draws", "source_size", "n_lines", "n_words", "_kept", "_rows", "_words", "shard", "a.b")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in OTHERS)


def prose(seed, words=60):
    r = random.Random(seed)
    return " ".join(r.choice(("the", "of", "and")) if r.random() < 0.3 else
                    "".join(r.choice("abcdefgh") for _ in range(r.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def table(spark):
    def build(rows):
        return spark.createDataFrame([(*r, *(f"{r[0]} {c}" for c in OTHERS)) for r in rows], SCHEMA)
    return build


def kept_rows(stage, spark, docs):
    """What the stage returns, after a check that it left the other columns as they were."""
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r[c] == f"{r.doc_id} {c}" for r in rows for c in OTHERS)
    return rows


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_no_documents(spark, table, stage):
    assert kept_rows(stage, spark, table([])) == []


def test_quality_rules(spark, table):
    docs = table([(1, prose(1), "en", "s"), (2, "too short", "en", "s"), (3, None, None, None),
                  (4, "buy it now and here " * 30, "en", "s"), (5, prose(5), None, None)])
    assert sorted(r.doc_id for r in kept_rows("quality rules", spark, docs)) == [1, 5]


def test_line_dedup(spark, table):
    docs = table([(i, f"Share this\n{prose(i)}", "en", f"s{i % 2}" if i < 40 else None) for i in range(60)]
                 + [(90, None, "en", "s0"), (91, "Share this", "en", "s9")])
    got = {r.doc_id: r.text for r in kept_rows("line dedup", spark, docs)}
    assert got == {i: prose(i) for i in range(60)} | {90: None, 91: "Share this"}


def test_near_duplicates(spark, table):
    docs = table([(i, prose(i % 20), "en", "s") for i in range(40)] + [(50, prose(3) + " end", "en", "s"), (60, None, "en", "s"),
                 (61, None, "en", "s"), (7, prose(7), "en", "s"), (None, prose(70), "en", "s")])
    assert {r.doc_id for r in kept_rows("near duplicates", spark, docs)} == {*range(20), 60, 61, None}
    assert len(kept_rows("near duplicates", spark, docs)) == 23


def test_source_mix(spark, table):
    docs = table([(i, prose(i, 50), "en", f"s{i % 3}") for i in range(300)] + [(900, None, "en", "s0")])
    taken = Counter(r.source for r in kept_rows("source mix", spark, docs))
    assert taken == {"s0": 201, "s1": 83, "s2": 167} and sum(taken.values()) == 451


def test_all_stages(spark, table, tmp_path):
    """From the table to packed sequences: every sequence is filled without gaps."""
    table([(i, prose(i, 80), "en", f"s{i % 3}") for i in range(90)]).drop("a.b").write.parquet(
        str(tmp_path / "documents.parquet"))
    ends = Counter()
    for p in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert ends and max(ends.values()) <= 1024
