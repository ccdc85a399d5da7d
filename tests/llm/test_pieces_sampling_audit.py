"""Piece encoding, importance resampling and the filter audit against the library and brute force, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from itertools import permutations

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmirror.llm import pieces
from docmirror.llm.filter_audit import audit_filters, repeated_slots
from docmirror.llm.resampling import draw_top, resample

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, source string, ids string, score string, mask int, position int"
FILTERS = "ABCDE"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)

    def prose(words, pool):
        return " ".join(r.choice(pool) for _ in range(words))

    pool = ["".join(r.choice("abcdefgh") for _ in range(r.randint(1, 6))) for _ in range(400)]
    texts = [prose(r.randint(1, 400), pool[: r.choice((30, 400))]) for _ in range(60)]
    texts += [texts[0]] * 3 + [texts[5].upper(), texts[7] + " #tag", None, "", None, "中文 é\u0085x 1-2", "x" * 5000, " \n\t ", texts[9] + " A B C"]
    out = [(i, t, (None, "", "s1", "s2")[i % 4]) for i, t in enumerate(texts)]
    return [(*row, "x", "x", 1, 1) for row in [*out, out[1]]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# --- pieces -------------------------------------------------------------------------------

LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab er▁\n 0é<s>/"), st.characters(exclude_categories=["Cs"]))), max_size=4))
def test_pieces_equal_the_library(texts):
    for text, ids in zip(texts, pieces.encode(texts, pieces.load_pieces(MODEL))):
        assert ids.tolist() == LIBRARY.encode(text)
        assert pieces.decode(ids, pieces.load_pieces(MODEL)) == LIBRARY.decode(LIBRARY.encode(text))


def test_long_texts_without_spaces():
    r = random.Random(1)
    for text in ("a" * 200_000, " " * 200_000, "".join(r.choice("abcxyz") for _ in range(20_000)), "ab" * 50_000, "가" * 50_000):
        assert pieces.encode([text], pieces.load_pieces(MODEL))[0].tolist() == LIBRARY.encode(text)


def test_ids_that_form_no_text_decode_like_the_library():
    p = pieces.load_pieces(MODEL)
    broken = p.byte_ids[[0xE4, 0xB8, 65, 0xFF]]
    assert pieces.decode(broken, p) == LIBRARY.decode(broken.tolist())


def test_pieces_of_a_table(docs, empty, rows):
    coded = pieces.decode_ids(pieces.encode_texts(docs, MODEL), MODEL)
    got = sorted((r["doc_id"], list(r["ids"]), r["decoded"], r["score"]) for r in coded.collect())
    assert got == sorted((r[0], LIBRARY.encode(r[1] or ""), LIBRARY.decode(LIBRARY.encode(r[1] or "")), "x") for r in rows)
    assert pieces.decode_ids(pieces.encode_texts(empty, MODEL), MODEL).count() == 0


# --- resampling ----------------------------------------------------------------------------

def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def brute_force_draw(rows, target, percent):
    corpus, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((corpus, [r[1] for r in rows]), (wanted, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    s_all, t_all = sum(corpus) + 10_000, sum(wanted) + 10_000
    gain = [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus, wanted)]
    out, able = [], []
    for doc_id, text, *_ in rows:
        n_words, buckets = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(buckets), weight, score))
        if n_words >= 20:
            able.append((-score, doc_id))
    drawn = sorted(able)[: percent * len(able) // 100]
    return sorted(out), [doc_id for _, doc_id in drawn]


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_resampling_draws_what_brute_force_draws(spark, docs, rows, percent):
    target = [rows[3][1], "Abc abd é", None]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    figures, drawn = brute_force_draw(rows, target, percent)
    assert sorted((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == figures
    ranked = sorted((r["rank"], r["doc_id"]) for r in got if r["rank"])
    assert ranked == list(enumerate(drawn, 1)) and drawn


def test_resampling_an_empty_table(spark, docs, empty):
    assert resample(empty, docs).count() == 0
    assert resample(docs, empty).where("rank is not null").count() > 0


def test_many_equal_scores_at_the_cutoff(spark):
    scored = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 10, 5).otherwise(1).cast("long").alias("score"),
                                      (F.col("id") % 3 > 0).alias("eligible"))
    for k in (1, 6, 7, 1000, 2000):
        ranked = sorted((r["rank"], r["doc_id"]) for r in draw_top(scored, k).where("rank is not null").collect())
        assert ranked == list(enumerate([i for i in range(3000) if i % 3][:k], 1))


# --- filter audit -----------------------------------------------------------------------------

def failed(rows):
    """Failed filters of each row, straight from their definitions."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append("".join(f for f, fails in zip(FILTERS, (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), any(d < doc_id and (t or "") == text for d, t, *_ in rows))) if fails))
    return out


def brute_force_audit(rows, good, toxic):
    """Apply every order step by step to the documents themselves."""
    faults, out, removals = failed(rows), {}, {}
    parts = {r[2] or "" for r in rows}
    for part in parts:
        own = [(r[0], f) for r, f in zip(rows, faults) if (r[2] or "") == part]
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if name in f]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                redundant = sum(name in f for _, f in own) - len(gone)
                left = [(d, f) for d, f in left if name not in f]
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(f == name for _, f in own),
                                                   sum(d in good for d in gone), sum(d in toxic for d in gone)]
    return {key: (*figures, removals[key[0], key[1][key[2] - 1]]) for key, figures in out.items()}


def test_audit_equals_applying_every_order(spark, docs, empty, rows):
    good, toxic = {0, 1, 5, 60, 61, 63}, {2, 5, 62, 65}
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(0, 66)], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert got == brute_force_audit(rows, good, toxic) and len(got) == 3 * 600
    assert audit_filters(empty, labels).count() == 0


def test_sketch_holds_every_repeat_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64(F.col("id") % 19_000).alias("key"))
    from docmirror.llm.filter_audit import maybe_repeated
    maybe = keys.withColumn("maybe", maybe_repeated(keys, repeated_slots(keys, 20_000)))
    marked = maybe.where("maybe").count()
    real = keys.groupBy("key").count().where("count > 1").count()
    assert real == 1000 and maybe.where("maybe").select("key").distinct().count() >= real and marked < 2400
