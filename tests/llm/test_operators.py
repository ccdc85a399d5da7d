"""The text operators against brute force, on small rows made up for the tests."""

import hashlib
import io
import os
import random
import re
import time
import zlib

import pytest

from docmirror.llm import html_text, warc
from docmirror.llm.line_dedup import drop_boilerplate
from docmirror.llm.mixing import deal_blocks, mix_sources, mixed_rows, share_targets
from docmirror.llm.near_dedup import near_duplicates
from docmirror.llm.packing import pack_documents, plan_sequences
from docmirror.llm.quality import judge_quality
from docmirror.llm.sharding import shard_by_metadata
from docmirror.llm.suffix_dedup import front_code, merge_runs, remove_repeats
from docmirror.llm.topk import integer_vectors, search
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard string"


def prose(seed, words):
    r = random.Random(seed)
    return " ".join(r.choice(("the", "of", "and")) if r.random() < 0.3 else
                    "".join(r.choice("abcdefgh") for _ in range(r.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(0, 120)
    rows = [(i, prose(i, 20 + i), "en", f"s{i % 3}") for i in range(1, 40)]
    rows += [(100, base, "en", "s0"), (101, base, None, None), (102, base + " end", "fr", "s1"),
             (103, prose(7, 40) + base[:300], "en", "s1"), (104, None, "en", "s2"), (105, "", None, "s2"),
             (106, "one two", "de", "s2"), (107, "é" * 3000, "de", "s0"), (108, "ab " * 400, "de", "s0")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_quality_counts(docs, empty):
    for r in judge_quality(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        grams = {}
        for i in range(len(words) - 4):
            grams.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {j for at in grams.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 5 * len(repeated) > len(words))
    assert judge_quality(empty).count() == 0


def test_stop_words_of_other_languages(spark):
    """Texts in capitals or in a language without listed stop words are kept; without stop words the others are not."""
    r = random.Random(5)
    russian = " ".join("".join(r.choice("абвгдежзиклмнопрст") for _ in range(6)) for _ in range(80))
    bare = " ".join("".join(r.choice("bcdfghkm") for _ in range(6)) for _ in range(80))
    rows = [(1, russian, "ru"), (2, russian, None), (3, prose(3, 80).upper(), "en"), (4, bare, "pl"),
            (5, bare, "en"), (6, bare, None), (7, bare, "en-GB")]
    docs = spark.createDataFrame([(*x, "s", "x", "y") for x in rows], SCHEMA)
    assert {x.doc_id for x in judge_quality(docs).where("kept").collect()} == {1, 2, 3, 4}
    assert {x.doc_id for x in judge_quality(docs.drop("lang")).where("kept").collect()} == {1, 2, 3}


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [found[i].component_id for i in (100, 101, 102, 103, 104, 105)] == [100, 100, 100, 103, 104, 105]
    assert [found[i].kept for i in (100, 101, 104)] == [True, False, True] and found[104].n_shingles == 0
    assert near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty):
    seen, want = set(), {}
    for i, text in sorted(texts(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(data[j:j + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert got == want
    assert remove_repeats(empty).count() == 0


def test_merge_of_front_coded_runs():
    r = random.Random(3)
    runs = [sorted(bytes(r.choice(b"ab") for _ in range(r.randint(0, 9))) for _ in range(n)) for n in (0, 1, 30, 50, 7)]
    coded = [iter([(n, s, None) for n, s in zip(front_code(run)[0], run)]) for run in runs]
    merged = list(merge_runs(coded))
    everything = sorted(s for run in runs for s in run)
    assert [s for _, s, _ in merged] == everything
    assert [n for n, _, _ in merged] == front_code(everything)[0]


def test_packing(docs, empty):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer)
    pieces = pack_documents(docs, tokenizer, capacity=256).collect()
    sequences, by_doc = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_doc.setdefault(p.doc_id, []).append(p)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    for i, text in texts(docs).items():
        ids = whole.encode(text, add_special_tokens=False).ids + [2]
        assert sum(p.length for p in by_doc[i]) == len(ids)
        for p in by_doc[i]:
            data = b"".join(t.to_bytes(4, "little") for t in ids[p.start:p.start + p.length])
            assert p.ids_crc32 == zlib.crc32(data)
    assert pack_documents(empty, tokenizer).count() == 0


def test_plan_keeps_every_piece():
    counts = {n: n % 7 + 1 for n in range(1, 101)}
    plan, got = plan_sequences(counts, 100), {}
    for lengths, number in plan:
        assert sum(lengths) <= 100 and sum(3 * n > 100 for n in lengths) <= 2
        for n in lengths:
            got[n] = got.get(n, 0) + number
    assert got == counts


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "é"), (5, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, "page_id", "url", "html", str(tmp_path / "warc"))
    read = {r.record_id: r for r in warc.read_archives(archives, with_payload=True).collect()}
    assert [(read[i].record_type, read[i].refers_to, read[i].payload_bytes) for i in range(1, 6)] == [
        ("response", None, 200), ("revisit", 1, 200), ("response", None, 0), ("response", None, 2), ("response", None, 2)]
    assert bytes(read[4].payload).decode() == "é"
    broken = warc.encode_record(1, "u", b"abc", None, "1970-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(broken[:-12])))


def test_main_text():
    page = """<body><nav><a href=x>Menu</a></nav><div class="cookie-notice"><p>We use cookies, yes.</p></div>
    <article><h1>Title</h1><p>First &amp; long, with commas, here.<p>Second<br>line</article>
    <section id="comments"><p>nice, post, really</p></section><script>var a = "<p>";</script></body>"""
    assert html_text.main_text(page) == "Title\nFirst & long, with commas, here.\nSecond line"
    assert html_text.main_text("") == ""


def test_article_inside_named_elements():
    """A name, a role or a form does not drop the article itself, nor parts named after their subject."""
    article = """<h1>Title</h1><p>First, with commas, and some length to it.</p>
    <section id="related-work"><h2 id="sharing-data">Sharing data</h2><p>Others did so, too.</p></section>
    <pre><span class="comment"># note</span> x = 1</pre>"""
    want = "Title\nFirst, with commas, and some length to it.\nSharing data\nOthers did so, too.\n# note x = 1"
    extras = """<div class="sidebar"><p>Hot, new, offers.</p></div><div id="comments" class="comments-area">
    <article class="comment"><p>Nice, post.</p></article><article class="comment"><p>Yes, very.</p></article></div>"""
    for start, end in (("<div class='site has-sidebar'>", "</div>"), ("<form id=f>", "</form>"),
                       ("<div role=form>", "</div>"), ("<main><div class=widget>", "</div></main>")):
        for tag in ("article", "main") if "main" not in start else ("article",):
            page = f"<body>{start}<{tag}>{article}</{tag}>{extras}{end}<form><p>Search, here.</p></form></body>"
            assert html_text.main_text(page) == want, page
        plain = "<div><p>One, two, three, and more of it.</p><p>Four, five, and the end.</p></div>"
        page = f"<body>{start}{plain}<div class=sidebar><p>Offers.</p></div>{end}</body>"
        assert html_text.main_text(page) == "One, two, three, and more of it.\nFour, five, and the end.", page


def test_text_in_several_sections():
    """Without an <article>, short sections and what stands between sections belong to the text."""
    long = "".join(f"<p>Part {i}, with commas, and more, {'word ' * 40}</p>" for i in range(6))
    menu = "<div><a href=a>One</a> <a href=b>Two</a></div>"
    for start, end in (("<div class=part>", "</div>"), ("<section>", "</section>"),
                       ("<div class=column><div>", "</div></div>")):
        page = f"""<body>{menu}<div id=page><h2>Start</h2>{start}{long}{end}<h2>Code</h2><pre>x = 1</pre>{menu}
        <ul><li>a point</li></ul><blockquote>Said so.</blockquote>{start}<p>The end.</p>{end}</div>{menu}
        <div class=legal>All rights reserved</div></body>"""
        got = html_text.main_text(page).split("\n")
        assert [x for x in got if not x.startswith("Part ")] == [
            "Start", "Code", "x = 1", "a point", "Said so.", "The end."], got
        assert len(got) == 12


def test_pages_cut_off_anywhere():
    """A page that ends too early gives a beginning of its text and no markup, however it goes on."""
    page = """<!DOCTYPE html><html><head><title>T</title></head><body><!-- a > b --><article class='x'><p>Tea &amp; milk, 3 < 4,
    <a href="http://x/y?a=1&amp;b=2" title='a > b'>or so</a>.</p><script>if (a<b) "</p>"</script><p>The end.</p></article>"""
    whole = html_text.main_text(page)
    assert whole == "Tea & milk, 3 < 4, or so.\nThe end."
    for end in range(len(page)):
        assert whole.startswith(html_text.main_text(page[:end])), page[:end]
    assert html_text.main_text("<p>R&D and AT&T") == "R&D and AT&T"


def test_pages_of_broken_markup_take_linear_time():
    for piece in ("<!--", "<a ", "</", "<![CDATA[", "<a href='", "&#", "<div><p>", "<b>", "<b><div></b>", "<title>"):
        start = time.process_time()
        html_text.main_text(piece * (400_000 // len(piece)))
        assert time.process_time() - start < 20, piece


def test_boilerplate_lines(spark, empty):
    rows = [(i, f"Subscribe\n{prose(i, 5)}", None, "host") for i in range(20)] + [(99, None, None, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r.doc_id: r for r in drop_boilerplate(docs, "source").collect()}
    assert len(got) == 21 and got[3].text == prose(3, 5) and got[3].n_dropped == 1 and got[99].text is None
    assert drop_boilerplate(empty, "source").count() == 0


def test_boilerplate_of_one_section(spark):
    """A line on 3% of a large site's pages goes; lines on 4 pages, or on half a percent of them, stay."""
    def text(i):
        return "\n".join([prose(i, 8)] + ["All rights reserved."] * (i < 36) + ["A quote"] * (i < 4) + ["A saying"] * (i < 6))

    docs = spark.createDataFrame([(i, text(i), None, "host", "x", "y") for i in range(1200)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_boilerplate(docs, "source").collect()}
    assert got == {i: text(i).replace("\nAll rights reserved.", "") for i in range(1200)}


def test_top_scores(spark):
    r = random.Random(1)
    rows = [(i, [r.uniform(-1, 1) for _ in range(9)]) for i in range(300)] + [(300, None), (301, [float("nan")])]
    vectors = integer_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    ints = {i: [int(256 * x // 1) for x in v] for i, v in rows[:300]}
    want = [(q, k + 1, i, -s) for q in range(0, 300, 50) for k, (s, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(ints[q], ints[i])), i) for i in ints if i != q)[:5])]
    got = search(vectors, vectors.where("vec_id % 50 = 0")).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == want


def test_shards(docs, empty):
    sized = docs.withColumn("size", F.coalesce(F.length("text"), F.lit(0)) + 1)
    got = shard_by_metadata(sized, {"lang": F.col("lang"), "id": F.col("doc_id")}, ["doc_id"], "size", shards=4).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_metadata(sized.where("false"), {"id": F.col("doc_id")}, ["doc_id"], "size", shards=4).count() == 0


def test_mixing(docs):
    assert share_targets([10, 100, 100], [3, 1, 2], 300, 2) == [20, 280 / 3, 560 / 3]
    assert deal_blocks([5, 7], 3, 1).sum(axis=0).tolist() == [5, 7]
    sized = docs.withColumn("size", F.coalesce(F.length("text"), F.lit(0)))
    mixed = mix_sources(sized, "source", "size", ["doc_id"])
    rows = mixed.collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * len(r.draws) for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
    assert mixed_rows(mixed).count() == sum(len(r.draws) for r in rows)


def test_mix_of_any_size(spark):
    """Sources of 10^15 words can be mixed; shards are many, near-equal and hold each source's share."""
    rows = [(i, f"s{i % 3}", 10**12 + i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(docs, "source", "size", ["doc_id"], groups=4, shard_size=10**14).cache()
    taken = mixed.agg(F.sum(F.col("size") * F.size("draws"))).first()[0]
    assert abs(taken - 4.5e15) < 2e12
    draws = mixed.select("source", F.explode("draws").alias("d")).select("source", "d.shard", "d.position").collect()
    shards = {s: [d for d in draws if d.shard == s] for s in {d.shard for d in draws}}
    assert sorted(shards) == list(range(48)) and max(map(len, shards.values())) < 2 * len(draws) / 48
    for group in range(4):  # sources weigh 3, 1, 2, the first at most twice its size
        own = [d.source for s in range(12 * group, 12 * group + 12) for d in shards[s]]
        assert abs(own.count("s0") / len(own) - 4 / 9) < 0.02
