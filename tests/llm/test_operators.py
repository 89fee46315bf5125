"""Each corpus operator against a plain version of itself, on small rows with nulls, repeats and odd texts."""

import base64
import gzip
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanread.llm import line_dedup, ngram_join, packing, pieces, quality_rules, secret_scan, toxicity, url_filter, vector_dedup, warc
from fanread.llm.tables import components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
VOCABULARY = "amber birch cedar delta ember flint grove heron inlet juniper kelp lagoon maple north ocean pine quartz river stone tide".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    plain = [prose(rng, 120) for _ in range(12)]
    near = [t.replace(t.split()[60], "changed", 1) for t in plain[:4]]
    return [*plain, *near, plain[0], plain[0], None, "", " \n\t", "one two", "ONE  two", "same same same same same same same", prose(rng, 3000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, lang string, row string")


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    least = {n: n for e in edges for n in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    assert {n: got.get(n, n) for n in least} == least
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_url_rules_and_model(spark):
    urls = ["https://a.Example.NET/en/1", "http://example.net/de?x=1", "https://shop.example.com/de/2", "https://b.example.org/fr/3#top", "net/", None, "", "http://host", "https://notnet/x", "ftp://a.net"]
    rows = [(i, u, "clash") for i, u in enumerate(urls * 12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(rows)
    assert [got[i]["rule"] for i in range(10)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, None]
    assert [got[i]["verdict"] for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (got[0]["host"], got[0]["path"], got[4]["host"], got[7]["path"]) == ("a.example.net", "/en/1", "", "")
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_learns_from_labels(spark):
    rng = random.Random(2)
    urls = [(f"http://{'x' * rng.randrange(3, 9)}.site/{'9' * 12 if bad else 'page'}{rng.randrange(99)}", bad) for bad in (0, 1) for _ in range(300)]
    frame = spark.createDataFrame(urls, "url string, blocked int")
    host, path = url_filter.host_and_path(F.col("url"))
    frame = frame.select("url", host.alias("host"), path.alias("path"), "blocked", F.col("url").contains("7").alias("held_out"))
    scored = url_filter.fit(frame.where("NOT held_out")).block_probability(frame.where("held_out")).collect()
    assert sum((r["block_probability"] > 0.5) == bool(r["blocked"]) for r in scored) > 0.95 * len(scored) > 0


def test_warc_records(spark):
    html = "<html><head><title>A &amp; B</title><script>x<1</script></head><body><p>One <b>two</b><br>three</p><a href='/next'>go</a><!-- gone"
    rows = [(1, "http://x/", html, {"Server": "s"}), (2, None, None, None)]
    responses = spark.createDataFrame(rows, "row int, target_uri string, payload string, response_headers map<string,string>")
    got = {(r["row"]["row"], r["warc_type"]): r for r in warc.derive_records(responses).withColumn("record", warc.serialised()).collect()}
    assert len(got) == 4
    text, meta = got[1, "conversion"], got[1, "metadata"]
    assert text["content"] == "A & B\nOne two\nthree\ngo"
    assert meta["content"] == "header-Server: s\r\ntitle: A & B\r\noutlink: /next\r\n"
    assert text["refers_to"] == meta["refers_to"] and text["record_id"] != meta["record_id"]
    assert text["source_digest"] == warc.digest(html.encode()) and text["block_digest"] == warc.digest(text["content"].encode())
    head, body = text["record"].split("\r\n\r\n", 1)
    assert f"WARC-Refers-To: {text['refers_to']}" in head and body == text["content"] + "\r\n\r"
    assert got[2, "conversion"]["content"] == ""


def test_links_and_text_of_odd_markup():
    # Made-up markup with the oddities that crawled pages have.
    links = lambda html: re.findall("outlink: (.*)\r\n", warc.described(html, []))
    assert links('<a data-href="/x" href="/real">') == ["/real"]
    assert links("<!-- <a href=/gone> --><a href=/a href=/b><A\nHREF = '/c d'><abbr href=/no><script><a href=/js></script>") == ["/a", "/c d"]
    assert links('<a title="a > b" href="/q">') == ["/q"] and warc.visible_text('<a title="a > b" href="/q">go</a> on') == "go on"
    assert warc.visible_text("<p don't>it's</p> 1 < 2<script-x>shown</script-x>") == "it's\n1 < 2\nshown"
    assert warc.described("<!--<title>no</title>--><title>a <b> c</TITLE>", []) == "title: a <b> c\r\n"
    start = time.monotonic()
    for part in ("<a ", "<a href='", '<a b="', "<script>", "<!--", "<a =", "<title>"):
        assert isinstance(warc.visible_text(part * 100_000) + warc.described(part * 100_000, []), str)
    assert time.monotonic() - start < 20


def test_captures_have_their_own_record_ids(spark):
    rows = [("http://a.example/", "<p>x", day) for day in ("2026-01-01", "2026-01-02", None)]
    records = warc.derive_records(spark.createDataFrame(rows, "target_uri string, payload string, response_date string"))
    assert records.select("record_id").distinct().count() == 6


def test_written_records_keep_the_source_digest(spark):
    pages = spark.createDataFrame([("http://a.example/", "<p>text</p>")], "target_uri string, payload string")
    records = warc.derive_records(pages).select("source_digest", warc.serialised().alias("record")).collect()
    assert len(records) == 2
    assert all(f"\r\nWARC-Refers-To-Payload-Digest: {r['source_digest']}\r\n" in r["record"] for r in records)


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark, documents, texts):
    odd = spark.createDataFrame([(900, "a b c a b c a b\nx y\n\nx y\n# * é\x0b\x85z", "en", "")], documents.schema)
    got = quality_rules.judge_quality(documents.unionByName(odd), spark.createDataFrame([], "doc_id long, quality int")).collect()
    by_id = dict(enumerate(texts)) | {900: odd.first()["text"]}
    assert len(got) == len(texts) + 2
    for r in got:
        want = counts_by_hand(by_id[r["doc_id"]])
        assert tuple(r)[1:6] == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and r["kept"] == (not r["base_failed"])


def test_binomial_bound(spark):
    from math import comb

    sizes = spark.createDataFrame([(n,) for n in (0, 5, 60, 300, 900)], "n long")
    allowed = quality_rules.allowed_rejections(F.col("n"), 0.05, F.lit(0.01))
    for n, k in sizes.select("n", allowed).collect():
        below = [sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(j + 1)) for j in range(min(n, 80) + 1)]
        assert k == max([j for j, p in enumerate(below) if p <= 0.01], default=-1)


def test_certified_rules_reject_bad_documents(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60) if i % 4 else " ".join(f"{w}###" for w in prose(rng, 60).split()), "en") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality")).where("doc_id % 3 > 0")
    got = quality_rules.judge_quality(docs, labels).groupBy((F.col("doc_id") % 4 > 0).alias("good")).agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    assert {r["good"]: r["kept"] for r in got.collect()} == {True: 1.0, False: 0.0}
    # A missing language is a stratum like any other.
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert quality_rules.judge_quality(unknown, labels).where("kept").count() == 1800


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    near = base[:20] + 0.02 * rng.standard_normal((20, 16))
    vectors = [v.tolist() for v in (*base, *near, base[0], base[0])] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = [(i, v, None if i == 39 else 1) for i, v in enumerate(vectors)]
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array(vectors[:62], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = unit @ unit.T >= 0.98
    links[39] = links[:, 39] = False
    np.fill_diagonal(links, False)
    assert [got[i]["n_links"] for i in range(62)] == links.sum(1).tolist()
    assert [got[i]["component_id"] for i in (40, 60, 61, 62, 66)] == [0, 0, 0, 62, 66]
    assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in got) and len(got) == len(rows)


def test_packing_plan_is_close_to_the_bound():
    rng = np.random.default_rng(6)
    counts = np.bincount(rng.integers(5, 900, 20_000), minlength=1025)
    plan = packing.plan_patterns(counts, 1024)
    used = np.zeros(1025, int)
    for lengths, repeats in plan:
        assert sum(lengths) <= 1024
        np.add.at(used, lengths, repeats)
    assert (used == counts).all()
    assert sum(n for _, n in plan) <= 1.01 * (counts * np.arange(1025)).sum() / 1024
    assert packing.plan_patterns(np.zeros(1025, int), 1024) == []


@needs_tokenizers
def test_packed_pieces(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    loaded = Tokenizer.from_file(path)
    odd = "É ΑΣ. don't, x.,. 12,3 a\x1cb <|endoftext|> z"
    capitals = "a <|ENDOFTEXT|> b <|StartOfText|>"
    docs = documents.unionByName(documents.sparkSession.createDataFrame([(900, odd, "", ""), (901, capitals, "", "")], documents.schema))
    got = packing.pack(docs, path, 256).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        assert r["checksum"] == zlib.crc32(r["token_ids"]) and len(r["token_ids"]) == 4 * r["length"]
        by_doc.setdefault(r["doc_id"], {})[r["piece"]] = np.frombuffer(r["token_ids"], "<u4").tolist()
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in [*enumerate(texts), (900, odd), (901, capitals)]:
        want = loaded.encode(text or "", add_special_tokens=False).ids + [1]
        assert [by_doc[i][k] for k in sorted(by_doc[i])] == [want[k : k + 256] for k in range(0, len(want), 256)]
    for spans in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)])]
        assert [at for at, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack(documents.limit(0), path, 256).count() == 0


def test_similar_groups(documents, texts):
    got = {r["doc_id"]: r for r in ngram_join.group_similar(documents).collect()}
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (got[i]["n_shingles"], got[i]["component_id"]) for i in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_linked_pairs_match_brute_force():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**63, 200, np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[: rng.integers(150, 200)], rng.integers(0, 2**63, rng.integers(0, 30), np.uint64)])) for _ in range(60)]
    rows = [{"shingles": s.tobytes(), "block": 0, "i": 0, "j": 0} for s in sets]
    a, b = ngram_join.linked(rows, 80)
    want = {(i, j) for i in range(60) for j in range(60) if i != j and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert set(zip(a.tolist(), b.tolist())) == want and want


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    # Invented insults, made up for the test.
    rows = [(i, prose(rng, 80) + (" grubface snotlump" if i % 5 == 0 else " friend") + " " + prose(rng, 80)) for i in range(1500)]
    odd = [(2000, None), (2001, ""), (2002, "İ grubface")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(1200, None), (9999, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) + 3
    assert all((got[i]["score"] >= 0.7) == (i % 5 == 0) for i in range(1000, 1500))
    assert got[2000]["score"] == got[2001]["score"] == min(r["score"] for r in got.values())
    span = got[1005]["passages"][0]
    assert rows[1005][1][span["start"] : span["end"]] == "grubface snotlump"
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == len(rows) + 3


def test_segments_are_maximal():
    rng = random.Random(9)
    for _ in range(50):
        events = [(i, rng.uniform(0.1, 1)) for i in range(40) if rng.random() < 0.3]
        score = [dict(events).get(i, -0.3) for i in range(40)]
        found = toxicity.segments(events, -0.3)
        best = max((sum(score[i:j]) for i in range(40) for j in range(i + 1, 41)), default=0) if events else 0
        assert max((s for *_, s in found), default=0) == pytest.approx(best)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))
        # By definition: take the best segment, then do the same to its left and to its right.
        def split(i, j):
            options = [(round(sum(score[a:b]), 9), a - b, a, b) for a in range(i, j) for b in range(a + 1, j + 1)]
            value, _, a, b = max(options, default=(0, 0, 0, 0))
            return [*split(i, a), (a, b - 1), *split(b, j)] if value > 0 else []

        assert [(a, b) for a, b, _ in found] == split(0, 40)


def test_many_telling_words_take_linear_time():
    start = time.monotonic()
    found = toxicity.segments([(10 * i, 0.3) for i in range(500_000)], -0.05)
    assert len(found) == 500_000 and time.monotonic() - start < 20


def test_only_significant_passages_are_reported(spark):
    rng = random.Random(12)
    # Invented insults, made up for the test; one of them is in many clean texts too.
    rows = [(i, prose(rng, 60) + (" grubface snotlump grubface " if i % 5 == 0 else " ") + prose(rng, 60) + (" dolt" if i % 5 == 0 or i % 10 == 1 else "")) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], "doc_id long, toxic int")
    for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect():
        assert all(p["p_value"] <= toxicity.SIGNIFICANT for p in r["passages"])
        assert bool(r["passages"]) == (r["doc_id"] % 5 == 0)


@needs_tokenizers
def test_sentence_pieces(spark, documents, texts):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    loaded = pieces.load(path)
    odd = [" a  b ", "x\ny", "日本 🙂\x00", "naïve café"]
    docs = documents.unionByName(spark.createDataFrame([(900 + i, t, "", "") for i, t in enumerate(odd)], documents.schema))
    by_id = dict(enumerate(texts)) | {900 + i: t for i, t in enumerate(odd)}
    for r in pieces.decode(pieces.encode(docs, path), path).collect():
        text = by_id[r["row"]["doc_id"]] or ""
        assert r["token_ids"] == loaded.encode(text) and r["text"] == text


@needs_tokenizers
def test_a_very_long_word_is_encoded_by_its_lattice(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rng = random.Random(13)
    word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=5000))
    docs = spark.createDataFrame([(1, word)], "doc_id long, text string")
    assert pieces.encode(docs, path).first()["token_ids"] == pieces.load(path).encode(word)


def test_shared_lines_go_from_the_later_document(spark):
    rng = random.Random(10)
    own = [[prose(rng, 12) for _ in range(4)] for _ in range(4)]
    shared = [prose(rng, 30), "short", prose(rng, 25)]
    rows = [(0, "\n".join(own[0] + shared)), (1, "\n".join(own[1][:2] + shared + own[1][2:])), (2, "\n".join(own[0] + shared)), (3, "\n".join(own[3])), (4, "short\n" + own[2][0]), (5, None), (None, shared[0]), (6, "")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows + [rows[1]]], "doc_id long, text string, lost string")
    got = sorted(((r["row"]["doc_id"], r["text"]) for r in line_dedup.remove_shared_lines(docs).collect()), key=str)
    left = "\n".join(own[1])
    assert got == sorted([rows[0], (1, left), (1, left), (2, ""), *rows[3:]], key=str)


def test_passages_of_short_lines_go(spark):
    rng = random.Random(15)
    short = [f"{prose(rng, 3)} {i}" for i in range(6)]
    menu = "\n".join([*short[:3], "", *short[3:]])
    rows = [*enumerate(short), (6, f"one\n{menu}\ntwo"), (7, f"three\n{menu}\nfour"), (8, f"{short[0]}\n{short[2]}\n{short[1]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert got == dict(rows) | {7: "three\nfour"}


def test_sequences_cover_every_passage():
    rng = np.random.default_rng(16)
    for _ in range(50):
        words = rng.integers(0, 13, 30)
        lines = rng.integers(-(2**63), 2**63 - 1, 30)
        # The same passage stands at different places of two documents.
        passage = slice(4, int(rng.integers(6, 15)))
        n = passage.stop - passage.start
        lines[17 : 17 + n], words[17 : 17 + n] = lines[passage], words[passage]
        first, end = np.repeat([0, 15], 15), np.repeat([15, 30], 15)
        starts, hashes = line_dedup.sequences(lines, words, first, end, 10)
        here, there = ({(s - at, h) for s, h in zip(starts, hashes)} for at in (4, 17))
        within = [(i, k) for i in range(n) for k in range(i + 2, n + 1) if words[4 + i : 4 + k].sum() >= 10 and words[4 + i] and words[3 + k]]
        shortest = [(i, k) for i, k in within if words[4 + i : 3 + k].sum() < 10 or words[5 + i : 4 + k].sum() < 10]
        assert len(here & there) == len(shortest)


def test_patience_alignment_is_a_common_subsequence():
    rng = random.Random(11)
    for _ in range(100):
        a, b = ([rng.randrange(12) for _ in range(30)] for _ in range(2))
        pairs = line_dedup.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert line_dedup.aligned(list(range(9)), [7, *range(9)]) == [(i, i + 1) for i in range(9)]


def test_secrets_in_layers(spark):
    # All credentials are made up for the test.
    key = "token = abcdefghijkl123"
    packed = base64.b64encode(gzip.compress(key.encode())).decode()
    nested = base64.b64encode(f"x {packed} y".encode()).decode()
    quoted = "".join(f"%{b:02X}" for b in key.encode())
    rows = [key, f"a {packed} b", f"é {nested}", f"q={quoted}!", "token: short", "AKIA" + "A1" * 8, "0123456789abcdef", None, "", "%41 \\u0041 &#65; plain"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r for r in secret_scan.scan_secrets(docs).collect()}
    spans = lambda i: [tuple(s) for s in got[i]["spans"]]
    assert spans(0) == [("assign", 0, len(key))]
    assert spans(1) == [("assign", 2, 2 + len(packed))] and got[1]["plain"] == []
    assert spans(2) == [("assign", 2, 2 + len(nested))]
    assert spans(3) == [("assign", 2, 2 + len(quoted))] and got[3]["redacted"] == "q=[secret]!"
    assert [spans(i) for i in (4, 7, 8, 9)] == [[]] * 4 and got[7]["redacted"] is None
    assert spans(5) == [("access", 0, 20)] and spans(6) == [("hex", 0, 16)]


def test_secrets_behind_a_path_and_in_later_members():
    # The credential is made up for the test.
    key = b"token = abcdefghijkl123"
    for secret in (key, gzip.compress(key), gzip.compress(b"nothing ") + gzip.compress(key)):
        run = base64.b64encode(secret).decode()
        for path in ("", "/api/v1/", "/a/", "/ab/", "x/"):
            found = secret_scan.search_layers(f"https://host.example{path or ' '}{run}")
            assert found and {kind for kind, *_ in found} == {"assign"}


def test_long_chains_of_escapes():
    text = "%" + "25" * 100_000 + "41 token%3Dabcdefghijkl"
    assert ("assign", len(text) - 20, len(text)) in secret_scan.search_layers(text)


def test_secrets_in_every_place_of_a_layer():
    # The credential is made up for the test.
    run = base64.b64encode(b"token = abcdefghijkl123").decode()
    nested = base64.b64encode(f"{run} {run}".encode()).decode()
    text = f"{run} and {run}, %41 {nested}"
    places = [(m.start(), m.end()) for m in re.finditer(f"{re.escape(run)}|{re.escape(nested)}", text)]
    assert len(places) == 3 and sorted(secret_scan.search_layers(text)) == [("assign", *place) for place in places]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    "])
@pytest.mark.parametrize("compress", [bytes, gzip.compress, zlib.compress])
def test_secrets_in_wrapped_base64(compress, line_break):
    # The credential is made up for the test.
    data = compress(prose(random.Random(14), 60).encode()[:52] + b" token = abcdefghijkl123")
    run = line_break.join(base64.encodebytes(data).decode().split())
    assert line_break in run
    text = f"file:\n{run}\nThe next line."
    assert ("assign", 6, 6 + len(run)) in secret_scan.search_layers(text)


def test_lines_after_base64_are_not_part_of_it():
    # The credential is made up for the test.
    run = base64.b64encode(b"token = abcdefghijkl1234").decode()
    assert secret_scan.search_layers(f"{run}\nThen more text") == [("assign", 0, len(run))]


@pytest.mark.parametrize("before", ["\ufeff", "\u00a0", "a\u200bb ", "\x00", "x^ "])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "utf-16-le", "utf-16-be"])
def test_secrets_in_layers_of_any_encoding(encoding, before):
    # The credential is made up for the test.
    for data in ((before + "token = abcdefghijkl123").encode(encoding), b"\xe9 " + (before + "token = abcdefghijkl123").encode(encoding)):
        run = base64.b64encode(data).decode()
        assert secret_scan.search_layers(f"a {run}") == [("assign", 2, 2 + len(run))]
