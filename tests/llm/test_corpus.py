"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import (components, decontamination, language, licenses, mixing, near_duplicates, quality,
                            search, sharding, toxicity, warc)
from stockpulse.session import work_path

DOC = "doc_id long, text string, lang string, source string, extra int, value string"
ODD = [None, "", " \n\t ", "one", "É è 9!", "word " * 3000]


def documents(spark, texts, start=0):
    rows = [(start + i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, None, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def sentence(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def alnum(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, n):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_groups(texts, n, percent):
    sets, parent = [shingles(t, n) for t in texts], list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("n,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, n, percent):
    rng, texts = random.Random(n), list(ODD) + ["one", "ONE", ""]
    for family in range(3):
        base = sentence(rng, 120).split()
        for _ in range(60 if family == 0 else 6):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(30)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    found = near_duplicates.near_duplicates(documents(spark, texts), words=n, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_groups(texts, n, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_rows_without_id_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == 4 and all(r.kept and r.component_id == r.doc_id for r in rows)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_pages_of_one_template_are_not_compared_in_pairs(spark, monkeypatch):
    """Pages share most of their words with all others, but too few to be near copies."""
    rng, template, pairs = random.Random(8), sentence(random.Random(7), 150), []
    monkeypatch.setattr(near_duplicates, "_estimated", lambda found, *rest: pairs.append(found.count()) or found)
    for n in (200, 400):
        texts = [f"{template} {sentence(rng, 50, 10**6)}" for _ in range(n)]
        found = near_duplicates.near_duplicates(documents(spark, texts + texts[:1])).collect()
        assert sum(not r.kept for r in found) == 1
    # Pairs from short lists, then pairs around hubs, of 200 and of 400 pages.
    assert pairs[1::2] == [0, 0] and pairs[2] <= 2 * pairs[0]


def test_slots_stay_exact_beyond_a_long(spark):
    """The slots of a mix of tens of trillions of words, near their end."""
    slots, ids = 9_000_000_001, [0, 1, 8_999_999_999, 9_000_000_000]
    step = mixing.golden_step(slots)
    points = spark.createDataFrame([(i,) for i in ids], "id long").select(mixing.point_of("id", step, slots).alias("p"))
    assert [r.p for r in points.collect()] == [i * step % slots for i in ids]


def test_dictionaries_take_words_from_all_over_every_text(spark):
    texts = [" ".join(f"{a}{b}{c}" for b in "abcdefghij" for c in "klmnopqrst") + f" last{a}" for a in "uvwxyz"]
    learned = language.learn_dictionaries(documents(spark, texts).withColumn("lang", F.lit("en")))["en"].decode().split()
    for a in "uvwxyz":
        mine = [w for w in learned if w[0] == a]
        assert mine[0] == f"{a}ak" and mine[-1] > f"{a}j" and len(mine) > 40


def test_the_limit_of_a_language_moves_smoothly_with_its_trusted_documents(spark):
    rng = random.Random(9)
    text = lambda kind: " ".join(rng.choice(kind) for _ in range(60))
    many, few = "the cat sat on a mat and slept".split(), "der hund lief in den wald hinein".split()
    limits = []
    for n in (1, 19, 20, 21):
        rows = [(i, text(many), "en") for i in range(60)] + [(100 + i, text(few), "de") for i in range(n)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        limits.append(quality.judge(docs, docs).where("lang = 'de'").first().quality.limit)
    assert limits[0] > limits[1] and abs(limits[1] - limits[2]) < 0.2 * limits[1] and abs(limits[2] - limits[3]) < 0.2 * limits[2]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    got = dict(components.connected_components(links).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, 60: 50}


def brute_passages(text, items, window):
    words, hit, names = alnum(text), set(), set()
    for name, item in items:
        sought = alnum(item)
        n = min(window, len(sought))
        for i in range(len(sought) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == sought[i:i + n]:
                    hit.update(range(at, at + n))
                    names.update([str(name)] if name is not None else [])
    return len(words), hit, sorted(names)


@pytest.mark.parametrize("block", [1_000_000, 5])
def test_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    rng = random.Random(block)
    items = [(i, sentence(rng, rng.randrange(1, 9), 3)) for i in range(8)] + [(None, "w0 w1 w2 w0"), (9, None), (9, "")]
    texts = ODD + [sentence(rng, rng.randrange(40), 3) for _ in range(40)]
    docs = documents(spark, texts).withColumnRenamed("extra", "n_words").withColumnRenamed("value", "items")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id int, text string"), window=4)
    assert found.columns == docs.columns + ["passages"]
    for row in found.collect():
        n, hit, names = brute_passages(row.text, items, 4)
        got = {w for s in row.passages.spans for w in range(s.first, s.first + s.words)}
        assert (row.passages.n_words, got, row.passages.items) == (n, hit, names)


def test_license_phrases_are_found_at_every_place(spark):
    texts = ODD + ["Under the MIT license. under the mit LICENSE", "Apache License, Version 2.0", "CC-BY NC cc by nc",
                   "under the mit", "x " * 50 + licenses.NOTICES[2].text.replace("binary", "any binary") + " y"]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, texts + texts)).collect()}
    for i, text in enumerate(texts + texts):
        words, places = alnum(text), []
        for phrase in licenses.PHRASES:
            sought = alnum(phrase.text)
            places += [(phrase.label, at) for at in range(len(words)) if words[at:at + len(sought)] == sought]
        assert found[i].n_words == len(words) and [tuple(p) for p in found[i].phrases] == sorted(places)
    notice, = found[len(texts) - 1].notices
    assert notice.label == "bsd" and notice.first == 50 and notice.share > 0.8


def test_license_notices_need_the_words_that_tell_them_apart(spark):
    cases = {
        "licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": ["cc-by-nc-sa"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "licensed under the GNU General Public License version 3": ["gpl-3"],
        "licensed under the GNU General Public License, either version 3 or later": ["gpl-3"],
        "licensed under the GNU General Public License version 2": ["gpl-2"],
        "licensed under the GNU General Public License version 1": [],
        **{notice.text: [notice.label] for notice in licenses.NOTICES if "redistribute it" in notice.text},
    }
    docs = documents(spark, [f"This text is {text}. More text." for text in cases])
    found = {r.doc_id: [n.label for n in r.licenses.notices] for r in licenses.find_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_archives_give_back_every_payload(spark):
    rng = random.Random(4)
    bodies = [None, "", "short", "short", "é" * 200, "é" * 200, "é" * 200, sentence(rng, 20_000), "a\0b" * 50]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a.example/{i}\n", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    path = work_path(spark, "test-archives")
    warc.write_archives(pages, path)
    rows = {int(r.id): r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(bodies)
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        assert rows[i].intact and rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == hashlib.sha256(data).hexdigest()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", "4") if i in (5, 6) else ("response", None))
        assert rows[i].payload == (None if i in (5, 6) else data)


def test_archives_of_other_crawlers_are_read(spark, tmp_path):
    """Records made up in the public format: SHA-1 in base32, a Latin-1 header, a revisit without a length."""
    import base64
    import gzip

    def record(fields: str, block: bytes) -> bytes:
        head = f"WARC/1.0\r\n{fields}\r\nWARC-Date: 2025-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    page = "Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: " + sha1
    http = "HTTP/1.1 200 OK\r\nX-City: Köln\r\n\r\n".encode("latin-1")
    (tmp_path / "a.warc.gz").write_bytes(b"".join([
        record("WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:0>\r\nContent-Type: application/warc-fields", b"a: b\r\n\r\n"),
        record("WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n" + page, http + b"hello"),
        record("WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\n" + page, http + b"hullo"),
        record("WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Refers-To: <urn:uuid:1>\r\n" + page, http)]))
    rows = [(r.id, r.record_type, r.payload and bytes(r.payload), r.payload_bytes, r.payload_digest, r.refers_to, r.intact)
            for r in warc.read_archives(spark, str(tmp_path)).orderBy("id").collect()]
    assert rows == [
        ("urn:uuid:0", "warcinfo", b"a: b\r\n\r\n", 8, None, None, None), ("urn:uuid:1", "response", b"hello", 5, sha1, None, True),
        ("urn:uuid:2", "response", b"hullo", 5, sha1, None, False), ("urn:uuid:3", "revisit", None, None, sha1, "urn:uuid:1", True)]


def test_a_cut_archive_is_refused():
    import gzip
    whole = gzip.compress(warc._record("2025-01-01T00:00:00Z", "1", None, b"payload", "d", None))
    assert [r.payload for r in warc.read_records(whole + b"\0\0" + whole)] == [b"payload"] * 2
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(whole[:-9]))


def test_curve_steps_to_neighbours():
    at = sorted(range(4096), key=sharding.curve_place)
    cells = [[c >> 4 * d & 15 for d in range(3)] for c in at]
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(cells, cells[1:]))


def test_shards_are_equal_and_gapless(spark):
    docs = documents(spark, (ODD * 20)[:101]).withColumnRenamed("extra", "cell").withColumnRenamed("value", "curve")
    docs = docs.union(docs.limit(10))
    placed = sharding.shard(docs, shards=8)
    slots = {}
    for row in placed.collect():
        slots.setdefault(row.placement.shard, []).append(row.placement.slot)
    assert placed.columns == docs.columns + ["placement"]
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} <= {13, 14}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(docs.limit(0)).count() == 0


def test_a_filter_skips_most_shards(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, f"source-{rng.randrange(16):02}", rng.choice(["de", "en", "es", "fr"]), "x" * rng.choice([30, 300, 3000]))
            for i in range(4000)]
    placed = sharding.shard(spark.createDataFrame(rows, "doc_id long, source string, lang string, text string"))
    sharding.write_shards(placed, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(r.doc_id for r in written.select("doc_id").collect()) == list(range(4000))
    # Shards of equal rows can reach over the borders of the grid's eighths.
    for column, most in (("source", 5), ("lang", 6)):
        spans = written.groupBy("shard").agg({column: "min"}).collect(), written.groupBy("shard").agg({column: "max"}).collect()
        least, largest = ({r[0]: r[1] for r in side} for side in spans)
        values = {r[0] for r in written.select(column).distinct().collect()}
        opened = [sum(least[k] <= value <= largest[k] for k in least) for value in values]
        assert len(least) == 8 and sum(opened) / len(opened) <= most


def brute_targets(sizes):
    """Share out by weight, cap what is above, and share the rest again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        for s in above or open_:
            target[s] = 2 * sizes[s] if above else left * weight[s] / total
        left -= sum(target[s] for s in above)
        open_ = open_ - above if above else set()
    return target


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 64)
    rng = random.Random(3)
    texts = [None, ""] + [sentence(rng, rng.randrange(1, 300)) for _ in range(60)]
    docs = documents(spark, texts)
    rows, schedule = mixing.mix(docs.union(docs.limit(5)))
    rows = rows.collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    expected = brute_targets(sizes)
    assert len(rows) == len(texts) + 5 and all(r.taken <= 2 * r.size for r in rows)
    for r in rows:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    pieces = schedule.groupBy("slot").sum("words").collect()
    assert sum(p[1] == 64 for p in pieces) >= len(pieces) - len(sizes)
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_search_equals_a_full_scan(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 6)).round(1)]
    rows = list(enumerate(vectors)) + [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6),
                                       (904, [float("inf")] * 6), (905, [0.0] * 6), (906, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in search.top_k(frame, frame.where("vec_id % 15 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    good = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows
            if v and None not in v and np.isfinite(v).all()}
    assert set(found) == {i for i in good if i % 15 == 0}
    for query, best in found.items():
        scores = sorted((-int(good[query] @ v), i) for i, v in good.items() if i != query)
        assert best == [(i, -s) for s, i in scores[:7]]


LANGUAGES = {"aa": ["the", "thing", "other", "weather", "shed"], "bb": ["oru", "kaloru", "mikal", "rumika", "kal"]}


def test_language_by_compression(spark):
    rng = random.Random(5)
    text = lambda lang, n: " ".join(rng.choice(LANGUAGES[lang]) + rng.choice(LANGUAGES[lang]) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.learn_dictionaries(docs.where("doc_id < 60"))
    guess = docs.where("doc_id >= 60").select("lang", language.identify(known, docs.text).alias("g")).collect()
    assert all(r.lang == r.g.lang and 0 <= r.g.score <= 1 for r in guess)
    odd = documents(spark, [None, "", "12 34 !?"])
    assert {r.g.lang for r in odd.select(language.identify(known, odd.text).alias("g")).collect()} == {"und"}
    assert {r.g.lang for r in docs.select(language.identify({}, docs.text).alias("g")).collect()} == {"und"}


def test_quality_rejects_text_unlike_the_trusted(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choice(LANGUAGES["aa"]) for _ in range(80)) for _ in range(120)]
    junk = ["".join(rng.choice("QXZ!#|") for _ in range(200)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(good + junk + [None, ""])],
                                 "doc_id long, text string, lang string")
    rows = {r.doc_id: r.quality for r in quality.judge(docs, docs.where("doc_id < 100")).collect()}
    assert sum(rows[i].keep for i in range(120)) >= 112
    assert not any(rows[i].keep for i in range(120, 142)) and rows[140].perplexity is None
    assert quality.judge(docs, docs.limit(0)).where("quality.keep").count() == 140


def test_quality_reads_whole_characters_of_any_script(spark):
    rng = random.Random(8)
    # Made-up words; each junk letter differs from a good one by 2, so in all but the parity of its bytes.
    words = ["".join(chr(0x430 + 4 * rng.randrange(4)) for _ in range(5)) for _ in range(40)]
    good = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    junk = ["".join(c if c == " " else chr(ord(c) + 2) for c in text) for text in good[:20]]
    docs = spark.createDataFrame([(i, t, "cc") for i, t in enumerate(good + junk)],
                                 "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge(docs, docs.where("doc_id < 40")).where("quality.keep").collect()}
    assert len(kept & set(range(60))) >= 56 and not kept & set(range(60, 80))


def test_quality_rejects_junk_in_languages_with_little_trusted_text(spark):
    rng = random.Random(9)
    # Made-up languages with the same letters, as related languages have.
    words = {"aa": LANGUAGES["aa"], "dd": ["tho", "ginther", "wea", "hershed", "rod"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(80))
    junk = ["".join(rng.choice("QXZ!#|") for _ in range(200)) for _ in range(3)]
    rows = [(text("aa"), "aa") for _ in range(40)] + [(text("dd"), "dd") for _ in range(8)]
    rows += [(t, lang) for t in junk for lang in ("dd", "none trusted", None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge(docs, docs.where("doc_id < 45")).where("quality.keep").collect()}
    assert kept >= set(range(40, 48)) and not kept & set(range(48, 57))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(7)
    bad = ["meanword", "badstemone", "badstemtwo", "badstemten"]
    rows = []
    for i in range(400):
        words = sentence(rng, 60).split()
        if i % 8 == 0:
            words[rng.randrange(60)] = rng.choice(bad)
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 300").select("toxic", toxicity.toxicity(model, docs.text).alias("score")).collect()
    assert sum((r.score >= 0.3) == r.toxic for r in scored) >= 97
    odd = documents(spark, ODD)
    assert all(0 <= r.s < 0.3 for r in odd.select(toxicity.toxicity(model, odd.text).alias("s")).collect())
    nothing = toxicity.learn(docs, docs.select("doc_id", "toxic").limit(0))
    assert docs.select(toxicity.toxicity(nothing, docs.text).alias("s")).where("s > 0.01").count() == 0
