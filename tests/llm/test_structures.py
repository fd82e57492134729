"""Conversation trie, dataset manifest and piece encoding. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from stockpulse.llm.conversation_trie import prefix_trie
from stockpulse.llm.manifest import audit
from stockpulse.llm.pieces import PieceCodec, encode_pieces
from tests.llm.plain import hexed, plain_tree, plain_trie

TRIE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURN = "conv_id long, turn int, role string, text string, depth int, path string"


def conversations(rng):
    """Chains of turns that share openings, one of them said by a third of all."""
    said = {}
    for c in range(300):
        path = [("user", "hi"), ("bot", "well?")] if c % 3 == 0 else [
            (rng.choice(["user", None]), rng.choice(["a", "é", "", None, "long " * 50])) for _ in range(rng.randrange(7))]
        said[c * 7] = path
    said[1] = [("user", "a")] * 400
    return said


@pytest.mark.parametrize("merged", ["true", "false"])
def test_trie_matches_plain_version(spark, merged):
    said = conversations(random.Random(1))
    rows = [(c, None if i == 0 else i, role, text, 9, "clash") for c, path in said.items() for i, (role, text) in enumerate(path)]
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said] + [(None,), (7,)], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    try:
        found = prefix_trie(spark.createDataFrame(rows + [(None, 1, "user", "no id", 0, "")], TURN), ids).select(*TRIE).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = plain_trie({c: tuple((r or "", t or "") for r, t in path) for c, path in said.items()})
    assert sorted(map(tuple, found), key=str) == expected


def test_trie_of_no_or_one_conversation(spark):
    none = spark.createDataFrame([], TURN)
    assert prefix_trie(none).count() == 0
    root = prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long")).select(*TRIE).collect()
    assert list(map(tuple, root)) == [(5, 0, None, 1, 0, 1, 0, hexed("5"))]


DOC = "doc_id long, source string, lang string, n_chars long, text string, now string, digest int, tree int"


def test_manifest_over_several_storeys(spark):
    rng = random.Random(3)
    langs = ["en"] * 9000 + [None] * 5 + ["é"] * 3 + ["zz"]
    rows = [(i, None, lang, None if i % 50 == 0 else i, f"text {i}" if i % 9 else None, "x", 0, 0) for i, lang in enumerate(langs)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, DOC).selectExpr("*", "if(doc_id % 1000 = 1, 'other', text) as found")
    result = {r.doc_id: r for r in audit(docs, {"text": "found"}).collect()}
    leaves = {r[0]: hexed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], r[4]))) for r in rows}
    groups = [[i for i, x in enumerate(langs) if x == lang] for lang in (None, "en", "zz", "é")]
    trees = [plain_tree([leaves[i] for i in g]) for g in groups]
    root, tops = plain_tree([t[0] for t in trees])
    assert len(result) == len(rows)
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for i, path in zip(group, paths):
            r = result[i]
            assert (r.leaf, r.subroot, r.root) == (leaves[i], subroot, root)
            assert r.proof_sha256 == hexed(*(step[1] for step in path + top if step))
            assert r.verified == (i % 1000 != 1) == (r.folded_root == root)


def test_manifest_of_repeated_few_and_no_rows(spark):
    same = spark.createDataFrame([(1, "s", "en", 3, "abc", "", 0, 0)] * 3, DOC)
    found = audit(same).collect()
    leaf = found[0].leaf
    assert {r.root for r in found} == {hexed(hexed(leaf, leaf), hexed(leaf))} and all(r.verified for r in found)
    assert [(r.leaf, r.root, r.proof_sha256) for r in audit(same.limit(1)).collect()] == [(leaf, leaf, hexed())]
    assert audit(same.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(4)
    parts = ["a", "b", "th", "e", " ", "  ", "▁", "é", "é", "ﬁ", "你好", "😀", "\n", "\0", "1", "ing", ".", "<s>", "<0x41>", "　"]
    return ["", " ", "x" * 5000, " " * 70, "ab" * 3000] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]


def test_pieces_match_the_library(model_file):
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read())
    rng, library = random.Random(5), codec.library
    texts = odd_texts()
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids == library.encode(text) and codec.decode(ids) == library.decode(ids)
        assert codec.merge(library.normalize(text)) == ids
    for _ in range(2000):
        # Random ids make byte pieces that are no UTF-8.
        ids = [rng.randrange(32000) if rng.random() < .4 else rng.randrange(259) for _ in range(rng.randrange(12))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_pieces_of_many_texts_at_once(model_file):
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read())
    rng, library = random.Random(6), codec.library
    # Made-up ids: with and without byte pieces and begin or end ids, and texts that have none.
    texts = [[rng.randrange(259, 32000) if rng.random() < .9 else rng.randrange(259)
              for _ in range(rng.randrange(9))] for _ in range(2000)]
    begin = np.append(0, np.cumsum(list(map(len, texts))))
    decoded = codec.decode_all(np.array([i for ids in texts for i in ids], np.int32), begin)
    assert decoded.to_pylist() == [library.decode(ids) for ids in texts]
    for said in (odd_texts(), [], ["", ""], odd_texts()[::-1]):
        ids, begin = codec.encode_all(said)
        assert [ids[a:b].tolist() for a, b in zip(begin, begin[1:])] == [library.encode(text) for text in said]
    # Words longer than those remembered leave nothing behind.
    assert len(codec.ends) == len(codec.known) + 1 and codec.ends[-1] == len(codec.found)


def test_pieces_of_a_table(spark, model_file):
    texts = [None, *odd_texts()[:50], "the same", "the same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, said string")
    rows = encode_pieces(docs, model_file).collect()
    assert len(rows) == len(texts) and all(r.encoded.agrees and r.said == "clash" for r in rows)
    assert all(r.encoded.decoded == (r.text or "").replace("▁", " ") for r in rows)
    assert rows[0].encoded.ids == [] and encode_pieces(docs.limit(0), model_file).count() == 0
