"""Sharding, packing and mixing: limits, balance, whole results and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest

from crashlens.llm import bins, mixing, packing, queries, sharding
from tests.llm.conftest import ODD_TEXTS


def texts_with_a_hot_copy() -> list[str | None]:
    """Made-up texts of which one fills a third of all rows."""
    rng = random.Random(3)
    return ["hot text " * 20] * 150 + ["w " * rng.randint(1, 200) + str(i) for i in range(300)] + ODD_TEXTS[:7]


def test_shards_are_level_and_whole(documents, tokenizer_file):
    texts = texts_with_a_hot_copy()
    loads = sharding.text_loads(documents(texts, "shard_note"), tokenizer_file)
    placed = sharding.assign_shards(loads, 4)
    rows = sharding.number_rows(placed, "shard", "id", "test_shards").collect()
    assert sorted(r["id"] for r in rows) == list(range(len(texts)))
    sizes = [sum(r["bytes"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert all(r["text_crc32"] == zlib.crc32((texts[r["id"]] or "").encode()) for r in rows)
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    shards_of = {}
    for r in rows:
        shards_of.setdefault(texts[r["id"]] or "", set()).add(r["shard"])
    assert all(len(s) == 1 for t, s in shards_of.items() if not t.startswith("hot"))


def test_a_group_larger_than_a_shard_is_split(documents, tokenizer_file):
    rows = sharding.assign_shards(
        sharding.text_loads(documents(["same text"] * 400 + ["other"]), tokenizer_file), 4
    ).collect()
    counts = np.bincount([r["shard"] for r in rows], minlength=4)
    assert counts.sum() == 401 and counts.max() < 150


def test_bins_keep_all_limits():
    rng = np.random.default_rng(1)
    items = np.column_stack([rng.integers(1, 900, 500), np.ones(500, dtype=int), rng.integers(0, 500, 500)])
    limits = np.array([1000, 5, 600])
    where, place = bins.fill(items, limits)
    for b in range(where.max() + 1):
        inside = items[where == b]
        assert (inside.sum(axis=0) <= limits).all()
        assert sorted(place[where == b]) == list(range(len(inside)))


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_give_back_every_token(documents, tokenizer_file):
    from tokenizers import Tokenizer

    texts = texts_with_a_hot_copy() + ODD_TEXTS + ["a<|endoftext|>b IT'S 12½", "İ ΑΣ a\x1cb\x85c"]
    pieces = packing.tokenized_pieces(documents(texts, "start"), tokenizer_file, 128, end_id=1)
    packed = packing.pack(pieces.withColumn("loss", pieces["length"]), 128, 6, 128).toPandas()
    plain = Tokenizer.from_file(tokenizer_file)
    for doc, own in packed.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == plain.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert (own["doc_tokens"] == len(ids)).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(p) for p in own["ids"]]
    assert packed["doc_id"].nunique() == len(texts)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 128 and len(sequence) <= 6
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]


def test_new_words_keep_the_tokenizers_ids(tokenizer_file):
    from tokenizers import Tokenizer

    signs = "".join(map(chr, range(256)))
    texts = [signs, "word word, (word) it's IT'S 'see' x2y 10½ª\xb5", *(f"a{c}b {c}{c}1{c}" for c in signs)]
    plain = Tokenizer.from_file(tokenizer_file)
    tokenizer = packing.WordTokenizer(tokenizer_file)
    got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in tokenizer.encode(texts)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert b"(word)" in tokenizer.known and "word" in tokenizer.known_runs and "(word)" not in tokenizer.known_runs


def test_new_words_are_learned_together_and_may_be_forgotten(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(packing, "TEXTS_AT_ONCE", 2)
    texts = ["one two three four five", "", " two  six ", "漢字 one", "five one"]
    plain, tokenizer, calls = Tokenizer.from_file(tokenizer_file), packing.WordTokenizer(tokenizer_file), []
    learn = tokenizer.by_blanks.encode_batch_fast
    tokenizer.by_blanks = SimpleNamespace(encode_batch_fast=lambda t, **how: calls.append(t) or learn(t, **how))
    got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in tokenizer.encode(texts)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) == 3  # one for every two texts


def test_raking_meets_all_targets_within_what_there_is():
    tokens = np.array([[800.0, 100.0], [50.0, 50.0]])
    targets = [np.array([0.7, 0.3]), np.array([0.6, 0.4])]
    classes = [axis.ravel() for axis in np.indices(tokens.shape)]
    taken = tokens * mixing.rake(tokens.ravel(), classes, targets, keep=0.2).reshape(tokens.shape)
    share = taken / taken.sum()
    assert np.allclose(share.sum(axis=1), targets[0], atol=1e-6) and np.allclose(share.sum(axis=0), targets[1], atol=1e-6)
    everything = mixing.rake(tokens.ravel(), classes, targets, keep=0.9).reshape(tokens.shape)
    assert everything.max() == 1 and everything[1].min() > 0.9  # the scarce class is taken almost whole


def test_mix_samples_near_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["web", "web", "web", "book", None]), rng.randint(1, 50), "clash") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long, probability string")
    got = mixing.mix(docs, {"source": {"web": 0.5, "book": 0.3, mixing.REST: 0.2}}, "words", keep=0.5).toPandas()
    assert sorted(got["doc_id"]) == list(range(4000))
    taken = got[got["sampled"]].groupby("source")["tokens"].sum()
    assert (taken / taken.sum()).round(1).to_dict() == {"web": 0.5, "book": 0.3, mixing.REST: 0.2}
    targets = mixing.tempered_targets(docs, ["source"], "words", power=1.0)
    assert sum(r["share"] for r in targets["source"].collect()) == pytest.approx(1)


def test_every_source_has_its_own_target(spark, monkeypatch):
    rows = [(i, f"site{i % 90 if i % 3 else i % 7}", "ab"[i % 11 % 2], 10 + i % 90) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    targets = mixing.tempered_targets(docs, ["source", "lang"], "tokens", power=0.5)
    want = {r["value"]: r["share"] for r in targets["source"].collect()}
    in_task = mixing.mix(docs, targets, "tokens", keep=0.1).toPandas()
    taken = (in_task["tokens"] * in_task["probability"]).groupby(in_task["source"]).sum()
    assert len(want) > 60 and (taken / taken.sum()).to_dict() == pytest.approx(want, abs=1e-6)
    monkeypatch.setattr(mixing, "TASK_CELLS", 0)
    as_tables = mixing.mix(docs, targets, "tokens", keep=0.1).toPandas()
    chances = [t.set_index("doc_id")["probability"].to_dict() for t in (in_task, as_tables)]
    assert chances[0] == pytest.approx(chances[1], abs=1e-6)


def test_empty_tables(documents, tokenizer_file):
    none = documents(["x"]).where("false")
    assert sharding.assign_shards(sharding.text_loads(none, tokenizer_file), 4).count() == 0
    pieces = packing.tokenized_pieces(none, tokenizer_file, 128, 1)
    assert packing.pack(pieces.withColumn("loss", pieces["length"]), 128, 6, 128).count() == 0
    assert mixing.mix(none, {"source": {"a": 1.0}}, "n_chars").count() == 0
