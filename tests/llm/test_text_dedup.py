"""Exact copies, near copies and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from crashlens.llm import exact_dedup, near_dedup, repeated_text, set_join
from crashlens.llm.graph import components
from crashlens.llm.storage import written
from tests.llm.conftest import ODD_TEXTS


def invented_texts(seed: int = 5) -> list[str]:
    """Made-up texts with exact copies, light and heavy edits, shared passages and periodic runs."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(40)]
    for _ in range(60):
        parts = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 2, 5, 12])):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    return texts + ["For " * 90, "for " * 60, texts[0] + texts[1]]


def test_copy_groups_match_brute_force(documents):
    texts = invented_texts() + ODD_TEXTS
    got = {r["doc_id"]: r for r in exact_dedup.copy_groups(documents(texts, "digest"), salts=4).collect()}
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (ids[0], len(ids), i == ids[0])
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(documents(texts, "digest"))
    assert kept.columns[-1] == "digest"
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(ids[0] for ids in groups.values())


def brute_components(texts: list[str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    changed = True
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def family(size: int = 120) -> list[str]:
    """Made-up near copies of one text, edited so that some link only through others, all with one long common line."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(150)]
    common, texts = " ".join(f"licence{i}" for i in range(40)), []
    for i in range(size):
        parts = list(words)
        for k in range(rng.choice([0, 1, 2, 3, 4, 6])):
            parts[rng.randrange(len(parts))] = f"new{rng.randrange(30)}x{i * (k % 2)}"
        texts.append(" ".join([*parts[rng.randrange(12) :], common]))
        texts.append(" ".join([*(f"alone{i}y{k}" for k in range(rng.randrange(4, 60))), common]))
    return texts


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
@pytest.mark.parametrize("search", [near_dedup.near_duplicates, set_join.similar_documents])
@pytest.mark.parametrize("made", [invented_texts, family])
def test_near_duplicates_match_brute_force(documents, search, made, words, percent):
    texts = made() + ODD_TEXTS
    found = search(documents(texts, "bucket"), words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts, words, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize("at_once", [0, repeated_text.KINDS_AT_ONCE])
def test_repeated_strings_match_brute_force(documents, monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "KINDS_AT_ONCE", at_once)
    texts = invented_texts() + ODD_TEXTS
    texts += texts[:9] + [(texts[3] or "") + " " + (texts[5] or "")]  # whole copies, and a text made of two
    found = {r["doc_id"]: r for r in repeated_text.remove_repeats(documents(texts, "low")).collect()}
    seen, removed = set(), 0
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(raw[at : at + 100])
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        want = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == want
        removed += sum(gone)
    assert removed > 5000


def test_partly_repeated_strings_travel_as_one_row_for_each_segment(documents, monkeypatch):
    """Made-up texts that differ in single words: their shared windows need fewer rows than there are windows."""
    rows = {}

    def counted(df, name):
        table = written(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(repeated_text, "written", counted)
    cut = repeated_text.remove_repeats(documents(invented_texts())).agg({"n_removed": "sum"}).first()[0]
    assert cut > 5000
    assert rows["single_windows"] == 0
    assert 0 < rows["open_segments"] < cut / 20


def test_empty_tables(documents, spark):
    none = documents(["x"]).where("false")
    assert exact_dedup.copy_groups(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert set_join.similar_documents(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (200, 200), (None, 3), (5, 4)]
    found = components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    want = {i: 0 for i in range(31)} | {100 + i: 100 for i in range(20)} | {200: 200}
    assert {r["node"]: r["component"] for r in found} == want
