"""Middle filling and vector codes against plain recomputation, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from crashlens.llm import fill_middle, vector_codes
from tests.llm.conftest import ODD_TEXTS


def rearranged(doc: int | None, text: str | None, rate: int, spm: int) -> tuple:
    """What the rearrangement of one text is, by the plainest means."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or h[2] % 100 >= rate or any(s in text for s in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    low, high = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < spm:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate,spm", [(100, 50), (60, 0)])
def test_middles_move_and_come_back(documents, monkeypatch, rate, spm):
    rng = random.Random(5)
    signs = ["a", "é", "漢", "\n", "\n\n", "<", "<P", "S>", "😀", " ", "\r\n", "\x8a", "Ċ"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 90))) for _ in range(400)]
    texts += [*ODD_TEXTS, "\n", "x\n<S>\n", "line\n" * 30000, "<", "\n<P"]
    monkeypatch.setattr(fill_middle, "BLOCK_BYTES", 5000)
    moved = fill_middle.fill_in_middle(documents(texts, "n"), rate=rate, spm=spm)
    rows = moved.withColumn("back", fill_middle.restored_text(moved["output"], moved["form"])).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        expected = rearranged(r["doc_id"], texts[r["doc_id"]], rate, spm)
        assert tuple(r)[1:6] == expected and r["back"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in rows} == ({"plain", "psm", "spm"} if spm else {"plain", "psm"})


def test_middles_of_no_rows_and_of_a_null_id(spark, documents):
    assert fill_middle.fill_in_middle(documents([])).count() == 0
    row = fill_middle.fill_in_middle(spark.createDataFrame([(None, "a\nb\n")], "doc_id long, text string")).first()
    assert tuple(row) == (None, *rearranged(None, "a\nb\n", 100, 50))


def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> dict:
    """Codes and errors by comparing every part with every entry."""
    kept = sorted((i, label, v) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    table = np.array([[int(np.floor(4096 * float(np.float32(x)))) for x in v] for _, _, v in kept]).reshape(len(kept), parts, -1)
    books = [table[:entries, p].copy() for p in range(parts)]

    def assign(p):
        far = ((table[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(rounds):
        for p in range(parts):
            index = assign(p)[0]
            for e in set(index.tolist()):
                mine = table[index == e, p]
                books[p][e] = mine.sum(axis=0) // len(mine)
    codes, errors = zip(*(assign(p) for p in range(parts)))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    error, labels = np.sum(errors, axis=0), [k[1] for k in kept]
    return {
        k[0]: ("".join(f"{c[i]:02x}" for c in codes), error[i], sum(e for e, la in zip(error, labels) if la == k[1]), digest)
        for i, k in enumerate(kept)
    }


def test_codes_agree_with_all_comparisons(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + rng.normal(scale=0.3, size=16)).astype(float).tolist(), i % 3 or None) for i in range(700)]
    rows += [(1000 + i, rows[20][1], 1) for i in range(300)]  # a third of all rows are one vector
    rows += [(-5, [0.0] * 16, 1), (-4, [0.0] * 16, 2), (-3, None, 1), (-2, [], 1), (-1, [None] + [1.0] * 15, 1)]
    rows += [(5000, [float("nan")] * 16, 1), (5001, [float("inf")] * 16, 1), (5002, [1.0, *[-0.00001] * 15], None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    found = {r[0]: tuple(r)[1:] for r in vector_codes.compress_vectors(table.repartition(3)).collect()}
    assert found == plain_codes(rows)


def test_codes_of_few_or_unusable_vectors(spark):
    ddl = "vec_id long, embedding array<double>, label string"
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, "a")], ddl)).count() == 0
    rows = [(1, [1.0] * 8, "a"), (2, [2.0] * 8, None)]
    assert {r[0]: tuple(r)[1:] for r in vector_codes.compress_vectors(spark.createDataFrame(rows, ddl)).collect()} == plain_codes(rows)
    with pytest.raises(Exception, match="components"):
        vector_codes.compress_vectors(spark.createDataFrame([*rows, (3, [1.0] * 16, "a")], ddl), entries=2).collect()


def test_bounds_never_lose_the_nearest_entry():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4000, 4000, (16, 8))
    parts = entries[rng.integers(0, 16, 2000)] + rng.integers(-200, 200, (2000, 8))
    far = vector_codes._distances(parts, entries[:6])
    index, best = vector_codes.nearest_entries(parts, far, entries, entries[:6])
    all_far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == all_far.argmin(axis=1)).all() and (best == all_far.min(axis=1)).all()
