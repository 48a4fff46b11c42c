"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix.  Line ends are
found eight bytes at a time: the UTF-8 bytes are taken as 64-bit words, simple
arithmetic marks the line ends in each word, and the marks are counted.  A
search over the counts gives the word of the n-th line end, and the marks of
that word its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are searched together; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 22

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_NEWLINE = 10


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """The high bit of each byte that equals ``byte``."""
    x = words ^ (_ONES * np.uint64(byte))
    return ~(((x & _LOW) + _LOW) | x | _LOW)


def continued_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that continues a UTF-8 character."""
    return words & ~(words << np.uint64(1)) & _HIGH


class Marks:
    """Marked bytes of a buffer, counted word by word; the last word holds no mark."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes stand before each place."""
        word, below = at >> 3, (np.uint64(1) << ((at & 7) << 3).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The place of each of the given marked bytes, which count from 1."""
        word = np.searchsorted(self.before, number) - 1
        left = (number - self.before[word]).astype(np.uint64)
        # Byte i of ``sums`` counts the marks of bytes 0 to i, so the mark sought is the first to reach ``left``.
        sums = (self.marks[word] >> np.uint64(7)) * _ONES
        reached = ((sums | _HIGH) - left * _ONES) & _HIGH
        return 8 * word + 8 - np.bitwise_count(reached)


def _rearranged(
    texts: pa.LargeStringArray, hashes: list[np.ndarray], rate: int, spm: int
) -> tuple[np.ndarray, list[str], list[int | None], list[int | None], list[bytes]]:
    """(units, form, prefix_chars, middle_chars, output) of a block of texts."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2].to_pybytes()[ends[0] : ends[-1]] if ends[-1] > ends[0] else b""
    ends = ends - ends[0]
    start, end = ends[:-1], ends[1:]
    words = np.frombuffer(raw + bytes(16 - len(raw) % 8), dtype="<u8")
    lines, continued = Marks(equal_bytes(words, _NEWLINE)), Marks(continued_bytes(words))
    first = lines.rank(start)
    whole = lines.rank(end) - first
    # A last line without a line break is a unit too.
    units = whole + ((end > start) & (np.frombuffer(raw + b"\n", dtype=np.uint8)[end - 1] != _NEWLINE))

    def place(cut: np.ndarray) -> np.ndarray:
        """Where the first ``cut`` units of each text end."""
        inside = (cut > 0) & (cut <= whole)
        found = np.where(cut > 0, end, start)
        found[inside] = lines.select(first[inside] + cut[inside]) + 1
        return found

    cuts = np.sort(np.stack([hashes[0] % (units + 1), hashes[1] % (units + 1)]), axis=0)
    low, high = place(cuts[0]), place(cuts[1])
    chars = np.stack([low - start, high - low]) - np.diff(np.stack([continued.rank(x) for x in (start, low, high)]), axis=0)
    moved, suffix_first = hashes[2] % 100 < rate, hashes[3] % 100 < spm
    signs = [s.encode() for s in (PREFIX, SUFFIX, MIDDLE)]
    forms, outputs = [], []
    for i, (a, b, c, d) in enumerate(zip(start.tolist(), low.tolist(), high.tolist(), end.tolist())):
        text = raw[a:d]
        if not text or not moved[i] or any(s in text for s in signs):
            forms.append("plain")
            outputs.append(text)
            continue
        prefix, middle, suffix = signs[0] + raw[a:b], signs[2] + raw[b:c], signs[1] + raw[c:d]
        forms.append("spm" if suffix_first[i] else "psm")
        outputs.append(b"".join([suffix, prefix, middle] if suffix_first[i] else [prefix, suffix, middle]))
    plain = [form == "plain" for form in forms]
    counts = [[None if p else int(n) for p, n in zip(plain, row)] for row in chars]
    return units, forms, *counts, outputs


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100, spm: int = 50
) -> DataFrame:
    """Move the middle of each text to its end, behind signs that tell the parts apart.

    Returns (id, n, form, prefix_chars, middle_chars, output), one row for each
    row of ``docs``.  ``n`` counts the text's lines.  Two line ends are drawn
    by a hash of seed and id; the prefix ends at the first and the middle at
    the second, and either may be empty.  ``form`` is ``psm`` for prefix,
    suffix, middle, ``spm`` for suffix, prefix, middle, and ``plain`` for a
    text left as it is: an empty or null one, one that holds a sign, and those
    beyond ``rate`` percent.  ``spm`` is the percentage of the others with the
    suffix in front.  Parts are counted in characters, null for plain texts.

    Rows with equal ids and texts give equal rows, a null id counts as empty,
    and other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, side="right")))
                block = batch.slice(first, last - first)
                hashed = [block.column(f"h{i}").to_numpy() for i in range(4)]
                units, forms, prefix, middle, output = _rearranged(block.column("text").cast(pa.large_string()), hashed, rate, spm)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id"), pa.array(units, pa.int64()), pa.array(forms, pa.string()), pa.array(prefix, pa.int64()),
                        pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string()),
                    ],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )
                first = last

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *hashes)
        .mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
        .withColumnRenamed("id", id_col)
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = {
        "psm": (F.substring_index(output, SUFFIX, 1), F.substring_index(F.substring_index(output, MIDDLE, 1), SUFFIX, -1)),
        "spm": (
            F.substring_index(F.substring_index(output, MIDDLE, 1), PREFIX, -1),
            F.substring_index(output, PREFIX, 1),
        ),
    }
    middle = F.substring_index(output, MIDDLE, -1)
    behind = len(PREFIX) + 1
    psm = F.concat(F.substr(parts["psm"][0], F.lit(behind)), middle, parts["psm"][1])
    spm = F.concat(parts["spm"][0], middle, F.substr(parts["spm"][1], F.lit(behind)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
