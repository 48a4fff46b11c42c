"""Removal of byte strings that occur earlier in the corpus.

Every window of ``WINDOW`` bytes is assigned to an anchor inside it: the
``GRAM``-byte string with the least hash.  Equal windows have equal anchors, so
windows need to be compared only where their anchors repeat.  A segment is a
run of windows with one anchor.  Segments that agree as a whole are settled by
one row each.  Single windows are compared only in the first segment of each
kind, and travel as the segment's bytes.  A text that equals an earlier one
goes as a whole and has no segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shingles import mix, powers
from crashlens.llm.storage import written

#: Bytes of a string that must not repeat, and bytes of an anchor.
WINDOW, GRAM = 100, 50
SPAN = WINDOW - GRAM + 1
#: Bytes that are hashed together; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 18
#: Bits of a filter.  It is as large for any corpus; a full one only lets more rows through.
FILTER_BITS = 1 << 26
#: Kinds of segments with one anchor that are compared in one task; those of a more common anchor are spread.
KINDS_AT_ONCE = 2000
#: What says where a segment or window is.
SEGMENT = "key long, id long, low long"

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_TIE = np.uint64(127)


def _least(values: np.ndarray) -> np.ndarray:
    """The least of each ``SPAN`` values in a row."""
    width = 1
    while 2 * width <= SPAN:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = SPAN - width
    return np.minimum(values[: len(values) - rest], values[rest:])


class Strings:
    """Hashes of the byte strings in a block of texts."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"".join(texts) + bytes(WINDOW)
        raw = np.frombuffer(self.joined, dtype=np.uint8)
        up, self._down = powers(len(raw))
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[raw] * up)])
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(sizes)
        self.starts = ends - sizes
        counts = np.maximum(0, sizes - WINDOW + 1)
        #: The text of each window, and where it begins in the block.
        self.doc = np.repeat(np.arange(len(texts)), counts)
        self.at = np.arange(len(self.doc)) + np.repeat(self.starts - np.cumsum(counts) + counts, counts)

    def hash(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the byte strings that begin ``at``; equal strings have equal hashes."""
        return mix((self._sums[at + length] - self._sums[at]) * self._down[at] + np.asarray(length).astype(np.uint64))


class Windows(Strings):
    """The windows of a block of texts and their segments."""

    def __init__(self, texts: list[bytes]):
        super().__init__(texts)
        grams = self.hash(np.arange(len(self.joined) - GRAM), GRAM) & ~_TIE
        place = np.arange(len(grams), dtype=np.uint64) & _TIE
        # The place of an anchor is kept in the low bits, counted from both ends to notice ties.
        least, other = _least(grams | place), _least(grams | (_TIE - place))
        least, other = least[self.at], other[self.at]
        self.key = (least >> np.uint64(7)).astype(np.int64)
        anchor = (least & _TIE).astype(np.int64)
        self.tied = anchor != (_TIE - (other & _TIE)).astype(np.int64)
        anchor = self.at + ((anchor - self.at) & 127)
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (self.doc[1:] != self.doc[:-1]) | self.tied[1:] | self.tied[:-1]
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, len(self.at)))

    def lows(self) -> np.ndarray:
        """Where each segment begins in its text."""
        return self.at[self.first] - self.starts[self.doc[self.first]]


class KeyFilter:
    """A bit for each slot that a key falls in; a key without its bit is not among them."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self):
        """Travel compressed: most bits are alike while the filter is not full."""
        return _unpacked, (zlib.compress(self.bits.tobytes(), 1),)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.astype(np.int64) & (FILTER_BITS - 1)
        return (self.bits[slot >> 3] >> (slot & 7)) & 1 == 1


def _unpacked(packed: bytes) -> KeyFilter:
    return KeyFilter(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))


def _filter(keys: DataFrame) -> KeyFilter:
    """A filter of the column ``key``."""
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(slot).alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in maps.collect():  # at most FILTER_BITS bits in all
        part = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
        bits[(row["n"] - 1) * len(part) :][: len(part)] = part
    return KeyFilter(bits)


def _whole_copies(texts: DataFrame) -> tuple[DataFrame, KeyFilter]:
    """(id, low, high) of the texts that equal an earlier one, and a filter that only such ids pass.

    An id whose slot it shares with a text that is no copy does not pass.  So
    a fuller filter lets fewer copies be skipped, which costs time alone.
    """
    digest = F.sha2("text", 256).alias("digest")
    sized = written(
        texts.where(F.octet_length("text") >= WINDOW).select("id", F.octet_length("text").cast("long").alias("high"), digest),
        "text_digests",
    )
    firsts = sized.groupBy("digest").agg(F.min("id").alias("first"))
    marked = written(sized.join(firsts, "digest").select("id", "high", (F.col("id") > F.col("first")).alias("copied")), "marked_copies")
    slot = F.col("id").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("key")
    settled = marked.groupBy(slot).agg(F.bool_and("copied").alias("settled")).where("settled").select("key")
    return marked.where("copied").select("id", F.lit(0).cast("long").alias("low"), "high"), _filter(settled)


def _scan(
    texts: DataFrame, settled: KeyFilter, schema: str, rows: Callable[[Windows, np.ndarray], pd.DataFrame]
) -> DataFrame:
    """Apply ``rows`` to the windows of each block of texts and their ids, but for ids that pass ``settled``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[~settled.passes(pdf["id"].to_numpy())]
            ids, block, size = [], [], 0
            for doc, text in zip(pdf["id"], pdf["text"]):
                ids.append(doc)
                block.append(text.encode("utf-8", "surrogatepass"))
                size += len(block[-1])
                if size >= BLOCK_BYTES:
                    yield rows(Windows(block), np.array(ids))
                    ids, block, size = [], [], 0
            if block:
                yield rows(Windows(block), np.array(ids))

    return texts.where(F.octet_length("text") >= WINDOW).mapInPandas(run, schema)


def _place(doc: np.ndarray, low: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.uint64)) + low.astype(np.uint64)).astype(np.int64)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(id, low, high): byte ranges of each text made of windows that start earlier elsewhere."""
    whole_copies, settled = _whole_copies(texts)

    def anchors(w: Windows, ids: np.ndarray) -> pd.DataFrame:
        keys, n = np.unique(w.key[w.first], return_counts=True)
        return pd.DataFrame({"key": keys, "n": n})

    counted = _scan(texts, settled, "key long, n long", anchors).groupBy("key").agg(F.sum("n").alias("n"))
    repeated = _filter(counted.where("n > 1"))

    def candidates(w: Windows, ids: np.ndarray) -> pd.DataFrame:
        keep = repeated.passes(w.key[w.first])
        first, size, low = w.first[keep], w.size[keep], w.lows()[keep]
        key, whole, doc = w.key[first], w.hash(w.at[first], size + WINDOW - 1).astype(np.int64), w.doc[first]
        # What a text repeats of itself is settled here, as ranges without a key.
        in_text = mix(mix(key.astype(np.uint64) + doc.astype(np.uint64)) + whole.astype(np.uint64))
        again = np.ones(len(first), dtype=bool)
        again[np.unique(in_text, return_index=True)[1]] = False
        rows = pd.DataFrame({"key": key, "whole": whole, "id": ids[doc], "low": low, "size": size})
        at = np.flatnonzero(again)
        if not len(at):
            return rows
        new = np.ones(len(at), dtype=bool)
        new[1:] = (doc[at[1:]] != doc[at[:-1]]) | (low[at[1:]] != low[at[:-1]] + size[at[:-1]])
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(at)) - 1
        own = pd.DataFrame({
            "key": None, "whole": None, "id": ids[doc[at[begin]]], "low": low[at[begin]],
            "size": low[at[last]] + size[at[last]] - low[at[begin]],
        })
        return pd.concat([rows[~again], own]).astype({"key": "Int64", "whole": "Int64"})

    segments = written(
        _scan(texts, settled, "key long, whole long, id long, low long, size long", candidates), "text_segments"
    )
    earliest = F.min(F.struct("id", "low")).alias("earliest")
    keyed = segments.where("key is not null")
    kinds = written(keyed.groupBy("key", "whole").agg(earliest, F.count("*").alias("n")), "segment_kinds")
    high = (F.col("low") + F.col("size") + WINDOW - 1).alias("high")
    within = segments.where("key is null").select("id", "low", high)
    copies = (
        keyed.join(kinds.where("n > 1"), ["key", "whole"]).where("id != earliest.id or low != earliest.low")
        .select("id", "low", high)
    )
    several = written(kinds.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeated_anchors")

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"key": _place(pdf["id"].to_numpy(), pdf["low"].to_numpy())})

    open_places = _filter(kinds.join(several, "key", "left_semi").select("earliest.*").mapInPandas(places, "key long"))

    def open_segments(w: Windows, ids: np.ndarray) -> pd.DataFrame:
        # A window with a tied anchor is a segment of its own, so equal ones are settled already.
        is_open = open_places.passes(_place(ids[w.doc[w.first]], w.lows())) & ~w.tied[w.first]
        first, size, low = w.first[is_open], w.size[is_open], w.lows()[is_open]
        strings = [w.joined[at : at + n + WINDOW - 1] for at, n in zip(w.at[first].tolist(), size.tolist())]
        return pd.DataFrame({"key": w.key[first], "id": ids[w.doc[first]], "low": low, "string": strings})

    left = written(_scan(texts, settled, f"{SEGMENT}, string binary", open_segments), "open_segments")
    common = several.where(F.col("n") > KINDS_AT_ONCE).select("key")
    rare = left.join(common, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    partly = rare.mapInPandas(_later_windows, "id long, low long, high long")
    return whole_copies.union(within).union(copies).union(partly).union(_later_windows_spread(left.join(common, "key", "left_semi")))


def _later_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of windows that also start earlier in a segment with the same anchor; segments come sorted by anchor."""

    def ranges(pdf: pd.DataFrame) -> pd.DataFrame:
        w = Strings(pdf["string"].tolist())
        ids, lows = pdf["id"].to_numpy()[w.doc], pdf["low"].to_numpy()[w.doc] + w.at - w.starts[w.doc]
        order = np.lexsort((lows, ids))
        _, first, string = np.unique(w.hash(w.at, WINDOW)[order], return_index=True, return_inverse=True)
        earliest = order[first[string]]
        later = np.sort(order[(ids[order] != ids[earliest]) | (lows[order] != lows[earliest])])
        new = np.ones(len(later), dtype=bool)
        new[1:] = (later[1:] != later[:-1] + 1) | (w.doc[later[1:]] != w.doc[later[:-1]])
        begin, last = later[new], later[np.append(new[1:], True)[: len(new)]]
        return pd.DataFrame({"id": ids[begin], "low": lows[begin], "high": lows[last] + WINDOW})

    rest = None
    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        # The last anchor's segments may go on in the next batch.
        ends = int(np.searchsorted(pdf["key"].to_numpy(), pdf["key"].iloc[-1])) if len(pdf) else 0
        rest = pdf.iloc[ends:]
        if ends:
            yield ranges(pdf.iloc[:ends])
    if rest is not None and len(rest):
        yield ranges(rest)


def _later_windows_spread(segments: DataFrame) -> DataFrame:
    """The same ranges with a row for each window, so that the segments of one anchor need not meet in one task."""

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            w = Strings(pdf["string"].tolist())
            keys, ids, lows = (pdf[c].to_numpy()[w.doc] for c in ("key", "id", "low"))
            yield pd.DataFrame({
                "key": keys, "id": ids, "low": lows + w.at - w.starts[w.doc], "whole": w.hash(w.at, WINDOW).astype(np.int64),
            })

    windows = written(segments.mapInPandas(single, f"{SEGMENT}, whole long"), "single_windows")
    earliest = windows.groupBy("key", "whole").agg(F.min(F.struct("id", "low")).alias("earliest"), F.count("*").alias("n"))
    return (
        windows.join(earliest.where("n > 1"), ["key", "whole"]).where("id != earliest.id or low != earliest.low")
        .select("id", "low", (F.col("low") + WINDOW).alias("high"))
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a 100-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Strings are judged on the input, may overlap, and never cross
    documents.  Texts are taken as UTF-8 and null as empty.  Returns (id,
    n_bytes, n_removed, n_spans, kept), one row for each row of ``docs``:
    ``n_spans`` counts the runs that were cut and ``kept`` is what remains, as
    bytes, since a cut can split a character.  Rows with one id are taken for
    one document.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = repeated_windows(texts).groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    lows, highs = F.col("ranges.low").alias("lows"), F.col("ranges.high").alias("highs")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc, text, low, high in zip(pdf["id"], pdf["text"], pdf["lows"], pdf["highs"]):
                raw = text.encode("utf-8", "surrogatepass")
                if low is None:
                    rows.append((doc, len(raw), 0, 0, raw))
                    continue
                depth = np.zeros(len(raw) + 1, dtype=np.int64)
                np.add.at(depth, low, 1)
                np.add.at(depth, high, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
                rows.append((doc, len(raw), int(gone.sum()), spans, kept))
            yield pd.DataFrame(rows, columns=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    marked = texts.join(ranges.hint("merge"), "id", "left").select("id", "text", lows, highs)
    return marked.mapInPandas(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
