"""Packing tokenised texts into fixed-length training sequences."""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from crashlens.llm import bins
from crashlens.llm.storage import kept_in_worker

#: Pieces that one task packs.
CELL_PIECES = 100_000
#: Words, and runs of letters or signs, whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 450_000
#: Texts whose words are looked up together.
TEXTS_AT_ONCE = 2000


def _latin_1(kind: str) -> str:
    return "".join(re.escape(chr(i)) for i in range(256) if unicodedata.category(chr(i)).startswith(kind))


#: The Latin-1 characters of the classes that a tokenizer's pattern names.
LATIN_1_CLASSES = {r"\p{L}": _latin_1("L"), r"\p{N}": _latin_1("N"), r"\s": r"\t\n\x0b\x0c\r \x85\xa0"}


class WordTokenizer:
    """Token ids of texts by a tokenizer that lower-cases and drops white space.

    Such a tokenizer, of which ``word_bpe_49k.json`` is one, treats what stands
    between two blanks apart, and cuts that by a pattern into runs of letters
    and of signs.  Natural text repeats its words, and new words mostly repeat
    a run with another sign beside it, so the ids of both are remembered.  A
    text's ids are those of its words joined.  A text with characters beyond
    Latin-1, or with ``<|``, which may begin a special token, goes to the
    tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.by_blanks = Tokenizer(self.whole.model)
        self.by_blanks.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, chars in LATIN_1_CLASSES.items():
            pattern = pattern.replace(name, chars)
        self.runs = re.compile(pattern).findall
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(256)}
        # The last token of each run, and no other, bears this suffix.
        suffix, vocabulary = settings["model"]["end_of_word_suffix"], settings["model"]["vocab"]
        self.is_last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {b"": b""}
        self.known_runs: dict[str, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        known_runs = self.known_runs
        cut = [self.runs(word.decode()) for word in words]
        runs = list(set().union(*cut).difference(known_runs))
        if runs:
            plain = [run if run.isascii() and run.isalpha() else run.translate(self.signs) for run in runs]
            found = self.by_blanks.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0]
            ids = np.asarray(found.ids, dtype="<u4")
            ends = [0, *(4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()]
            ids = ids.tobytes()
            known_runs.update(zip(runs, [ids[start:end] for start, end in zip(ends, ends[1:])], strict=True))
        for word, parts in zip(words, cut):
            self.known[word] = known_runs[parts[0]] if len(parts) == 1 else b"".join([known_runs[run] for run in parts])

    def _lowered(self, text: str) -> str | None:
        """The text in lower case; None for one that must go whole."""
        lowered = text.lower()
        try:
            lowered.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return None if "<|" in text else lowered

    def _joined(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each lower-case text, looked up once for each different word; none for None."""
        split = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.large_string()))
        words = split.flatten().cast(pa.large_binary()).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in different if word not in self.known])
        ids = pa.array([*map(self.known.__getitem__, different)], pa.large_binary()).take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64)])
        ends = ends[split.offsets.to_numpy()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        for start, end in zip(ends, ends[1:]):
            yield joined[start:end].tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[first : first + TEXTS_AT_ONCE]
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {b"": b""}
            if len(self.known_runs) > REMEMBERED_WORDS:
                self.known_runs = {}
            lowered = [self._lowered(text) for text in some]
            for text, plain, ids in zip(some, lowered, self._joined(lowered)):
                if plain is None:
                    found = self.whole.encode(text, add_special_tokens=False)
                    ids = np.asarray(found.ids, dtype="<u4").tobytes()
                yield ids


def _tokenizer(path: str) -> WordTokenizer:
    return kept_in_worker(("tokenizer", path), lambda: WordTokenizer(path))


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, length: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut it every ``length`` ids.

    Returns (doc_id, start, length, ids, ids_crc32, doc_tokens), a row for each
    piece; ``ids`` are little-endian unsigned 32-bit numbers.  A null or empty
    text gives one piece with the end id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(tokenizer_file).encode
        for pdf in batches:
            rows = []
            for doc, ids in zip(pdf["id"], encode(pdf["text"].tolist())):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc, start, len(piece) // 4, piece, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long"
    )


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text",
    numbers: dict[str, Callable[[list[str]], list[int | None]]] | None = None,
) -> DataFrame:
    """The rows of ``docs`` with ``tokens``, the number of each text's tokens, in place of the text.

    A text's end counts as one token, as in :func:`tokenized_pieces`; a null
    text has that one alone.  ``numbers`` names further columns, each with a
    function that gives a number for every text.  The other columns pass
    through as they are.
    """
    numbers = numbers or {}
    kept = [c for c in docs.columns if c != text_col]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_file).encode
        for batch in batches:
            texts = [text or "" for text in batch.column(text_col).to_pylist()]
            tokens = pa.array([len(ids) // 4 + 1 for ids in encode(texts)], pa.int64())
            found = [pa.array(number(texts), pa.int64()) for number in numbers.values()]
            names = [*kept, "tokens", *numbers]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), tokens, *found], names=names)

    schema = StructType([docs.schema[c] for c in kept])
    for name in ("tokens", *numbers):
        schema = schema.add(name, LongType())
    return docs.mapInArrow(count, schema)


def pack(pieces: DataFrame, tokens: int, segments: int, loss_tokens: int) -> DataFrame:
    """Place pieces in sequences under three limits at once.

    ``pieces`` has (doc_id, start, length, loss) and any other columns; no
    piece exceeds ``tokens`` or ``loss_tokens``.  A sequence holds at most
    ``tokens`` tokens, ``segments`` pieces and ``loss_tokens`` tokens that bear
    loss.  Returns the rows with ``sequence_id`` and ``offset``, the tokens
    before the piece in its sequence.  No rows give no rows.

    Pieces are dealt to cells by a hash.  Each cell opens one sequence at a
    time and adds the fitting piece whose dot product with the limits'
    remainders is highest.  Only a cell's last sequences are padded much, so
    the share of padding does not grow with the data.
    """
    limits = np.array([tokens, segments, loss_tokens], dtype=np.int64)
    cells = max(1, -(-pieces.count() // CELL_PIECES))

    def place(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns="cell").sort_values(["doc_id", "start"], ignore_index=True)
        items = np.column_stack([pdf["length"], np.ones(len(pdf), dtype=np.int64), pdf["loss"]]).astype(np.int64)
        sequence, place_in = bins.fill(items, limits)
        pdf["sequence_id"] = (int(key[0]) << 32) + sequence
        pdf = pdf.iloc[np.lexsort((place_in, sequence))]
        pdf["offset"] = pdf.groupby("sequence_id")["length"].cumsum() - pdf["length"]
        return pdf

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start"), F.lit(cells))).groupBy("cell")
        .applyInPandas(place, f"{columns}, sequence_id long, offset long")
    )
