"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

All arithmetic is on integers, so the codebooks, codes and errors are the same
on any cluster.  Most distances are never computed.  Each part's distances to a
few fixed pivots are taken once.  In every round, the distances from the pivots
to the codebook's entries then bound the part's distance to each entry from
below (the triangle inequality), which gives the order to try entries in and
tells when to stop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import written

#: Points of each part position that distances are taken to once.
PIVOTS = 6
#: Rounding error of a distance, as a share of it, that a bound allows for.
_SLACK = 1e-9
#: Components must stay below this, so that no squared distance leaves 64 bits.
_LARGEST = 1 << 29


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two integer arrays."""
    return np.sqrt(((points[:, None, :] - others[None, :, :]).astype(float) ** 2).sum(axis=2))


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lower index, and the squared distance to it.

    Entries are tried from the least lower bound up, until the next bound
    exceeds the best distance so far.
    """
    entry_pivots = _distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p : p + 1] - entry_pivots[:, p]), out=bound)
    bound -= _SLACK * (to_pivots.max(axis=1, initial=0)[:, None] + entry_pivots.max(initial=0) + 1)
    order = np.argsort(bound, axis=1, kind="stable")
    best, index = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), dtype=np.int64)
    open_rows = np.arange(len(parts))
    for rank in range(len(entries)):
        entry = order[open_rows, rank]
        may_win = bound[open_rows, entry] <= np.sqrt(best[open_rows].astype(float))
        open_rows, entry = open_rows[may_win], entry[may_win]
        if not len(open_rows):
            break
        found = ((parts[open_rows] - entries[entry]) ** 2).sum(axis=1)
        better = (found < best[open_rows]) | ((found == best[open_rows]) & (entry < index[open_rows]))
        rows = open_rows[better]
        best[rows], index[rows] = found[better], entry[better]
    return index, best


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, components) as integers, without vectors that have no or unusable components."""
    given = F.col(vector_col)
    usable = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    components = F.transform(given, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return vectors.where(usable & (F.size(given) > 0)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), components.alias("components")
    )


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> DataFrame:
    """Encode each vector as the nearest codebook entry of each of its equal parts.

    Components become integers, floor(scale * x).  The codebook of a part
    position starts as that part of the vectors with the least ids.  Each round
    assigns every part to its nearest entry, ties to the lower index, and moves
    each entry to the componentwise mean of its parts, rounded down; entries
    without parts stay.  A last assignment gives the codes.

    Returns (id, code, error, label_error, codebooks_sha256), one row for each
    vector: two hexadecimal digits for each part, the vector's summed squared
    distance, that sum over all vectors with the same label, nulls together,
    and a digest of all codebooks.  Vectors that are null or empty or hold null
    or non-finite components have no row; no vectors give no rows.  All vectors
    must have one length, a multiple of ``parts``, and |scale * x| below 2^29;
    others raise an error.  Fewer vectors than ``entries`` make a smaller
    codebook.  Other columns are ignored.
    """
    found = _whole_vectors(vectors, id_col, vector_col, label_col, scale)
    whole = written(found, "whole_vectors")
    first = whole.orderBy("id").limit(entries).select("components").collect()  # the starting codebooks
    kinds = ", ".join(f"{c} {vectors.schema[name].dataType.simpleString()}" for c, name in (("id", id_col), ("label", label_col)))
    length = len(first[0]["components"]) if first else parts
    if length % parts or any(len(row["components"]) != length for row in first):
        raise ValueError(f"vectors must have one length that is a multiple of {parts}")
    size = length // parts
    books = np.array([row["components"] for row in first], dtype=np.int64).reshape(-1, parts, size).transpose(1, 0, 2)
    pivots = books[:, :PIVOTS].copy()

    def cut(components: pd.Series) -> np.ndarray:
        if components.str.len().ne(length).any():
            raise ValueError(f"all vectors must have {length} components, as the first one has")
        table = np.stack(components.to_numpy()).astype(np.int64)
        if np.abs(table).max() >= _LARGEST:
            raise ValueError(f"a component times {scale} must stay below {_LARGEST}")
        return table.reshape(-1, parts, size)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                table = cut(pdf["components"])
                far = np.concatenate([_distances(table[:, p], pivots[p]) for p in range(parts)], axis=1)
                yield pdf[["id", "label"]].assign(parts=[t.tobytes() for t in table], pivots=[f.tobytes() for f in far])

    measured = written(whole.mapInPandas(measure, f"{kinds}, parts binary, pivots binary"), "vector_parts")

    def assign(pdf: pd.DataFrame, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The parts at each position with their entries and squared distances."""
        table = np.frombuffer(b"".join(pdf["parts"]), dtype=np.int64).reshape(-1, parts, size)
        far = np.frombuffer(b"".join(pdf["pivots"])).reshape(-1, parts, pivots.shape[1])
        for p in range(parts):
            yield table[:, p], *nearest_entries(table[:, p], far[:, p], books[p], pivots[p])

    def sums(books: np.ndarray) -> DataFrame:
        """(part, entry, place, total, n): the sums of each entry's parts, by component."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for p, (table, index, _) in enumerate(assign(pdf, books)) if len(pdf) else ():
                    total = np.zeros((books.shape[1], size), dtype=np.int64)
                    np.add.at(total, index, table)
                    n = np.bincount(index, minlength=books.shape[1])
                    entry, place = np.indices(total.shape).reshape(2, -1)
                    yield pd.DataFrame({"part": p, "entry": entry, "place": place, "total": total.reshape(-1), "n": n[entry]})

        partial = measured.select("parts", "pivots").mapInPandas(add, "part int, entry int, place int, total long, n long")
        return partial.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))

    for _ in range(rounds if first else 0):
        books = books.copy()
        for r in sums(books).where("n > 0").collect():  # one row for each component of the codebooks
            books[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                _, index, error = zip(*assign(pdf, books))
                codes = [bytes(row).hex() for row in np.stack(index, axis=1).astype(np.uint8)]
                yield pdf[["id", "label"]].assign(code=codes, error=np.sum(error, axis=0))

    coded = written(measured.mapInPandas(encode, f"{kinds}, code string, error long"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
