"""Documents whose shingle sets overlap, found by a grouped prefix join over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.set_links import document_components, hashed_sets, own_shingles, plain_texts, prefix_links, unfolded
from crashlens.llm.shingles import mix, shingle_sets
from crashlens.llm.storage import written

#: Of every so many shingles, similar sets must share one among their probes.
PROBED = 20


def _needed(n: int) -> int:
    """Shingles that a set of ``n`` shares with any similar one of its size or less, among the probes of both."""
    return n // PROBED + 1


def _probed_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, set_a, set_b, spare, hashes): the size and two digests of each text's set, and its probes.

    The probes are the shingles with the least hashes.  A set lacks at most
    100 - ``percent`` percent of its shingles in a similar one; with
    :func:`_needed` probes beyond that, all but ``spare`` of them are in the
    other's probes too.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc, hashes in zip(pdf["id"], shingle_sets(pdf["text"].tolist(), words)):
                n = len(hashes)
                shared = -(-percent * n // 100)
                sums = [int(mix(hashes + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
                probes = hashes[: n - shared + _needed(n)]
                rows.append((doc, n, *sums, len(probes) - _needed(shared), probes.tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n", "set_a", "set_b", "spare", "hashes"])

    return texts.mapInPandas(sign, "id long, n long, set_a long, set_b long, spare long, hashes binary")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Returns (id, n_shingles, component_id, kept), one row for each row of
    ``docs``.  ``component_id`` is the smallest id reachable over links, the
    document's own included; that document is kept.  A null text and one
    without words have no shingles and no links.  Other columns are ignored.
    The result is exact.

    Equal sets count once.  A few shingles of each set, chosen by hash, show
    that most sets are like no other.  The rest are joined by their rarest
    shingles: sets with the same ones and the same size form a group, groups
    are compared first, and members only where groups leave a link open.
    """
    texts = plain_texts(docs, id_col, text_col)
    signed = written(_probed_sets(texts, words, percent), "probed_sets")
    own_set = ["n", "set_a", "set_b"]
    classes = written(signed.where("n > 0").groupBy(*own_set).agg(F.min("id").alias("rep")), "set_classes")
    probes = signed.join(classes.select(F.col("rep").alias("id")).hint("merge"), "id", "left_semi")
    own = own_shingles(unfolded(probes))
    likely = probes.join(own, "id", "left").where("coalesce(own, 0) <= spare").select("id")
    # The merge hint keeps the plan, and what it moves, alike at every size.
    sets = written(hashed_sets(texts.join(likely.hint("merge"), "id", "left_semi"), words), "likely_sets")
    return document_components(signed, classes, prefix_links(sets, percent), id_col)
