"""Near-duplicate groups by min-max hashing, with every link confirmed on full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.graph import components
from crashlens.llm.set_links import document_components, hashed_sets, plain_texts, prefix_links, similar_pairs
from crashlens.llm.shingles import mix, shingle_sets
from crashlens.llm.storage import written

#: Signature values in a band.
BAND_ROWS = 4
#: Chance to overlook a link of just the required similarity.
MISSED = 1e-7


def bands_needed(percent: int) -> int:
    """Bands that find a pair of the given similarity but for a chance of ``MISSED``; an even number."""
    hit = (percent / 100) ** BAND_ROWS
    n = math.ceil(math.log(MISSED) / math.log1p(-hit)) if hit < 1 else 1
    return n + n % 2


def band_keys(hashes: np.ndarray, bands: int) -> np.ndarray:
    """The bucket of a set in each band.

    Each permutation gives two values, its least and its greatest image of the
    set, so half as many permutations are computed as the signature has values.
    One half of the bands holds minima, the other maxima.
    """
    seeds = mix(np.arange(1, bands * BAND_ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    low, high = np.empty(len(seeds), dtype=np.uint64), np.empty(len(seeds), dtype=np.uint64)
    for i, seed in enumerate(seeds):
        image = hashes * seed
        image ^= image >> np.uint64(32)
        low[i], high[i] = image.min(), image.max()
    values = np.concatenate([low, high]).reshape(bands, BAND_ROWS)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int) -> DataFrame:
    """(id, n, set_a, set_b, buckets) of each document; the two sums stand for the whole set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc, hashes in zip(pdf["id"], shingle_sets(pdf["text"].tolist(), words)):
                sums = [int(mix(hashes + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
                keys = band_keys(hashes, bands).astype(np.int64) if len(hashes) else []
                rows.append((doc, len(hashes), *sums, keys))
            yield pd.DataFrame(rows, columns=["id", "n", "set_a", "set_b", "buckets"])

    return plain_texts(docs, id_col, text_col).mapInPandas(
        sign, "id long, n long, set_a long, set_b long, buckets array<long>"
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Returns (id, n_shingles, component_id, kept), one row for each row of
    ``docs``.  ``component_id`` is the smallest id reachable over links, the
    document's own included; that document is kept.  A null text and a text
    without words have no shingles and no links.  Other columns are ignored.

    Equal sets are reduced to one representative first.  Representatives that
    share a bucket are compared with the bucket's smallest id.  Where a bucket
    still holds unconnected sets, those are joined by their rarest shingles
    (see :func:`prefix_links`).  So a large group of near copies costs about a
    comparison for each copy, and no link is left out that could join two groups.
    """
    texts = plain_texts(docs, id_col, text_col)
    signed = written(signatures(docs, id_col, text_col, words, bands_needed(percent)), "signatures")
    own_set = ["n", "set_a", "set_b"]
    classes = written(
        signed.where("n > 0").groupBy(*own_set).agg(F.min("id").alias("rep"), F.first("buckets").alias("buckets")),
        "shingle_classes",
    )
    members = classes.select("rep", "n", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.min("rep").alias("centre"), F.min_by("n", "rep").alias("m"), F.count("*").alias("size")
    )
    shared = written(members.join(centres.where("size > 1"), "bucket"), "shared_buckets")
    compared = shared.select(F.col("rep").alias("id")).distinct()
    # The merge hint keeps the plan, and what it moves, alike at every size.
    sets = written(hashed_sets(texts.join(compared.hint("merge"), "id", "left_semi"), words), "shingle_sets")
    near_in_size = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    stars = shared.where(f"rep != centre and {near_in_size}").select(F.col("centre").alias("a"), F.col("rep").alias("b"))
    links = similar_pairs(stars.distinct(), sets, percent, "links_to_centres")

    groups = components(links, "a", "b").withColumnRenamed("node", "rep")
    labelled = shared.select("bucket", "rep").join(groups, "rep", "left").withColumn("label", F.coalesce("component", "rep"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    unsettled = written(labelled.join(mixed, "bucket").select(F.col("rep").alias("id")).distinct(), "unsettled_sets")
    open_sets = sets.join(unsettled.hint("merge"), "id", "left_semi")
    links = links.union(prefix_links(open_sets, percent, groups.withColumnRenamed("rep", "node")))
    return document_components(signed, classes, links, id_col)
