"""Nearest neighbours by multiprobe hashing with random projections."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from crashlens.llm.storage import written

#: Hash tables; a query merges the candidates of all.
TABLES = 2
#: Vectors that the index is fitted on at most, and how many of them serve as queries.
SAMPLE, SAMPLE_QUERIES = 5_000, 200
#: Share of true neighbours that the probes must find in the sample.
RECALL = 0.97
#: Vectors of a bucket, and queries, that are compared in one block.
BLOCK = 4_096
#: Vectors that a bucket should hold, and the most projections of a table.
BUCKET, MAX_PROJECTIONS = 64, 8


@dataclass
class Index:
    """Projections, their offsets and width, and the order in which buckets are tried."""

    planes: np.ndarray  # (tables, projections, dimensions)
    offsets: np.ndarray  # (tables, projections)
    width: float
    low: int
    slots: int
    probes: int

    def codes(self) -> np.ndarray:
        """Every bucket as one slot for each projection; slots ** projections of them."""
        return np.array(list(itertools.product(range(self.slots), repeat=self.planes.shape[1])))

    def places(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Where vectors fall on each projection, in slot widths from the lowest slot."""
        return (vectors @ self.planes[table].T + self.offsets[table]) / self.width - self.low

    def bucket(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """The bucket number of each vector; the outer slots take what lies beyond them."""
        slot = np.clip(np.floor(self.places(table, vectors)), 0, self.slots - 1).astype(np.int64)
        return slot @ (self.slots ** np.arange(slot.shape[1])[::-1])

    def order(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """All buckets for each vector, likeliest to hold near vectors first.

        The less a vector must be moved along the projections to reach a
        bucket, the likelier its neighbours are there.
        """
        place, slot = self.places(table, vectors)[:, :, None], np.arange(self.slots)
        below = np.where(slot == 0, 0, slot - place)
        above = np.where(slot == self.slots - 1, 0, place - slot - 1)
        gap = np.maximum(0, np.maximum(below, above)) ** 2
        moved = sum(gap[:, k, codes] for k, codes in enumerate(self.codes().T))
        return np.argsort(moved, axis=1, kind="stable")


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def fit(sample: np.ndarray, total: int, k: int) -> Index:
    """Draw the projections and find how many probes reach ``RECALL`` in the sample."""
    rng = np.random.default_rng(42)
    projections = min(MAX_PROJECTIONS, max(1, math.ceil(math.log2(max(total / BUCKET, 2)))))
    planes = rng.normal(size=(TABLES, projections, sample.shape[1]))
    spread = float(np.std(sample @ planes.reshape(-1, sample.shape[1]).T)) or 1.0
    width = 4 * spread
    centre = (sample @ planes.reshape(-1, sample.shape[1]).T).mean(axis=0).reshape(TABLES, projections)
    # The offset puts a slot's border near the middle of the data, give or take a random shift.
    offsets = -centre + rng.uniform(-0.1, 0.1, size=centre.shape) * width
    index = Index(planes, offsets, width, low=-1, slots=2, probes=0)
    queries = sample[:SAMPLE_QUERIES]
    ranks = [np.argsort(index.order(t, queries), axis=1) for t in range(TABLES)]
    homes = [index.bucket(t, sample) for t in range(TABLES)]
    needed = []
    for i, query in enumerate(queries):
        far = distances(sample, query)
        far[i] = np.inf
        near = np.argsort(far, kind="stable")[: min(k, len(sample) - 1)]
        needed.extend(np.min([ranks[t][i][homes[t][near]] for t in range(TABLES)], axis=0))
    every = index.slots**projections
    index.probes = min(every, int(np.quantile(needed, RECALL, method="higher")) + 1) if needed else every
    return index


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance, near first.

    Both tables have an id and an array of numbers.  Returns (query_id, rank,
    vec_id, score) with rank from 1 and ties to the smaller id; a vector with
    the query's own id is no neighbour.  A query with fewer than ``k``
    candidates gets all.  Vectors that are null or zero, that hold nulls or
    non-finite numbers, or whose length is not the usual one take no part.
    Repeated ids count as separate vectors.

    A bounded sample sets the number of buckets that each query tries; all
    vectors are indexed.  Buckets are compared in blocks, and only the best
    ``k`` of a block leave it.  Queries that found too few are compared with
    every bucket.
    """
    sound = F.expr(
        f"`{vector_col}` is not null and forall(`{vector_col}`, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        f" and exists(`{vector_col}`, x -> x != 0)"
    )
    pick = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")]
    data = vectors.where(sound).select(*pick)
    usual = data.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], out)
    data = data.where(F.size("v") == usual["n"])
    asked = queries.where(sound).select(*pick).where(F.size("v") == usual["n"])
    sample = np.array([r["v"] for r in data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    index = fit(sample, usual["count"], k)
    found = written(_search(data, asked, index, k, index.probes), "neighbours")
    missing = asked.select("id").join(
        found.groupBy("query_id").count().where(F.col("count") >= k), F.col("id") == F.col("query_id"), "left_anti"
    )
    if missing.limit(1).count():
        short = asked.join(missing.distinct(), "id", "left_semi")
        everything = _search(data, short, index, k, index.slots ** index.planes.shape[1])
        found = found.join(missing, found["query_id"] == missing["id"], "left_anti").union(everything)
    return found


def _search(data: DataFrame, asked: DataFrame, index: Index, k: int, probes: int) -> DataFrame:
    def buckets(batches):
        for pdf in batches:
            v = np.stack(pdf["v"].to_numpy())
            for t in range(TABLES):
                yield pd.DataFrame({"t": t, "bucket": index.bucket(t, v), "id": pdf["id"], "v": pdf["v"]})

    def tries(batches):
        for pdf in batches:
            for first in range(0, len(pdf), 256):
                part = pdf.iloc[first : first + 256]
                v = np.stack(part["v"].to_numpy())
                for t in range(TABLES):
                    order = index.order(t, v)[:, :probes]
                    rows = np.repeat(np.arange(len(part)), order.shape[1])
                    yield pd.DataFrame(
                        {"t": t, "bucket": order.ravel(), "id": part["id"].to_numpy()[rows], "v": part["v"].to_numpy()[rows]}
                    )

    def compare(members: pd.DataFrame, probing: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(members) and len(probing):
            members = members.sort_values("id", kind="stable")
            ids, all_v = members["id"].to_numpy(), np.stack(members["v"].to_numpy())
            for query, v in zip(probing["id"], probing["v"]):
                score = np.where(ids == query, np.inf, distances(all_v, v))
                best = np.argsort(score, kind="stable")[:k]
                best = best[np.isfinite(score[best])]
                parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    spots = "t int, bucket long, id long, v array<double>"
    members = written(data.mapInPandas(buckets, spots), "hashed_vectors")
    sizes = members.groupBy("t", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sides = max(1, -(-asked.count() // BLOCK))
    # There are at most TABLES * slots ** MAX_PROJECTIONS buckets, so their sizes fit any executor.
    sizes = F.broadcast(sizes)
    left = members.join(sizes, ["t", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "side", F.explode(F.sequence(F.lit(0), F.lit(sides - 1)))
    )
    right = asked.mapInPandas(tries, spots).join(sizes, ["t", "bucket"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    ).withColumn("side", F.pmod(F.xxhash64("id"), F.lit(sides)).cast("int"))
    key = ["t", "bucket", "block", "side"]
    best = (
        left.select(*key, "id", "v").groupBy(*key)
        .cogroup(right.select(*key, "id", "v").groupBy(*key))
        .applyInPandas(lambda a, b: compare(a, b), "query_id long, vec_id long, score double")
    )
    near_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.distinct().withColumn("rank", F.row_number().over(near_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
