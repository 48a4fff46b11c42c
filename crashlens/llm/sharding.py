"""Sharding by vector bin packing: bytes, tokens and rows are balanced together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from crashlens.llm import bins, packing
from crashlens.llm.storage import written

#: What a shard is balanced by.
LOADS = ["bytes", "tokens", "rows"]
#: Groups above this share of a shard's capacity are placed before all others.
LARGE = 0.002
#: A group above this share of a shard's capacity is split, since no shard could hold it evenly.
SPLIT = 1.0
#: Small groups that one task places.
CELL_GROUPS = 50_000
#: Rows that one task numbers.
NUMBERED_ROWS = 100_000


def text_loads(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, group_key, text_crc32, bytes, tokens, rows) of each document, for :func:`assign_shards`.

    Bytes are those of the UTF-8 text and tokens those of the tokenizer, each
    plus one for the text's end.  A null text has one byte and one token.
    Equal texts share a group key.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("group_key"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        (F.octet_length(text) + 1).cast("long").alias("bytes"),
        F.lit(1).cast("long").alias("rows"),
        text.alias("text"),
    )
    counted = packing.with_token_counts(sized, tokenizer_file)
    return counted.select("id", "group_key", "text_crc32", *LOADS)


def assign_shards(loads: DataFrame, shards: int) -> DataFrame:
    """Deal rows to ``shards`` so that bytes, tokens and rows are near equal in each.

    ``loads`` has (id, group_key, bytes, tokens, rows) and any other columns.
    Returns its rows with ``shard``.  Rows with one group key share a shard.  The exception is a
    group larger than a shard: it is dealt by id to pieces of at most half a
    shard, and each piece stays together.  No rows give no rows.

    Groups above ``LARGE`` of a shard number at most 3 * shards / LARGE
    whatever the size of the corpus, so one task places them.  The small
    groups are then dealt to cells, and each cell fills its share of the room
    that is left.  Both place a group where the dot product of its loads with
    the residual capacity is highest.
    """
    loads = written(loads, "shard_loads")
    totals = loads.agg(*[F.sum(c).alias(c) for c in LOADS]).first()
    if totals["rows"] is None:
        return loads.withColumn("shard", F.lit(0))
    capacity = {c: max(totals[c], 1) / shards for c in LOADS}
    share = F.greatest(*[F.col(c) / F.lit(capacity[c]) for c in LOADS])
    groups = loads.groupBy("group_key").agg(*[F.sum(c).alias(c) for c in LOADS]).withColumn("share", share)
    split = groups.where(F.col("share") > SPLIT).select(
        "group_key", F.ceil(F.col("share") * 2).cast("long").alias("pieces")
    )  # at most 3 * shards groups are that large
    pieces = (
        loads.join(F.broadcast(split), "group_key", "left")
        .withColumn("piece", F.when(F.col("pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64("id"), F.col("pieces"))))
        .drop("pieces")
    )
    units = written(
        pieces.groupBy("group_key", "piece").agg(*[F.sum(c).alias(c) for c in LOADS]).withColumn("share", share),
        "shard_units",
    )
    size = np.array([capacity[c] for c in LOADS])

    def place(pdf: pd.DataFrame, room: np.ndarray) -> pd.DataFrame:
        pdf = pdf.sort_values(["group_key", "piece"], ignore_index=True)
        shard = bins.spread(pdf[LOADS].to_numpy(dtype=float) / size, room)
        return pdf[["group_key", "piece", *LOADS]].assign(shard=shard.astype("int32"))

    out = "group_key long, piece long, bytes long, tokens long, rows long, shard int"
    large = written(
        units.where(F.col("share") > LARGE).withColumn("cell", F.lit(0)).groupBy("cell")
        .applyInPandas(lambda pdf: place(pdf, np.ones((shards, len(LOADS)))), out),
        "large_shard_units",
    )
    small = units.where(F.col("share") <= LARGE)
    cells = max(1, -(-small.count() // CELL_GROUPS))
    room = np.ones((shards, len(LOADS)))
    for r in large.groupBy("shard").agg(*[F.sum(c).alias(c) for c in LOADS]).collect():  # a row for each shard
        room[r["shard"]] -= np.array([r[c] for c in LOADS]) / size
    placed = (
        small.withColumn("cell", F.pmod(F.xxhash64("group_key", F.lit(7)), F.lit(cells))).groupBy("cell")
        .applyInPandas(lambda pdf: place(pdf, room / cells), out)
    )
    where = large.union(placed).select("group_key", "piece", "shard")
    return pieces.join(where, ["group_key", "piece"]).drop("piece")


def number_rows(rows: DataFrame, within: str, by: str, name: str) -> DataFrame:
    """Number the rows of each ``within`` from 0 without gaps, in no given order.

    Rows are numbered in buckets by a hash of ``by``; a bucket's numbers start
    where the one before it ends.  So no task holds all rows of a value.
    """
    rows = written(rows, name)
    buckets = max(1, -(-rows.count() // NUMBERED_ROWS))
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(by), F.lit(buckets)))
    counts = dealt.groupBy(within, "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy(within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(within, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    local = F.row_number().over(Window.partitionBy(within, "bucket").orderBy(by)) - 1
    return dealt.withColumn("local", local).join(starts, [within, "bucket"]).withColumn(
        "slot", F.col("start") + F.col("local")
    ).drop("bucket", "local", "start")
