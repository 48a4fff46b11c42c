"""Exact de-duplication of texts that stays even when one text fills much of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the copies of one text are dealt to before they are combined; 63 at most.
SALTS = 16


def collapse_white_space(text: Column) -> Column:
    """The text with every run of spaces, tabs and line breaks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Say for each document which copy of its text stays.

    Returns (id, keep_id, group_size, kept, text_sha256), one row for each row
    of ``docs``.  Texts are equal when they agree after collapsing white space;
    the copy with the smallest id stays.  A null text counts as empty.  Other
    columns of ``docs`` are ignored, whatever their names.

    Copies are combined in three steps.  Each task first reduces its own
    copies, then the copies of a text meet in ``salts`` parts, then the winners
    of the parts meet.  Every step groups by the whole text beside its digest,
    so texts with one digest would still stay apart.  At most one row for each
    task or part of a text travels, however many copies it has.
    """
    text = collapse_white_space(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("body")).select(
        "id", "body", F.sha2("body", 256).alias("digest"), F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")
    )
    parts = keyed.groupBy("digest", "salt", "body").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    winners = parts.groupBy("digest", "body").agg(
        F.min("first_id").alias("keep_id"),
        F.sum("n").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, int(salt))")).alias("used"),
    )
    # A winner goes to each part that holds copies, so no part is larger than its share.
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt")
    by_part = winners.select(
        "digest", F.xxhash64("body").alias("check"), "keep_id", "group_size", "used", part
    ).where("shiftright(used, int(salt)) & 1 = 1")
    members = keyed.select("id", "digest", F.xxhash64("body").alias("check"), "salt")
    return members.join(by_part, ["digest", "check", "salt"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` whose text has no copy with a smaller id, unchanged.

    Repeated ids with one text all stay or all go; give rows distinct ids
    where that matters.
    """
    kept = copy_groups(docs, id_col, text_col, salts).where("kept").select(F.col(id_col).alias("__kept")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__kept"]), "left_semi")
