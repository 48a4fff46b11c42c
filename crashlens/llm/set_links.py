"""Links between similar shingle sets, found by their rarest shingles.

Two sets that are similar enough share one of the few rarest shingles of each,
its prefix.  So only sets with a common prefix shingle need to be compared, and
what much of a corpus has in common, such as a license line, brings no sets
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.graph import components
from crashlens.llm.shingles import shingle_sets
from crashlens.llm.storage import written


def plain_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))


def hashed_sets(texts: DataFrame, words: int) -> DataFrame:
    """(id, hashes): the shingle set of each text (id, text), as 64-bit numbers one after the other."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sets = [s.tobytes() for s in shingle_sets(pdf["text"].tolist(), words)]
            yield pd.DataFrame({"id": pdf["id"], "hashes": sets})

    return texts.mapInPandas(cut, "id long, hashes binary")


def unfolded(sets: DataFrame) -> DataFrame:
    """(id, n, shingle): a row for each shingle of each set, with the set's size."""

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for first in range(0, len(pdf), 1000):
                part = pdf.iloc[first : first + 1000]
                sizes = part["hashes"].str.len().to_numpy() // 8
                hashes = np.frombuffer(b"".join(part["hashes"]), dtype=np.int64)
                row = {"id": np.repeat(part["id"].to_numpy(), sizes), "n": np.repeat(sizes, sizes), "shingle": hashes}
                yield pd.DataFrame(row)

    return sets.select("id", "hashes").mapInPandas(unfold, "id long, n long, shingle long")


def own_shingles(shingles: DataFrame) -> DataFrame:
    """(id, own): how many shingles of each set no other set has; none gives no row."""
    once = shingles.groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("sets")).where("sets = 1")
    return once.groupBy("id").agg(F.count("*").alias("own"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int, name: str) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by at least ``percent`` of their union."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = []
            for left, right in zip(pdf["left"], pdf["right"]):
                x, y = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pdf.loc[keep, ["a", "b"]]

    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("hashes").alias("right")), "b"
    )
    return written(both.select("a", "b", "left", "right").mapInPandas(confirm, "a long, b long"), name)


def ranked_shingles(items: DataFrame, scope: list[str]) -> DataFrame:
    """Each row's shingles that other rows have too, the rarest first.

    ``items`` has a row for each shingle: the columns ``scope``, ``shingle``
    and what tells rows apart.  Only rows with equal ``scope`` are seen
    together.  Adds ``ranked`` and ``counts``, in how many rows each occurs.
    """
    counts = items.groupBy(*scope, "shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    row = [c for c in items.columns if c != "shingle"]
    ranked = items.join(counts, [*scope, "shingle"]).groupBy(*row).agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked")
    )
    return ranked.select(*row, F.col("ranked.shingle").alias("ranked"), F.col("ranked.sets").alias("counts"))


def _prefix(needed: F.Column) -> F.Column:
    """So many of the rarest shingles that any row sharing ``needed`` of them or more shares one of these."""
    return F.slice("ranked", F.lit(1), F.greatest(F.lit(0), F.size("ranked") - needed + 1).cast("int"))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, strangeness, prefix) of the sets that may have a similar one."""
    sizes = sets.select("id", (F.length("hashes") / 8).cast("long").alias("n"))
    # A set with too many shingles of its own is like no other.
    live = written(
        sizes.join(own_shingles(unfolded(sets)), "id", "left").where(f"100 * (n - coalesce(own, 0)) >= {percent} * n").select("id"),
        "sets_with_common_shingles",
    )
    ranked = ranked_shingles(unfolded(sets.join(live.hint("merge"), "id", "left_semi")), [])
    needed = F.expr(f"(n * {percent} + 99) div 100")
    # The least sum of differences to all sets around: shingles of most sets count for a set, others against it.
    typical = F.expr("counts[size(counts) div 2]")
    strangeness = F.col("n") * typical - 2 * F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    return ranked.select("id", "n", strangeness.alias("strangeness"), _prefix(needed).alias("prefix")).where("size(prefix) > 0")


def _changes(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How sets differ from their centres: (id, label, n, centre, changed, beyond, shingles).

    ``shingles`` are those that only one of the two has, and ``changed`` counts
    them.  ``beyond`` is how many there are too many for the two to be similar,
    times 100 + ``percent``; up to 0, they are similar.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            changed = [
                np.setxor1d(np.frombuffer(x, dtype=np.int64), np.frombuffer(y, dtype=np.int64), assume_unique=True)
                for x, y in zip(pdf["left"], pdf["right"])
            ]
            count = np.array([len(c) for c in changed], dtype=np.int64)
            both = (pdf["left"].str.len() + pdf["right"].str.len()).to_numpy() // 8
            beyond = (100 + percent) * count - (100 - percent) * both
            yield pdf[["id", "label", "n", "centre"]].assign(changed=count, beyond=beyond, shingles=changed)

    # Both sides rename the same columns, so Spark moves the sets only once.
    both = pairs.join(sets.select(F.col("id").alias("member"), F.col("hashes").alias("left")), F.col("id") == F.col("member")).join(
        sets.select(F.col("id").alias("centre"), F.col("hashes").alias("right")), "centre"
    )
    found = both.select("id", "label", "n", "centre", "left", "right").mapInPandas(
        compare, "id long, label long, n long, centre long, changed long, beyond long, shingles array<long>"
    )
    return written(found, "changes_to_centres")


def _alike_in_changes(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with one centre, not both similar to it, that may be similar: both changed the same shingles.

    Say x has ``beyond`` changes too many to be similar to the centre.  By the
    sizes of the sets, a similar y shares at least half of that plus
    percent / (100 + percent) of its own changes with x.  So y needs few of its
    rarest changes to meet a far x.  Each x stands in a class of ``beyond``,
    and y in every class that it can reach, with the changes needed there.
    """
    whole = 100 + percent

    def reached(beyond: F.Column) -> F.Column:  # the class of ``beyond``; each is half as wide again as the one before
        return F.floor(F.log(F.greatest(beyond / whole, F.lit(1.0))) / F.log(F.lit(1.5))).cast("int")

    ranked = ranked_shingles(compared.withColumn("shingle", F.explode("shingles")).drop("shingles"), ["centre"])
    ranked = written(ranked.drop("counts"), "ranked_changes")
    least = F.greatest(F.lit(1), F.ceil(F.col("beyond") / 200))
    far = ranked.where("beyond > 0").select(
        "id", "label", "n", "centre", "changed", reached(F.col("beyond")).alias("class"), F.explode(_prefix(least)).alias("shingle")
    )
    classes = F.explode(F.sequence(F.lit(0), reached(F.col("changed") * 200)))
    # The least excess of a class, a little lower against rounding; that of the first is 0.
    least_beyond = F.when(F.col("class") > 0, F.pow(F.lit(1.5), F.col("class")) * whole * (1 - 1e-9)).otherwise(0.0)
    met = ranked.withColumn("class", classes).withColumn(
        "needed", F.greatest(F.lit(1), F.ceil((least_beyond + 2 * percent * F.col("changed")) / (2 * whole) - 1e-6))
    )
    met = met.select(
        F.col("id").alias("other"), F.col("label").alias("other_label"), F.col("n").alias("m"), "centre",
        F.col("changed").alias("other_changed"), "beyond", "class", F.explode(_prefix(F.col("needed"))).alias("shingle"),
    )
    # Two sets differ in at least as many shingles as their distances to the centre do.
    possible = f"label != other_label and {whole} * abs(changed - other_changed) <= {100 - percent} * (n + m)"
    return far.join(met, ["centre", "class", "shingle"]).where(f"id != other and {possible}").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    ).distinct()


def prefix_links(sets: DataFrame, percent: int, known: DataFrame | None = None) -> DataFrame:
    """Links (a, b) that join all sets (id, hashes) that chains of similar sets connect.

    Not every similar pair is listed, but each one is connected by listed links
    or by the components in ``known`` (node, component).

    Sets with equal prefix and size form one group.  Each member is compared
    with its group's first, and that with a centre: of the sets that share a
    prefix shingle, the one most like the others.  Among copies with edits that
    is the original.  What this leaves apart can only be similar if it differs
    from the centre in the same shingles, which tells the pairs left to compare.
    """
    known = sets.sparkSession.createDataFrame([], "node long, component long") if known is None else known
    prefixed = _prefixes(sets, percent).join(known, F.col("id") == F.col("node"), "left")
    label = F.coalesce("component", "id").alias("label")
    prefixed = written(prefixed.select("id", "n", "strangeness", "prefix", label), "shingle_prefixes")
    groups = prefixed.groupBy("n", "prefix").agg(F.min(F.struct("strangeness", "id", "label")).alias("first"))
    grouped = written(prefixed.join(groups, ["n", "prefix"]), "prefix_groups")
    postings = groups.select(F.explode("prefix").alias("shingle"), "n", "first")
    centres = written(
        postings.groupBy("shingle").agg(F.min(F.struct("first.strangeness", "first.id", "first.label", "n")).alias("centre")), "prefix_centres"
    )
    near_in_size = f"100 * least(n, centre.n) >= {percent} * greatest(n, centre.n)"
    to_centres = postings.join(centres, "shingle").where(f"first.label != centre.label and {near_in_size}").select(
        F.col("first.id").alias("a"), F.col("centre.id").alias("b")
    )
    to_firsts = grouped.where("first.label != label").select(F.col("first.id").alias("a"), F.col("id").alias("b"))
    pairs = to_centres.union(to_firsts).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = similar_pairs(pairs.distinct(), sets, percent, "links_by_prefix")

    joined = links.union(prefixed.where("id != label").select("id", "label"))
    found = components(joined, "a", "b").withColumnRenamed("node", "id")
    labelled = grouped.join(found, "id", "left").select(
        F.explode("prefix").alias("shingle"), "id", "n", F.coalesce("component", "id").alias("label")
    )
    apart = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    members = labelled.join(apart.join(centres, "shingle").select("shingle", F.col("centre.id").alias("centre")), "shingle")
    around = members.where("id != centre").select("id", "label", "n", "centre").distinct()
    compared = _changes(around, sets, percent)
    links = links.union(compared.where("beyond <= 0").select(F.col("id").alias("a"), F.col("centre").alias("b")))
    return links.union(similar_pairs(_alike_in_changes(compared, percent), sets, percent, "links_left_by_prefix"))


def document_components(signed: DataFrame, classes: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    ``signed`` has (id, n, set_a, set_b), where the last three say which set a
    document has, ``classes`` the least id of each set as ``rep``, and
    ``links`` the linked ones among those.
    """
    own_set = ["n", "set_a", "set_b"]
    groups = components(links, "a", "b").withColumnRenamed("node", "rep")
    placed = classes.select(*own_set, "rep").join(groups, "rep", "left").select(
        *own_set, F.coalesce("component", "rep").alias("group")
    )
    component = F.coalesce("group", "id")
    return signed.select("id", *own_set).join(placed, own_set, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
