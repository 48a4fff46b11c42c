"""Mixing a corpus to target shares of source, language and topic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import written

#: The class of nulls and of values that a target does not name.
REST = "(rest)"
#: Rounds of fitting at most, and the share of tokens that a round must move for another to follow.
ROUNDS, TOLERANCE = 500, 1e-9
#: Cells that one task fits in memory; more are fitted as Spark tables, with the same result.
TASK_CELLS = 100_000


def tempered_targets(docs: DataFrame, columns: list[str], tokens: str, power: float = 0.8) -> dict[str, DataFrame]:
    """Target shares that lie between a column's own shares and equal ones: (value, share) for each column.

    Each share is raised to ``power`` and all are scaled to 1, so large
    sources shrink and small ones grow.  Every value has its own share; nulls
    count as the value ``(rest)``.
    """
    targets = {}
    for column in columns:
        sums = docs.groupBy(_value(column).alias("value")).agg(F.sum(tokens).cast("double").alias("n")).where("n > 0")
        raised = written(sums.select("value", F.pow("n", F.lit(power)).alias("share")), "mix_targets")
        total = raised.agg(F.sum("share")).first()[0] or 1.0
        targets[column] = raised.withColumn("share", F.col("share") / F.lit(total))
    return targets


def _value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(REST))


def rake(tokens: np.ndarray, classes: list[np.ndarray], targets: list[np.ndarray], keep: float) -> np.ndarray:
    """The share of each cell to take, so that what is taken meets the target shares of each axis.

    ``classes`` has for each axis the number of every cell's class, and
    ``targets`` the share of each class.

    Iterative proportional fitting: each axis in turn is scaled to its target
    until nothing moves.  No cell gives more than it has: one that should is
    taken whole, and the next rounds spread what it lacks over the others.  In
    all, ``keep`` of the tokens are taken, or less where the targets allow no more.
    """
    have = tokens / max(tokens.sum(), 1)
    most = have / keep
    weight = have.copy()
    for _ in range(ROUNDS):
        before = weight
        for number, target in zip(classes, targets):
            now = np.bincount(number, weight, len(target))
            wanted = np.where(now > 0, target, 0)
            if wanted.sum():
                scale = np.divide(wanted / wanted.sum(), now, out=np.zeros_like(now), where=now > 0)
                weight = np.minimum(weight * scale[number], most)
        if np.abs(weight - before).sum() < TOLERANCE:
            break
    return np.clip(np.divide(weight, most, out=np.zeros_like(weight), where=most > 0), 0, 1)


def _rake_in_task(cells: DataFrame, axes: range, keep: float) -> DataFrame:
    """``cells`` with their ``probability`` by :func:`rake`, all in one task."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        numbers, targets = [], []
        for i in axes:
            number, names = pd.factorize(pdf[f"class{i}"])
            target = np.zeros(len(names))
            target[number] = pdf[f"target{i}"]
            numbers.append(number)
            targets.append(target)
        return pdf.assign(probability=rake(pdf["n"].to_numpy(dtype=float), numbers, targets, keep))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.schema)
    return cells.groupBy().applyInPandas(fit, f"{columns}, probability double")


def _rake_as_tables(cells: DataFrame, axes: range, keep: float) -> DataFrame:
    """The same as :func:`_rake_in_task`, for any number of cells and classes."""
    total = float(cells.agg(F.sum("n")).first()[0] or 1)
    have = F.col("n") / F.lit(total)
    fitted = cells.withColumns({"most": have / F.lit(keep), "weight": have})
    for _ in range(ROUNDS):
        fitted = fitted.withColumn("before", F.col("weight"))
        for i in axes:
            sums = fitted.groupBy(f"class{i}").agg(F.sum("weight").alias("now"), F.first(f"target{i}").alias("target"))
            sums = written(sums.where("now > 0"), "mix_sums")
            wanted = sums.agg(F.sum("target")).first()[0]
            if wanted:
                scales = sums.select(f"class{i}", (F.col("target") / F.lit(wanted) / F.col("now")).alias("scale"))
                scaled = F.col("weight") * F.coalesce("scale", F.lit(0.0))
                fitted = fitted.join(scales, f"class{i}", "left").withColumn("weight", F.least(scaled, "most")).drop("scale")
        fitted = written(fitted, "mix_weights")
        if (fitted.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0) < TOLERANCE:
            break
    share = F.when(F.col("most") > 0, F.least(F.col("weight") / F.col("most"), F.lit(1.0))).otherwise(0.0)
    return fitted.select(*cells.columns, share.alias("probability"))


def mix(
    docs: DataFrame, targets: dict[str, dict[str, float] | DataFrame], tokens: str, keep: float = 0.7,
    id_col: str = "doc_id", seed: int = 42,
) -> DataFrame:
    """Give each document the chance with which it enters the mix, and draw it.

    ``targets`` maps columns to the share of tokens that each value shall have,
    as a dict or as a table (value, share) of any length; ``(rest)`` stands for
    all values not named, nulls too, and has no share where it is absent.
    ``tokens`` names the column with a document's size and ``keep`` is the
    share of all tokens to take.  Returns (id, the target columns as classes,
    tokens, probability, sampled), one row for each row of ``docs``.  No
    document is repeated.

    Token counts are raked to all targets at once (see :func:`rake`), a cell
    for each combination of values that occurs.  A document is drawn by a hash
    of its id, so a second run draws the same.
    """
    axes = range(len(targets))
    values = [f"value{i}" for i in axes]
    sized = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("n_tokens"),
        *[_value(c).alias(v) for c, v in zip(targets, values)],
    )
    cells = sized.groupBy(*values).agg(F.sum("n_tokens").alias("n"))
    for i, shares in enumerate(targets.values()):
        if isinstance(shares, dict):
            shares = docs.sparkSession.createDataFrame([(v, float(s)) for v, s in shares.items()], "value string, share double")
        rest = shares.where(F.col("value") == REST).first()
        named = shares.select(F.col("value").alias(f"class{i}"), F.col("share").alias(f"target{i}"))
        cells = cells.join(named, F.col(f"value{i}") == F.col(f"class{i}"), "left").withColumns({
            f"class{i}": F.coalesce(f"class{i}", F.lit(REST)),
            f"target{i}": F.coalesce(f"target{i}", F.lit(rest["share"] if rest else 0.0)),
        })
    cells = written(cells, "mix_cells")
    if cells.count() <= TASK_CELLS:
        chances = F.broadcast(written(_rake_in_task(cells, axes, keep), "mix_chances"))
    else:
        chances = _rake_as_tables(cells, axes, keep)
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return sized.join(chances, values).select(
        F.col("id").alias(id_col), *[F.col(f"class{i}").alias(c) for i, c in enumerate(targets)],
        F.col("n_tokens").alias("tokens"), "probability", (draw < F.col("probability")).alias("sampled"),
    )
