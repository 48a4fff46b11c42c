"""Crash versions: the current row per crash, late and repeated deliveries, and corrections.

The feed re-delivers crashes: exact repeats and later re-exports with other
counts.  The current crash is the greatest version of a collision_id, compared
by published_at and then by every other typed column in table order (null
lowest, text by code point).  That order is a plain struct comparison, so the
reduction is one ``max(struct(...))`` aggregate: tasks keep one row per key
before the shuffle (map-side combine), which also tames a collision_id that is
delivered very many times, and the result comes out hash-partitioned by
collision_id, so joins on the key in the same plan reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.parsing import lenient_int, trimmed_upper
from crashlens.operators.typed import TYPED_CRASHES_SQL

#: Slots that mark a set of crashes.  They are as many for any table; full ones only save less.
MARK_SLOTS = 1 << 26


def latest_versions(typed: DataFrame) -> DataFrame:
    """One row per collision_id: its greatest version; exact repeats collapse."""
    rest = [c for c in typed.columns if c != schema.KEY]
    return (
        typed.groupBy(schema.KEY)
        .agg(F.max(F.struct(*rest)).alias("v"))
        .select(schema.KEY, *[F.col(f"v.{c}").alias(c) for c in rest])
    )


def split_by_keys(crashes: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``crashes`` that surely have none of ``keys``, and all other rows.

    The keys are marked in slots of a hash, 64 to a row, which every task gets,
    so ``crashes`` is not shuffled.  A crash that shares its slot with one of
    the keys is among the other rows too.
    """
    slot = F.pmod(F.xxhash64(schema.KEY), F.lit(MARK_SLOTS))
    word, bit = F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")
    marks = keys.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks")
    )
    marked = crashes.join(F.broadcast(marks), word == F.col("_word"), "left")
    is_marked = F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False))
    return marked.where(~is_marked).select(*crashes.columns), marked.where(is_marked).select(*crashes.columns)


def current_versions(crashes: DataFrame, typing: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The same rows as ``latest_versions(typing(crashes))`` for a stored table where most crashes come once.

    Those pass through as they are; only the others are shuffled and compared.
    The table is read three times, once for its keys alone.
    """
    counts = crashes.groupBy(schema.KEY).agg(F.count(F.lit(1)).alias("n"))
    once, repeated = split_by_keys(crashes, counts.where("n > 1"))
    return typing(once).unionByName(latest_versions(typing(repeated)))


def merge_delivery(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """The current crashes after a further delivery of typed rows.

    Versions are compared only for the delivered crashes; the others pass
    through, so a small delivery does not shuffle the whole table.
    """
    others, touched = split_by_keys(current, delivered.select(schema.KEY))
    return others.unionByName(latest_versions(touched.unionByName(delivered)))


def late_arrivals(typed: DataFrame, max_days: int = 30) -> DataFrame:
    """Deliveries made more than ``max_days`` calendar days after the crash.

    One row per (collision_id, published_at).  When one delivery carries
    differing rows, the crash date is the one of the preferred version, which
    is the greatest non-null date among them.
    """
    return (
        typed.where(F.col("crash_date").isNotNull())
        .groupBy(schema.KEY, schema.PUBLISHED)
        .agg(F.max("crash_date").alias("crash_date"))
        .withColumn(
            "delay_days",
            F.datediff(F.col(schema.PUBLISHED).cast("date"), F.col("crash_date")).cast("int"),
        )
        .where(F.col("delay_days") > F.lit(max_days))
    )


def row_fingerprint(df: DataFrame, columns: list[str]) -> list[Column]:
    """Two independent hashes of a row's values, null positions included.

    Spark's hashes skip null inputs, so each column also contributes whether
    it is null; ('x', null) and (null, 'x') then hash apart.  Together the two
    hashes give 96 bits, and versions are only ever compared within one
    collision_id, so a collision among them is far below any practical concern.
    """
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return [F.xxhash64(*parts).alias("_h1"), F.hash(*parts).alias("_h2")]


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Crashes delivered more than once, with their number of distinct versions.

    Two aggregates, both with map-side combine.  Identical rows collapse first,
    grouped by key, delivery time and a fingerprint of all other columns
    (nulls equal), so only those narrow columns cross the shuffle, never the
    whole raw row.  Versions then roll up per key.
    """
    rest = [c for c in raw.columns if c not in (schema.KEY, schema.PUBLISHED)]
    keyed = raw.select(schema.KEY, schema.PUBLISHED, *row_fingerprint(raw, rest))
    versions = keyed.groupBy(schema.KEY, schema.PUBLISHED, "_h1", "_h2").agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(schema.KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min(schema.PUBLISHED).alias("first_published"),
            F.max(schema.PUBLISHED).alias("last_published"),
        )
        .where(F.col("n_rows") > 1)
    )


def match_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each distinct correction with whether its crash exists and when that version was delivered."""
    stamps = current.select(schema.KEY, F.col(schema.PUBLISHED).alias("_version_at"), F.lit(True).alias("_known"))
    return corrections.distinct().join(stamps, schema.KEY, "left")


def _applicable_corrections(matched: DataFrame) -> DataFrame:
    """Corrections made after the version they revise, with parsed values."""
    return matched.where(F.col("revised_at") > F.col("_version_at")).select(
        schema.KEY,
        "correction_id",
        "revised_at",
        trimmed_upper("action").alias("action"),
        lenient_int("number_of_persons_injured").alias("new_injured"),
        lenient_int("number_of_persons_killed").alias("new_killed"),
        F.col("contributing_factor_vehicle_1").alias("new_factor_1"),
    )


def _last_update(value: str):
    """The value of the latest UPDATE (by revised_at, then correction_id) that sets it."""
    is_update = (F.col("action") == "UPDATE") & F.col(value).isNotNull()
    return F.max(
        F.when(is_update, F.struct("revised_at", "correction_id", F.col(value).alias("value")))
    ).getField("value")


def apply_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the revision log into the current crashes, deletions included."""
    return apply_matched(current, match_corrections(current, corrections))


def apply_matched(current: DataFrame, matched: DataFrame) -> DataFrame:
    """Upsert the revision log into the current crashes, deletions included.

    Identical correction rows need no special care: taking the last update
    per column and "any delete" gives the same answer for one copy or many,
    and rerunning on the same inputs gives the same table.  The corrections
    meet only the (key, published_at) columns of the crashes, and fold to one
    row per crash before the final join, where Spark broadcasts them when
    they are small and otherwise shuffles each side once (none at all when
    ``current`` comes straight from the de-duplication, which is already
    partitioned by collision_id).
    """
    folded = (
        _applicable_corrections(matched)
        .groupBy(schema.KEY)
        .agg(
            F.max(F.col("action") == "DELETE").alias("_deleted"),
            _last_update("new_injured").alias("_injured"),
            _last_update("new_killed").alias("_killed"),
            _last_update("new_factor_1").alias("_factor_1"),
        )
    )
    replaced = {
        "persons_injured": F.coalesce("_injured", "persons_injured"),
        "persons_killed": F.coalesce("_killed", "persons_killed"),
        "factor_1": F.coalesce("_factor_1", "factor_1"),
    }
    return (
        current.join(folded, schema.KEY, "left")
        .where(~F.coalesce(F.col("_deleted"), F.lit(False)))
        .select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in current.columns])
    )


def orphan_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections naming a collision_id that has no current crash; identical rows count once."""
    return unmatched(match_corrections(current, corrections)).select(*corrections.columns)


def unmatched(matched: DataFrame) -> DataFrame:
    return matched.where(F.col("_known").isNull()).drop("_version_at", "_known")


# Expected-result SQL (DuckDB).  CURRENT_CRASHES_CTE defines ``typed`` and
# ``current`` (one greatest version per collision_id) for the queries below.
_VERSION_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in schema.TYPED_COLUMNS[1:])

CURRENT_CRASHES_CTE = (
    "WITH typed AS (" + TYPED_CRASHES_SQL + "),\n"
    "current AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY collision_id ORDER BY " + _VERSION_ORDER_SQL + ") AS rn FROM typed) WHERE rn = 1)\n"
)

LATEST_CRASH_VERSIONS_SQL = CURRENT_CRASHES_CTE + "SELECT * FROM current"

LATE_ARRIVALS_SQL = (
    "WITH typed AS (" + TYPED_CRASHES_SQL + ")\n"
    """SELECT collision_id, published_at, max(crash_date) AS crash_date,
       CAST(date_diff('day', max(crash_date), CAST(published_at AS DATE)) AS INTEGER) AS delay_days
FROM typed WHERE crash_date IS NOT NULL
GROUP BY collision_id, published_at
HAVING date_diff('day', max(crash_date), CAST(published_at AS DATE)) > 30"""
)

DUPLICATE_DELIVERIES_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM crash_records GROUP BY ALL)
SELECT collision_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM v GROUP BY collision_id HAVING sum(copies) > 1
"""

CORRECTION_MERGE_SQL = CURRENT_CRASHES_CTE + r""",
app AS (
  SELECT k.collision_id, k.revised_at, k.correction_id,
         upper(regexp_replace(k.action, '^\s+|\s+$', '', 'g')) AS action,
         TRY_CAST(regexp_extract(k.number_of_persons_injured, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
           AS inj,
         TRY_CAST(regexp_extract(k.number_of_persons_killed, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
           AS kil,
         k.contributing_factor_vehicle_1 AS f1
  FROM (SELECT DISTINCT * FROM crash_corrections) k
  JOIN current c ON c.collision_id = k.collision_id AND k.revised_at > c.published_at
),
folded AS (
  SELECT collision_id,
         bool_or(action = 'DELETE') AS deleted,
         arg_max(inj, {'t': revised_at, 'i': correction_id}) FILTER (WHERE action = 'UPDATE' AND inj IS NOT NULL)
           AS inj,
         arg_max(kil, {'t': revised_at, 'i': correction_id}) FILTER (WHERE action = 'UPDATE' AND kil IS NOT NULL)
           AS kil,
         arg_max(f1, {'t': revised_at, 'i': correction_id}) FILTER (WHERE action = 'UPDATE' AND f1 IS NOT NULL)
           AS f1
  FROM app GROUP BY collision_id
)
SELECT c.* REPLACE (coalesce(f.inj, c.persons_injured) AS persons_injured,
                    coalesce(f.kil, c.persons_killed) AS persons_killed,
                    coalesce(f.f1, c.factor_1) AS factor_1)
FROM current c LEFT JOIN folded f USING (collision_id)
WHERE NOT coalesce(f.deleted, false)
"""

ORPHAN_CORRECTIONS_SQL = CURRENT_CRASHES_CTE + (
    "SELECT DISTINCT k.* FROM crash_corrections k WHERE NOT EXISTS "
    "(SELECT 1 FROM current c WHERE c.collision_id = k.collision_id)"
)
