"""Scans for secrets, with a random forest that removes false findings.

All steps are DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import written

#: Signs that a secret consists of, and how many of them at least.
RUN = "[A-Za-z0-9+/_=-]{16,}"
#: Words on each side of a finding that count as its neighbours.
NEIGHBOURS = 3
#: Words that name a secret, and words that name other random-looking values.
SECRET_NAMES = "password passwd pwd token secret apikey api_key credential auth bearer private access_key".split()
OTHER_NAMES = "sha sha1 sha256 md5 commit checksum digest hash etag uuid guid revision build example sample".split()
_NAME = f"(?i:{'|'.join(SECRET_NAMES)})"
#: A name and sign of assignment within a word, and the value: quoted, or up to the next separator.
ASSIGNED = rf"""([A-Za-z0-9_.-]*{_NAME}[\\"']*(?:=>|:=|[=:])[\\"']*)((?<=")(?:\\[^"]|[^"\\])+|(?<=')(?:\\[^']|[^'\\])+|[^"',;]+?(?=&\w+=|["',;]|$))"""
#: A word after such a name: signs, the value and what follows its closing quote.
FOLLOWING = r"""^([\\"'(]*)((?<=")(?:\\[^"]|[^"\\])+|(?<=')(?:\\[^']|[^'\\])+|.+?(?=[\\"'),;.]*$))(.*)$"""
#: A word that is such a name, and one that only joins a name and its value.
NAMING, JOINING = rf"^[^A-Za-z0-9_]*{_NAME}[^A-Za-z0-9_]*$", "^(=|:|:=|=>|is|was)$"
#: Words that identifiers, paths and addresses are made of.
DICTIONARY = (
    "the and for you with this that from file files page pages index image images static assets content user users "
    "data test main home blog news post posts article docs html http https www com net org mail example config "
    "default version release build source public local share lib bin src api get set new old first last name list "
    "table value number time date year month week day"
).split()
#: Key formats that their issuers publish.
ISSUED = r"\b(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk_live_[0-9A-Za-z]{24,}|xox[abprs]-[0-9A-Za-z-]{10,})\b"
#: Findings that the forest is trained on at most, picked by a hash.
TRAINING_FINDINGS = 20_000
TREES, DEPTH, SEED = 20, 6, 42

FEATURES = [
    "length", "transitions", "digits", "capitals", "hexadecimal", "dictionary", "slashes", "dots", "address",
    "assigned", "secret_name", "other_name",
]


def _any_of(words: Column, names: list[str]) -> Column:
    return F.exists(words, lambda w: F.regexp_replace(w, "[^a-z0-9_]+", "").isin(names)).cast("double")


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, position, offset, word, finding, named, before, after): every value that may be a secret.

    These are all long runs of letters and digits in words with a digit, and
    whatever is assigned to, or follows, a name such as password.  Of a value
    with blanks only the first word is found.  ``position`` counts the words
    before the finding's, ``offset`` the signs before it in its word, and
    ``named`` says that it is assigned to such a name; ``before`` and ``after``
    are the word's neighbours in lower case.
    """
    words = F.split(F.col(text_col), r"\s+")

    def previous(i: Column, steps: int) -> Column:
        return F.coalesce(F.when(i >= steps, F.get("words", i - steps)), F.lit(""))

    def follows(w: Column, i: Column) -> Column:
        joined = previous(i, 1).rlike(JOINING) & previous(i, 2).rlike(NAMING)
        return (previous(i, 1).rlike(NAMING) | joined) & ~w.rlike(JOINING) & w.rlike("[A-Za-z0-9]")

    def spot(w: Column, i: Column) -> Column:
        has_run = (F.length(w) >= 16) & w.rlike("[0-9]") & w.rlike(RUN)
        return F.when(has_run | (w.rlike("[=:]") & w.rlike(ASSIGNED)) | follows(w, i), i)

    found = (
        docs.select(F.col(id_col).alias("id"), words.alias("words")).where(F.col(text_col).rlike(f"{RUN}|{_NAME}"))
        .select("id", "words", F.explode(F.filter(F.transform("words", spot), lambda i: i.isNotNull())).alias("at"))
    )
    first = F.greatest(F.col("at") - NEIGHBOURS, F.lit(0))
    word = F.col("word")
    found = found.select(
        "id", F.col("at").cast("long").alias("position"), F.element_at("words", F.col("at") + 1).alias("word"),
        F.transform(F.slice("words", first + 1, F.col("at") - first), F.lower).alias("before"),
        F.transform(F.slice("words", F.col("at") + 2, F.lit(NEIGHBOURS)), F.lower).alias("after"),
        follows(F.element_at("words", F.col("at") + 1), F.col("at")).alias("follows"),
    )
    # Words have no blanks, so blanks can mark where a finding begins and ends: every second part is one.
    run = F.when(word.rlike("[0-9]"), F.regexp_replace(word, f"{ASSIGNED}|({RUN})", "$1 $2$3 ")).otherwise(
        F.regexp_replace(word, ASSIGNED, "$1 $2 ")
    )
    rest = F.regexp_replace(F.regexp_extract(word, FOLLOWING, 3), f"({RUN})", " $1 ")
    whole = F.concat(F.regexp_replace(word, FOLLOWING, "$1 $2 "), rest)
    marked = F.when(F.col("follows") & ~word.rlike(ASSIGNED), whole).otherwise(run)
    parts = found.withColumn("parts", F.split(marked, " ")).select("*", F.posexplode("parts").alias("part", "finding"))
    assigned = F.try_element_at("before", F.lit(-1)).rlike("[=:]>?$")
    start = F.array_join(F.slice("parts", F.lit(1), F.col("part")), "")
    return parts.where("part % 2 = 1 and finding != ''").select(
        "id", "position", F.length(start).alias("offset"), "word", "finding",
        F.coalesce(start.rlike(rf"{_NAME}[\\\"']*[=:]>?=?[\\\"']*$") | (F.col("follows") & assigned), F.lit(False)).alias("named"),
        "before", "after",
    )


def with_features(found: DataFrame) -> DataFrame:
    """Add what the forest looks at: the finding's make-up, its place and its neighbours."""
    finding, word = F.col("finding"), F.col("word")
    size = F.length(finding)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(finding, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    parts = F.expr("regexp_extract_all(lower(finding), '[a-z]{3,}', 0)")
    known = F.aggregate(
        F.filter(parts, lambda p: p.isin(DICTIONARY)), F.lit(0), lambda total, part: total + F.length(part)
    )

    def share(signs: str) -> Column:
        return F.length(F.regexp_replace(finding, f"[^{signs}]", "")) / size

    near = F.concat("before", F.split(F.lower(word), "[=:]"))
    just_before = F.try_element_at("before", F.lit(-1))
    return found.withColumns({
        "length": size.cast("double"),
        "transitions": F.length(kinds) / size,
        "digits": share("0-9"),
        "capitals": share("A-Z"),
        "hexadecimal": finding.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "dictionary": known / size,
        "slashes": F.length(F.regexp_replace(word, "[^/]", "")).cast("double"),
        "dots": F.length(F.regexp_replace(word, "[^.]", "")).cast("double"),
        "address": word.rlike("@|://|^www[.]").cast("double"),
        "assigned": (word.rlike("[A-Za-z_][=:]") | F.coalesce(just_before.rlike("[=:]$"), F.lit(False))).cast("double"),
        "secret_name": F.greatest(F.col("named").cast("double"), _any_of(near, SECRET_NAMES)),
        "other_name": _any_of(F.concat(near, "after"), OTHER_NAMES),
    })


def settled(found: DataFrame) -> DataFrame:
    """Findings that are certain without a model, with ``secret`` 0 or 1.

    Secret is a key in a format that its issuer publishes, and a value assigned
    to a name such as password.  Not secret are addresses, plain numbers,
    values that a neighbour names as a checksum or version, dictionary words in
    a row, and plain words that nothing assigns.
    """
    named = (F.col("assigned") == 1) & (F.col("secret_name") == 1) & (F.col("other_name") == 0)
    plain = (F.col("digits") == 1) | (F.col("dictionary") > 0.5) | (
        (F.col("assigned") == 0) & F.col("finding").rlike("^[A-Za-z]?[a-z]*$")
    )
    harmless = ((F.col("address") == 1) & ~F.col("named")) | (plain & ~F.col("named")) | (
        (F.col("other_name") == 1) & (F.col("secret_name") == 0)
    )
    secret = F.when(F.col("word").rlike(ISSUED) | (named & ~harmless), 1).when(harmless, 0)
    return found.withColumn("secret", secret).where("secret is not null")


def fit_forest(labelled: DataFrame) -> PipelineModel | None:
    """Train the forest on findings with features and ``secret`` 0 or 1; None without both labels.

    At most ``TRAINING_FINDINGS`` rows are read.
    """
    key = F.xxhash64("finding", "position", "offset")
    sample = written(
        labelled.select(*FEATURES, F.col("secret").cast("double").alias("secret"), key.alias("key"))
        .orderBy("key").limit(TRAINING_FINDINGS).drop("key"),
        "labelled_findings",
    )
    if sample.select("secret").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED, maxBins=32)
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def find_secrets(
    docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Every finding of a scan with the forest's probability that it is a secret.

    Returns (id, position, offset, finding, probability, secret).  ``labelled`` has
    (text, secret): reviewed findings, each text with one finding and its
    neighbours.  Without it the forest learns from the findings in ``docs``
    that are certain (see :func:`settled`) and judges the others by them.  If
    those are all of one kind, they alone decide and others are not secret.
    Null and empty texts have no findings.  Other columns are ignored.
    """
    found = written(with_features(findings(docs, id_col, text_col)), "secret_findings")
    if labelled is None:
        reviewed = settled(found)
    else:
        marked = labelled.select(F.struct("secret").alias("id"), "text")
        reviewed = with_features(findings(marked, "id", "text")).withColumn("secret", F.col("id.secret"))
    model = fit_forest(reviewed)
    if model is None:
        issued = F.col("word").rlike(ISSUED) | ((F.col("assigned") == 1) & (F.col("secret_name") == 1))
        scored = found.withColumn("chance", issued.cast("double"))
    else:
        scored = model.transform(found).withColumn("chance", vector_to_array("probability")[1])
    return scored.select(
        F.col("id").alias(id_col), "position", "offset", "finding", F.col("chance").alias("probability"),
        (F.col("chance") >= threshold).alias("secret"),
    )
