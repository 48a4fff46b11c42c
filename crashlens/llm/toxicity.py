"""Toxicity scores from lexicon terms, their misspellings and the words around them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import kept_in_worker, written

#: Insults known before any training.
SEED_TERMS = (
    "idiot imbecile moron cretin stupid loser worthless pathetic disgusting scumbag scum bastard asshole "
    "dumbass dickhead retard subhuman vermin parasite degenerate"
).split()
#: Words near a term that report speech rather than abuse someone.
REPORTING = set("said says wrote called quote quoted quotes term word insult slur".split())
#: Labelled texts that training reads at most, picked by a hash of their id.
TRAINING_TEXTS = 8_000
#: Learned terms that are kept at most, strongest first.
LEARNED_TERMS = 2_000
#: Log-likelihood ratio between toxic and clean texts from which a term is learned.
EVIDENCE = 13.0
#: Words on each side of a term that decide whether it is quoted.
WINDOW = 8
#: Letters of a learned stem.
STEM_LETTERS = range(4, 9)
#: What a hit counts when misspelled, and when quoted.
MISSPELLED, QUOTED = 0.7, 0.3
#: Score from which a text is toxic.
TOXIC_FROM = 0.7
#: Words and automaton states that a worker remembers before it starts afresh.
REMEMBERED = 150_000

#: Marks the one edit of a word as spent on its first letter.
AT_FIRST = 2

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_QUOTES = re.compile("[\"“”„«»]")


class TermAutomaton:
    """Finds lexicon terms in words: a stem at the start, or a whole term with one edit.

    The lexicon is a trie.  A state holds the trie nodes that the letters read
    so far can reach, with the edits spent, which is the Levenshtein automaton
    of the word intersected with the trie.  Moves are worked out once and
    kept.  Only terms of five letters or more may be misspelled, and only
    ``masked`` ones at the first letter, which may be missing or hidden behind
    another sign.  Another letter there mostly makes another word.
    """

    def __init__(self, stems: Iterable[str], terms: Iterable[str], masked: Iterable[str] = ()):
        self.next: list[dict[str, int]] = [{}]
        self.stem_ends = {self._add(stem) for stem in stems}
        whole = {term: self._add(term) for term in terms}
        self.whole_ends = set(whole.values())
        self.term_ends = {end for term, end in whole.items() if len(term) >= 5}
        self.masked_ends = {self._add(term) for term in masked if len(term) >= 5}
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _add(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.next[node]:
                self.next.append({})
                self.next[node][letter] = len(self.next) - 1
            node = self.next[node][letter]
        return node

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the nodes that are reached by leaving one letter of a term out."""
        left_out = {(child, 1) for node, edits in states if not edits for child in self.next[node].values()}
        return frozenset(states | left_out)

    def _move(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in self.next[node]:
                reached.add((self.next[node][letter], edits))
            if not edits:  # a letter too much, or another in its place
                reached.add((node, 1))
                reached.update((child, 1) for child in self.next[node].values())
        return self._closed(reached) if reached else frozenset()

    def _start(self, first: str) -> frozenset:
        """The state after a word's first letter; an edit there counts as ``AT_FIRST``."""
        initials = self.next[0].values()
        reached = {(self.next[node][first], AT_FIRST) for node in initials if first in self.next[node]}
        if first in self.next[0]:
            reached.add((self.next[0][first], 0))
        if not first.isalpha():
            reached.update((node, AT_FIRST) for node in initials)
        return self._closed(reached)

    def weight(self, word: str) -> float:
        """1 for a whole term or a stem at the start of the word, less for a misspelled term, else 0."""
        state = self._start(word[0]) if word else frozenset()
        if not state:
            return 0.0
        if len(self.moves) > REMEMBERED:
            self.moves.clear()
        for letter in word[1:]:
            if any(not edits and node in self.stem_ends for node, edits in state):
                return 1.0
            if (state, letter) not in self.moves:
                self.moves[state, letter] = self._move(state, letter)
            state = self.moves[state, letter]
            if not state:
                return 0.0
        if any(not edits and (node in self.stem_ends or node in self.whole_ends) for node, edits in state):
            return 1.0
        misspelled = any(node in (self.masked_ends if edits == AT_FIRST else self.term_ends) for node, edits in state)
        return MISSPELLED if misspelled else 0.0


class AbuseMeter:
    """Adds up the hits of a text, each weighed by the words around it."""

    def __init__(self, stems: Iterable[str], terms: Iterable[str]):
        self.automaton = TermAutomaton(stems, terms, SEED_TERMS)
        self.clean: set[str] = set()
        self.hits: dict[str, float] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.clean) > REMEMBERED:
            self.clean.clear()
        for word in words.difference(self.clean, self.hits):
            if weight := self.automaton.weight(_EDGES.sub("", word)):
                self.hits[word] = weight
            else:
                self.clean.add(word)

    def measure(self, text: str) -> float:
        words = text.lower().split()
        distinct = set(words)
        self._learn(distinct)
        if self.hits.keys().isdisjoint(distinct):
            return 0.0
        total, open_quotes = 0.0, 0
        for i, word in enumerate(words):
            if word in self.hits:
                around = words[max(0, i - WINDOW) : i + WINDOW + 1]
                closes = any(_QUOTES.search(w) for w in words[i : i + WINDOW + 1])
                quoted = (open_quotes % 2 == 1 or _QUOTES.match(word)) and closes
                reported = any(_EDGES.sub("", w) in REPORTING for w in around)
                total += self.hits[word] * (QUOTED if quoted or reported else 1.0)
            open_quotes += len(_QUOTES.findall(word))
        return total


def learn_terms(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Stems and whole terms that toxic texts have and clean texts lack.

    ``labelled`` has (text, toxic).  Counted are texts with a word, and with
    words that begin with the same 4 to 8 letters.  Near copies share the
    least hash of their words, so they count about once.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"))
    texts = labelled.select("toxic", F.filter(words, lambda w: F.length(w) >= 4).alias("words")).select(
        "toxic", "words", F.array_min(F.transform("words", lambda w: F.xxhash64(w))).alias("sketch")
    ).where("sketch is not null")
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.countDistinct("sketch").alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return [], []
    starts = [F.expr(f"transform(words, w -> left(w, {k}))") for k in STEM_LETTERS]
    whole = F.transform("words", lambda w: F.concat(w, F.lit("$")))
    counted = (
        texts.select("toxic", "sketch", F.explode(F.array_distinct(F.concat(*starts, whole))).alias("term"))
        .groupBy("term", "toxic", "sketch").agg(F.lit(1).alias("one"))
        .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(F.lit(1) - F.col("toxic")).alias("good"))
    )
    seen = F.col("bad") + F.col("good")
    expected = seen * bad / (bad + good)
    other = seen - expected
    clean_part = F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / other)).otherwise(0)
    ratio = 2 * (F.col("bad") * F.log(F.col("bad") / expected) + clean_part)
    strong = (
        counted.where("bad >= 3").withColumn("ratio", ratio)
        .where((F.col("ratio") >= EVIDENCE) & (F.col("bad") * good > 20 * F.col("good") * bad))
        .orderBy(F.desc("ratio"), "term").limit(LEARNED_TERMS).collect()
    )
    support = {r["term"]: r["bad"] for r in strong}
    terms = [t[:-1] for t in support if t.endswith("$")]
    stems = []
    for stem, n in support.items():
        longer = max((m for t, m in support.items() if t[:-1] == stem and t[-1] != "$"), default=0)
        if not stem.endswith("$") and longer < 0.95 * n and support.get(stem[:-1], 0) < 1.05 * n:
            stems.append(stem)
    return stems, terms


def _abuse(stems: list[str], terms: list[str], text_col: str) -> Column:
    """A column that rises from 0 towards 1 with the hits of a text; null counts as empty."""

    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        meter = kept_in_worker(("abuse", *stems, "", *terms), lambda: AbuseMeter(stems, terms))
        for texts in batches:
            yield pd.Series([-math.expm1(-meter.measure(t)) for t in texts], dtype="float64")

    return measure(F.coalesce(text_col, F.lit("")))


def _fitted_score(labelled: DataFrame, text_col: str) -> Column:
    """The score of a text, by terms and a logistic curve fitted on ``labelled``."""
    sample = written(labelled.orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS).repartition(16, "id"), "toxicity_training")
    stems, terms = learn_terms(sample)
    stems, terms = sorted(stems), sorted({*SEED_TERMS, *terms})
    slope, offset = 5.0, -3.0
    if sample.select("toxic").distinct().count() == 2:
        measured = sample.select(F.col("toxic").cast("double").alias("label"), _abuse(stems, terms, "text").alias("abuse"))
        rows = VectorAssembler(inputCols=["abuse"], outputCol="features").transform(measured)
        model = LogisticRegression(regParam=1e-4, standardization=False).fit(rows)
        if model.coefficients[0] > 0:
            slope, offset = float(model.coefficients[0]), float(model.intercept)
    return 1 / (1 + F.exp(-(_abuse(stems, terms, text_col) * slope + offset)))


def toxicity_scores(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = TOXIC_FROM
) -> DataFrame:
    """Score every text from 0 to 1 and predict toxic from ``threshold`` on.

    ``labelled`` has (id, text, toxic) with toxic 0 or 1; at most
    ``TRAINING_TEXTS`` of its rows are read.  Returns (id, score, predicted),
    one row for each row of ``docs``, repeated and null ids included.  A null
    text counts as empty and scores as one without hits.  Without labels of
    both kinds the seed terms alone decide.  Other columns of either table are
    ignored.

    Terms are the seeds, as whole words, and those learned from the labels.  A hit counts less
    when misspelled, and less when the words around it quote or report it.  A
    logistic curve fitted on the labelled texts turns the sum into a score.
    """
    scored = docs.select(F.col(id_col).cast("long").alias(id_col), _fitted_score(labelled, text_col).alias("score"))
    return scored.select(id_col, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labelled: DataFrame, text_col: str = "text", threshold: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that :func:`toxicity_scores` would not call toxic, unchanged.

    Each row is judged by its own text, so its id may be null or repeated.
    """
    return docs.where(_fitted_score(labelled, text_col) < threshold)
