"""Toxicity scores from a weighted grammar of hostile clauses.

A lexicon turns words into symbols: insult, threat, target ("you"), negation
and report ("said"). Five small transducers read the symbols of a clause side
by side, each keeping a state of its own; their composition is built state by
state as texts need it. It accepts a clause that insults or that threatens
someone, and puts out what it found there as the clause's pattern, such as
"insult target" or "insult report". Patterns have weights, words have none: an
insult on its own, denied or quoted, weighs less than one aimed at the reader
or than several in one clause. A text is scored by the patterns of its clauses.

Both are learned from labelled texts: insults are words and word beginnings
that explain toxic texts which stronger ones leave unexplained, and the weights
of patterns start from those of the grammar and move as far as labels show.
"""

from __future__ import annotations

import functools
import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.batches import keyed_text, sampled, slices, text_function
from seastate.storage import cut_lineage

#: Labelled texts a model is fitted on, at most, and the terms it may learn.
LABELLED_TEXTS = 20_000
LEARNED_TERMS = 2_000
#: A learned term occurs in so many toxic texts, and is so much likelier there.
LEAST_TEXTS, LEAST_ODDS = 3, math.log(20)

#: Chosen terms with which a toxic text counts as explained.
ENOUGH_TERMS = 2

#: Words or terms that a task holds in memory before it hands them on or starts afresh.
REMEMBERED = 100_000

#: Common words of English, German, French and Spanish by what they do in a clause.
WORDS = {
    "insult": "idiot idiots moron morons loser losers stupid scum trash worthless pathetic disgusting "
              "dumm dummkopf arschloch abschaum idiote imbécile connard estúpido imbécil basura",
    "threat": "kill hurt destroy beat töte töten umbringen tuer tuerai frapper matar mataré golpear",
    "target": "you your u du dich dein ihr euch tu toi vous ton votre tú te ti usted vosotros",
    "negation": "not never no isn don doesn nicht kein keine nie pas jamais nunca jamás",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: (state, symbol) -> next state; anything else leaves the state as it is.
TRANSDUCERS = {
    "insult": {("", "insult"): "insult", ("insult", "insult"): "insults"},
    "threat": {("", "threat"): "near", ("near", "word"): "far", ("far", "word"): "",
               ("near", "target"): "threat", ("far", "target"): "threat"},
    "target": {("", "target"): "target"},
    "negation": {("", "negation"): "near", ("near", "word"): "far", ("far", "word"): "",
                 **{(state, symbol): "negation" for state in ("near", "far") for symbol in ("insult", "threat")}},
    "report": {("", "report"): "open", **{("open", symbol): "report" for symbol in ("insult", "threat", "target")}},
}
#: What each part of a pattern adds to its weight before labels are seen, and what it multiplies it by.
ADDED = {"insult": 2.0, "insults": 5.0, "threat": 3.0, "target": 1.5}
SCALED = {"negation": 0.5, "report": 0.5}
#: Log odds of a text without a hostile clause before labels are seen.
START = -3.0

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that can be learned.
_STEMS = (4, 5, 6)


def terms(text: str) -> set[str]:
    """Distinct words of a text and, marked by ``*``, their beginnings."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in _STEMS if len(w) > n}


def first_weight(pattern: str) -> float:
    """Weight of a clause pattern before labels are seen."""
    parts = pattern.split()
    return sum(ADDED.get(p, 0.0) for p in parts) * math.prod(SCALED.get(p, 1.0) for p in parts)


class Grammar:
    """The composed transducers over a lexicon of learned and common words."""

    def __init__(self, insults: Iterable[str], weights: dict[str, float] | None = None):
        self.symbols = {w: kind for kind, words in WORDS.items() for w in words.split()}
        self.symbols |= dict.fromkeys(insults, "insult")
        self.stems = any(term.endswith("*") for term in self.symbols)
        self.weights = weights or {}
        self.known: dict[str, str] = {}
        self.composed: dict[tuple, tuple[str, ...]] = {}
        self.begin = ("",) * len(TRANSDUCERS)

    def symbol(self, word: str) -> str:
        """What a word is; a whole word counts before its beginnings, long ones first."""
        found = self.symbols.get(word)
        for n in reversed(_STEMS) if self.stems and not found else ():
            found = found or (self.symbols.get(f"{word[:n]}*") if len(word) > n else None)
        return found or "word"

    def step(self, states: tuple[str, ...], symbol: str) -> tuple[str, ...]:
        """Next state of the composition."""
        if (found := self.composed.get((states, symbol))) is None:
            found = self.composed[states, symbol] = tuple(
                rules.get((state, symbol), state) for state, rules in zip(states, TRANSDUCERS.values()))
        return found

    def patterns(self, text: str) -> list[str]:
        """The pattern of each hostile clause of a text."""
        lower, found, known = text.lower(), [], self.known
        distinct = set(_WORD.findall(lower))
        if len(known) > REMEMBERED:
            known.clear()
        for word in distinct.difference(known):
            known[word] = self.symbol(word)
        if not {known[w] for w in distinct} & {"insult", "threat"}:
            return found
        for clause in _CLAUSE.split(lower):
            states = self.begin
            for word in _WORD.findall(clause):
                states = self.step(states, known[word])
            if states[0] or states[1] == "threat":
                found.append(" ".join(s for s in states if s in ADDED or s in SCALED))
        return found

    def weight(self, text: str) -> float:
        """Sum of the weights of a text's hostile clauses."""
        return sum(self.weights[p] if p in self.weights else first_weight(p) for p in self.patterns(text))


class Model:
    """Learned insults, the weights of clause patterns, and the log odds of a text without any."""

    def __init__(self, insults: Iterable[str], weights: dict[str, float] | None = None, start: float = START):
        self.insults, self.weights, self.start = sorted(insults), weights or {}, start

    def scorer(self):
        grammar = Grammar(self.insults, self.weights)
        return lambda texts: [1 / (1 + math.exp(-max(-30, min(30, self.start + grammar.weight(t))))) for t in texts]

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; an empty or NULL one has no hostile clause.

        Whole texts are read, however long. Repeated rows get the same score.
        """
        return text_function(self.scorer, T.DoubleType())(text)


def _term_counts(labelled: DataFrame) -> DataFrame:
    """For each term, the toxic and other texts that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def table():
            names = list(counts[0].keys() | counts[1].keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64()),
                 pa.array([counts[0][n] for n in names], pa.int64())], ["term", "toxic", "other"])

        for part in slices(batches):
            for label, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                counts[label].update(terms(text))
            if len(counts[0]) > REMEMBERED:
                yield table()
                counts = {0: Counter(), 1: Counter()}
        yield table()

    return (labelled.mapInArrow(run, "term string, toxic long, other long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _explaining_terms(texts: list[list[str]], weights: dict[str, float]) -> dict[str, float]:
    """Terms chosen one by one, each for the toxic texts that hold too few chosen ones so far."""
    holders = defaultdict(set)
    for place, held in enumerate(texts):
        for term in held:
            holders[term].add(place)
    unexplained, hits, chosen = set(range(len(texts))), Counter(), {}
    queue = [(-len(places) * weights[term], term.endswith("*"), term, len(places))
             for term, places in holders.items()]
    heapq.heapify(queue)
    while queue and len(chosen) < LEARNED_TERMS:
        _, stem, term, counted = heapq.heappop(queue)
        now = len(holders[term] & unexplained)
        if now < LEAST_TEXTS:
            continue
        if now < counted:  # counted before other terms were chosen
            heapq.heappush(queue, (-now * weights[term], stem, term, now))
            continue
        chosen[term] = weights[term]
        hits.update(holders[term])
        unexplained -= {p for p in holders[term] if hits[p] >= ENOUGH_TERMS}
    return chosen


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic") -> Model:
    """Learn insults and the weights of clause patterns from at most ``LABELLED_TEXTS`` labelled texts.

    ``labels`` has ``key`` and ``label`` (0 or 1; NULL rows are ignored). Equal
    texts count once, so copies don't make their words look significant. Without
    toxic examples the common words alone decide.
    """
    usable = labels.select(key, F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    usable = usable.where(sampled(F.col(key), usable.count(), LABELLED_TEXTS))
    # The labels are at most as many as the limit says, so sending them to all tasks is safe.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labelled = (keyed_text(docs, key, text).join(F.broadcast(usable), key)
                .withColumn("same", F.xxhash64(text)).repartition(tasks, "same")
                .groupBy("same").agg(F.max("label").alias("label"), F.first(text).alias(text)))
    labelled = cut_lineage(labelled.select("label", text))
    totals = dict(labelled.groupBy("label").count().collect())
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return Model({})
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    found = (_term_counts(labelled).withColumn("odds", odds)
             .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("odds") >= LEAST_ODDS))
             .orderBy(F.desc(F.col("toxic") * F.col("odds")), "term").limit(10 * LEARNED_TERMS))
    weights = {r["term"]: r["odds"] for r in found.collect()}
    held = text_function(lambda: lambda texts: [sorted(terms(t) & weights.keys()) for t in texts],
                         T.ArrayType(T.StringType()))
    insults = _explaining_terms([r[0] for r in labelled.where("label = 1").select(held(text)).collect()], weights)
    match = text_function(lambda: functools.partial(_patterns, Grammar(insults)), T.ArrayType(T.StringType()))
    matched = labelled.select(match(text).alias("patterns"), "label").groupBy("patterns", "label").count().collect()
    return Model(insults, *_pattern_weights([tuple(r) for r in matched]))


def _patterns(grammar: Grammar, texts: list[str]) -> list[list[str]]:
    return [sorted(grammar.patterns(text)) for text in texts]


def _pattern_weights(matched: list[tuple[list[str], int, int]], steps: int = 50) -> tuple[dict[str, float], float]:
    """Weight of each pattern and log odds without any, from patterns, label and number of texts.

    Logistic regression by Newton's method, drawn towards the first weights, so
    that rare patterns keep them. A hostile clause never lowers a score.
    """
    names = sorted({p for found, _, _ in matched for p in found})
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(matched), len(names) + 1))
    x[:, -1] = 1
    for row, (found, _, _) in zip(x, matched):
        for pattern in found:
            row[place[pattern]] += 1
    y, texts = (np.array([m[i] for m in matched], float) for i in (1, 2))
    first = np.array([*map(first_weight, names), START])
    w, prior = first.copy(), np.array([0.3] * len(names) + [0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (texts * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(prior),
                               x.T @ (texts * (y - p)) - prior * (w - first))
        w += np.clip(step, -2, 2)
        w[:-1] = np.maximum(0, w[:-1])
    return dict(zip(names, w[:-1].tolist())), float(w[-1])
