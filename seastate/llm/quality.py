"""Text quality without labels: heuristics vote, and a model learns from the votes.

Each heuristic labeller calls a text good, bad or abstains. How far it can be
trusted is estimated by expectation-maximisation from how the labellers agree,
over all texts. The resulting probabilities are the labels on which a linear
scorer over hashed word shapes is trained; unlike the labellers it never
abstains and weighs everything it sees.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.batches import sampled, text_function

GOOD, BAD, ABSTAIN = "1", "0", "-"
#: Features of the scorer, and texts that it is trained on, at most.
FEATURES, TRAINING_TEXTS = 1 << 10, 10_000

#: Measures of a text with the value from which a labeller calls it bad, and up to which good.
LABELLERS = {
    "symbols": (0.08, 0.06),     # share of characters that are neither letters nor white space
    "capitals": (0.20, 0.06),    # share of letters that are capitals
    "repetition": (0.45, 0.35),  # share of words that occurred before
    "stutter": (0.05, 0.01),     # share of words that repeat the one before
    "marks": (0.50, 0.20),       # share of words without a letter or with symbols other than punctuation
    "sentences": (0.92, 0.60),   # how far words per sentence are from the usual 3 to 40
}
_LEAST_WORDS = 8
_CLASS = np.array([0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isspace() else 3
                   for b in range(256)])


_KINDS = bytes(b"aA 0"[k] if k < 3 else b if not chr(b).isdigit() else 48 for b, k in enumerate(_CLASS.tolist()))


def _shapes(raw: bytes) -> list[bytes]:
    """The shape of each word: letters by case, digits and symbols, runs written once."""
    kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
    return kinds[np.r_[True, kinds[1:] != kinds[:-1]]].tobytes().split()


def _feature(shape: bytes) -> tuple[int, bool]:
    """Hashed feature of a shape, and whether symbols mar the word."""
    odd = shape.translate(None, b"aA0.,;:!?'\"()-")
    return xxhash.xxh32_intdigest(shape) % (FEATURES - 64), bool(odd) or not shape.strip(b"0.,;:!?'\"()-")


class Reader:
    """Measures and features of texts; remembers the features of shapes."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, bool]] = {}

    def read(self, text: str) -> tuple[list[float], np.ndarray]:
        """The labellers' measures in their order, and the shares of the hashed features."""
        raw = text.encode()
        words = raw.split()
        if not words:
            return [0.0] * len(LABELLERS), np.zeros(FEATURES, np.float32)
        shapes = _shapes(raw)
        if len(self.known) > 100_000:
            self.known.clear()
        for shape in set(shapes).difference(self.known):
            self.known[shape] = _feature(shape)
        places, marred = zip(*map(self.known.__getitem__, shapes))
        distinct = set(words)
        small, capital, _, symbol = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=4).tolist()
        n = len(words)
        ends = max(1, text.count(".") + text.count("!") + text.count("?"))
        length = n / ends
        measures = [symbol / max(1, small + capital + symbol), capital / max(1, small + capital),
                    (1 - len(distinct) / n) * min(1, 400 / n) ** 0.25, sum(map(eq, words, words[1:])) / n,
                    sum(marred) / n, 1 - min(1.0, length / 3, 40 / length)]
        features = np.bincount(places, minlength=FEATURES).astype(np.float32) / n
        for i, value in enumerate(measures):  # each measure in eight steps
            features[FEATURES - 64 + 8 * i + min(7, int(value * 8))] = 0.5
        return measures, features

    def votes(self, text: str) -> str:
        """One character for each labeller. Texts of a few words get no votes."""
        if len(text.split(None, _LEAST_WORDS)) < _LEAST_WORDS:
            return (BAD if not text.strip() else ABSTAIN) * len(LABELLERS)
        return "".join(BAD if value >= bad else GOOD if value <= good else ABSTAIN
                       for value, (bad, good) in zip(self.read(text)[0], LABELLERS.values()))


def agree(patterns: dict[str, int], steps: int = 100) -> dict[str, float]:
    """Probability of a good text for every pattern of votes, given how many texts have it.

    Estimates by expectation-maximisation how often each labeller is right on
    good and on bad texts and how many texts are good. It starts from labellers
    that seldom blame a good text, but see only their own kind of bad ones.
    """
    names = sorted(patterns)
    counts = np.array([patterns[n] for n in names], float)
    votes = np.array([[GOOD == v for v in n] for n in names], float)
    given = np.array([[ABSTAIN != v for v in n] for n in names], float)
    right_good, right_bad, good = np.full(votes.shape[1], 0.95), np.full(votes.shape[1], 0.4), 0.7
    for _ in range(steps):
        log_good = math.log(good) + (given * np.where(votes == 1, np.log(right_good), np.log1p(-right_good))).sum(1)
        log_bad = math.log(1 - good) + (given * np.where(votes == 1, np.log1p(-right_bad), np.log(right_bad))).sum(1)
        p = 1 / (1 + np.exp(np.clip(log_bad - log_good, -500, 500)))
        for_good, for_bad = (counts * p)[:, None] * given, (counts * (1 - p))[:, None] * given
        right_good = ((for_good * votes).sum(0) + 4.75) / (for_good.sum(0) + 5)
        right_bad = ((for_bad * (1 - votes)).sum(0) + 2) / (for_bad.sum(0) + 5)
        good = float(np.clip((counts @ p + 1) / (counts.sum() + 2), 0.01, 0.99))
    return dict(zip(names, p.tolist()))


def _train(features: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer, the last one constant, by scaled gradient steps."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    labels = labels.astype(np.float32)
    weights, squares = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    for _ in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - labels) / len(x) + np.float32(1e-5) * weights
        squares += slope ** 2
        weights -= np.float32(rate) * slope / np.sqrt(squares)
    return weights


class Model:
    """A trained linear scorer."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, text: Column) -> Column:
        """Probability that a text is good; 0 for an empty or NULL one."""
        def make():
            reader, weights = Reader(), self.weights
            return lambda texts: [float(1 / (1 + np.exp(-np.clip(reader.read(t)[1] @ weights[:-1] + weights[-1], -30, 30))))
                                  if t.strip() else 0.0 for t in texts]
        return text_function(make, T.DoubleType())(text)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """Let the labellers vote on all texts and train a scorer on what they agree on.

    The scorer sees at most about ``TRAINING_TEXTS`` texts, chosen by a hash of ``key``.
    """
    vote = text_function(lambda: lambda texts, r=Reader(): list(map(r.votes, texts)), T.StringType())
    # There are at most three to the number of labellers patterns.
    patterns = {r[0]: r[1] for r in docs.select(vote(F.col(text)).alias("votes")).groupBy("votes").count().collect()}
    if not patterns:
        return Model(np.zeros(FEATURES + 1))
    posterior = agree(patterns)
    chosen = docs.where(sampled(F.col(key), sum(patterns.values()), TRAINING_TEXTS))

    def read(texts):
        reader = Reader()
        return [(reader.votes(t), reader.read(t)[1].astype(np.float16).tobytes()) for t in texts]

    kind = T.StructType([T.StructField("votes", T.StringType()), T.StructField("features", T.BinaryType())])
    rows = chosen.select(text_function(lambda: read, kind)(F.col(text)).alias("read")).select("read.*").collect()
    features = np.stack([np.frombuffer(r["features"], np.float16).astype(np.float32) for r in rows]) if rows else \
        np.zeros((1, FEATURES), np.float32)
    return Model(_train(features, np.array([posterior[r["votes"]] for r in rows] or [0.5])))
