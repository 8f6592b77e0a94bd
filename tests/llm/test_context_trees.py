"""The byte model against a plain recursive version. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seastate.llm import context_trees

DOCS = "doc_id long, text string, train string"


def estimate(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class PlainTrees:
    """Context-tree weighting with one dictionary of counts, straight from its definition."""

    def __init__(self, texts):
        self.counts, self.longer = Counter(), {}
        for text in texts:
            for before, node, bit in self.decisions(text):
                for depth in range(context_trees.DEPTH + 1):
                    context = before[len(before) - depth:]
                    self.counts[context, node, bit] += 1
                    if depth:
                        self.longer.setdefault((context[1:], node), set()).add(context)

    @staticmethod
    def decisions(text):
        padded = b"\n" * context_trees.DEPTH + text
        for at in range(context_trees.DEPTH, len(padded)):
            bits = f"{padded[at]:08b}"
            for step in range(8):
                yield padded[at - context_trees.DEPTH:at], bits[:step], int(bits[step])

    def log_own(self, context, node):
        return estimate(self.counts[context, node, 0], self.counts[context, node, 1])

    def log_weighted(self, context, node):
        own = self.log_own(context, node)
        if len(context) == context_trees.DEPTH:
            return own
        below = sum(self.log_weighted(c, node) for c in self.longer.get((context, node), ()))
        return np.logaddexp(own, below) - math.log(2)

    def probability(self, before, node, bit, depth=0):
        context = before[len(before) - depth:]
        counts = [self.counts[context, node, b] for b in (0, 1)]
        own = (counts[bit] + 0.5) / (sum(counts) + 1)
        if depth == context_trees.DEPTH:
            return own
        weight = math.exp(self.log_own(context, node) - math.log(2) - self.log_weighted(context, node))
        return weight * own + (1 - weight) * self.probability(before, node, bit, depth + 1)

    def log10(self, text):
        return sum(math.log10(self.probability(*d)) for d in self.decisions(text))


def plain(text):
    return b" ".join((text or "").encode().lower().split()) + b"\n"


@pytest.mark.parametrize("common", [1 << 22, 4])  # with 4, nearly all items are joined
def test_scores_equal_the_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(context_trees, "FREQUENT_EVENTS", common)
    monkeypatch.setattr(context_trees, "FREQUENT_WORDS", common)
    monkeypatch.setattr(context_trees, "BLOCK_BYTES", 50)
    monkeypatch.setattr(context_trees, "BLOCK_EVENTS", 64)
    monkeypatch.setattr(context_trees, "HELD_EVENTS", 80)
    monkeypatch.setattr(context_trees, "TEXT_BITS", 2)
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["the", "The", "wave", "waves", "rose", "é", "fell  \n"], k=9)) for _ in range(12)]
    texts += [None, "", "  ", "unseen words", "the", "the"]
    learn = [i % 3 != 0 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, str(f)) for i, (t, f) in enumerate(zip(texts, learn))], DOCS).repartition(3)
    found = {r["doc_id"]: r for r in context_trees.score_texts(docs, F.col("train") == "True").collect()}
    model = PlainTrees([plain(t) for t, f in zip(texts, learn) if f])
    tokens = lambda t: [*plain(t).split(), "end"]
    known = Counter(w for t, f in zip(texts, learn) if f for w in tokens(t))
    total = sum(known.values())
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in tokens(text))
        row = found[i]
        assert row["score"] == pytest.approx(model.log10(plain(text)))
        assert row["base_score"] == pytest.approx(base) and row["trained"] == learn[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(tokens(text)), sum(w in known for w in tokens(text)), total)
        assert row["bits_per_byte"] == pytest.approx(-row["score"] * math.log2(10) / len(plain(text)))


def test_probabilities_of_all_next_bytes_add_up_to_one():
    rng = np.random.default_rng(2)
    seen = np.unique(rng.integers(97, 100, 400) | rng.integers(97, 99, 400) << 8 | 0x6162636400 << 8)
    events = np.unique(np.r_[seen, (seen[0] & ~255) | np.arange(256)])
    counts = np.where(np.isin(events, seen), 5, 0)
    deep, above = context_trees.deep_levels(events, counts)
    levels = deep + context_trees.build(*above, range(context_trees.TOGETHER - 1, -1, -1))[0]
    one = events[events >> 8 == seen[0] >> 8]
    assert len(one) == 256 and (10 ** context_trees.log10_probability(one, levels)).sum() == pytest.approx(1)


def test_event_table_finds_exactly_its_events():
    rng = np.random.default_rng(3)
    events = np.unique(rng.integers(0, 1 << 48, 5000))
    table = context_trees.EventTable(rng.permutation(events[::2]))
    found = table.find(events)
    assert (found[1::2] == -1).all() and (table.events[found[::2]] == events[::2]).all()
    assert (context_trees.EventTable(events[:0]).find(events) == -1).all()


def test_repeated_events_are_searched_for_once(monkeypatch):
    table, searched = context_trees.EventTable(np.array([7, 9])), []
    find = table.find
    monkeypatch.setattr(table, "find", lambda events: searched.extend(events.tolist()) or find(events))
    last = (1 << context_trees.TEXT_BITS) - 1
    found = table.look_up(np.array([0, last, 2, 2, 0]), np.array([9, 9, 8, (1 << 48) - 1, 9]))
    assert [x.tolist() for x in found] == [[2, 0, 0, last, 2], [8, 9, 9, 9, (1 << 48) - 1], [-1, 1, 1, 1, -1]]
    assert searched == [8, 9, (1 << 48) - 1]


def test_no_texts_and_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (1, "a b", "")], DOCS)
    found = context_trees.score_texts(docs, F.lit(False)).collect()
    assert len(found) == 2 and {r["base_score"] for r in found} == {3 * math.log10(1)}
    assert {round(r["bits_per_byte"], 9) for r in found} == {8} and found[0]["n_known"] == 0
    assert context_trees.score_texts(docs.limit(0), F.lit(True)).count() == 0
