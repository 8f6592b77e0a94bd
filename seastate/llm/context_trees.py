"""A language model of bytes: context-tree weighting over the last few bytes.

A byte is eight binary decisions, and each of them has its own context tree. A
node of a tree stands for the last ``d`` bytes and holds how often either bit
followed them, which gives a Krichevsky-Trofimov estimate. The model mixes the
estimates of all depths: each node weighs its own against those of the longer
contexts below it by how well either would have coded the training texts. What
a text costs under this mixture is its code length.

The counts grow with the corpus, so they stay in tables. An event is a byte with
the bytes before it, the last one first. Trees are built from the deep end: all
contexts that share their last three bytes meet in one task, where at most 2^24
events can exist, and only nodes of up to two bytes go on to the driver.

Texts look up frequent events and words in their own task. An item is frequent
if it makes up at least a fixed share of all, so the number of frequent ones has
a fixed bound, whatever the corpus; all others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.llm.batches import slices
from seastate.storage import cut_lineage

#: Bytes of context, and how many of them bring events into the same task.
DEPTH, TOGETHER = 5, 3
#: An item is frequent if it is one in this many or more. There are no more frequent items than this.
FREQUENT_EVENTS, FREQUENT_WORDS = 1 << 22, 1 << 19
#: Bytes of text that a task works on at once, and distinct words that it adds up before it sends them on.
BLOCK_BYTES, COUNTED = 1 << 20, 1 << 17
#: Counts of events that a task holds. It adds them up then, and sends them on if over half of them are left.
HELD_EVENTS = 3 << 19
#: Bits that an event leaves free for a text's number. A task looks up no more texts at once than they can tell apart.
TEXT_BITS = 63 - 8 * (DEPTH + 1)
#: Events from which trees are built at once.
BLOCK_EVENTS = 1 << 17

_END = b"\n"
_TOP = 8 * (DEPTH + 1)
_LN2, _LN10 = math.log(2), math.log(10)


def words_of(text: bytes) -> list[bytes]:
    """Words of a text with A to Z in lower case; an empty one marks the end."""
    return [*text.lower().split(), b""]


def events_of(words: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and event of every byte, for blocks of bytes.

    A text is its words with a space between them and a line end behind them;
    what comes before its first byte counts as line ends.
    """
    texts = [_END * DEPTH + b" ".join(own[:-1]) + _END for own in words]
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = [len(t) for t in texts]
    texts = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    before = (np.cumsum([0] + sizes[:-1])[:, None] + np.arange(DEPTH)).ravel()
    within = np.ones(len(raw), bool)
    within[before] = False
    for first in range(DEPTH, len(raw), BLOCK_BYTES):
        until = min(first + BLOCK_BYTES, len(raw))
        event = raw[first:until].astype(np.int64)
        for back in range(1, DEPTH + 1):
            event |= raw[first - back:until - back].astype(np.int64) << (_TOP - 8 * back)
        own = within[first:until]
        yield texts[first:until][own], event[own]


class EventTable:
    """Finds events by hashing: an event whose place is taken goes on to the next, smaller table."""

    def __init__(self, events: np.ndarray):
        self.events, self.tables = events, []
        left = np.arange(len(events))
        while len(left):
            bits = len(left).bit_length() + 1
            table = np.zeros(1 << bits, np.int32)
            place = self._place(events[left], len(self.tables), bits)
            table[place] = left
            self.tables.append((bits, table))
            left = left[table[place] != left]

    @staticmethod
    def _place(events: np.ndarray, turn: int, bits: int) -> np.ndarray:
        mixed = (events + turn).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)
        return mixed >> np.uint64(64 - bits)

    def look_up(self, texts: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, event and index (or -1) of every event, sorted by event, so that each is searched for once."""
        both = np.sort(events << TEXT_BITS | texts)
        events = both >> TEXT_BITS
        first = np.flatnonzero(np.diff(events, prepend=-1))
        found = np.repeat(self.find(events[first]), np.diff(first, append=len(events)))
        return both & (1 << TEXT_BITS) - 1, events, found

    def find(self, events: np.ndarray) -> np.ndarray:
        """Index of each event, or -1."""
        found, left = np.full(len(events), -1), np.arange(len(events))
        for turn, (bits, table) in enumerate(self.tables):
            own = events[left]
            at = table[self._place(own, turn, bits)]
            same = self.events[at] == own
            found[left[same]] = at[same]
            left = left[~same]
        return found


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series."""
    shift = np.ones_like(x)
    for step in range(8):
        shift = shift * (x + step)
    z = x + 8
    return ((z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
            + 1 / (1260 * z ** 5) - np.log(shift))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of a sequence with so many zeros and ones."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi))


class Level(NamedTuple):
    """Nodes of one context length, sorted, with the weight of their own estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray


def _shorter(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after only the last ``depth`` bytes."""
    return nodes & ~((1 << (_TOP - 8 * depth)) - 1) | nodes & 255


def _merged(nodes: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    distinct, at = np.unique(nodes, return_inverse=True)
    return [distinct, *(np.bincount(at, v, len(distinct)) for v in values)]


def build(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, depths: range
          ) -> tuple[list[Level], list[np.ndarray]]:
    """Levels of the given depths, deepest first, and the counts of the nodes above them.

    ``below`` is the log probability under all longer contexts; the longest have none.
    """
    levels = []
    for depth in depths:
        log_own = log_estimate(zeros, ones)
        log_all = log_own if below is None else np.logaddexp(log_own, below) - _LN2
        own = np.ones(len(nodes)) if below is None else np.exp(log_own - _LN2 - log_all)
        levels.append(Level(nodes, zeros, ones, own))
        if depth:
            nodes, zeros, ones, below = _merged(_shorter(nodes, depth - 1), zeros, ones, log_all)
    return levels, [nodes, zeros, ones, below]


def decisions(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The node and the bit of all eight decisions of each event."""
    step, byte = np.arange(8), (events & 255)[:, None]
    return (events & ~255)[:, None] | 1 << step | byte >> 8 - step, byte >> 7 - step & 1


def deep_levels(events: np.ndarray, counts: np.ndarray) -> tuple[list[Level], list[np.ndarray]]:
    """Levels of long contexts, for all events that share their last bytes."""
    nodes, bits = decisions(events)
    ones = bits * counts[:, None]
    merged = _merged(nodes.ravel(), (counts[:, None] - ones).ravel(), ones.ravel())
    return build(*merged, None, range(DEPTH, TOGETHER - 1, -1))


def log10_probability(events: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Mixture of all levels, deepest first, for the byte of each event."""
    nodes, bits = decisions(events)
    mixed = np.zeros(bits.shape)
    for depth, level in zip(range(DEPTH, -1, -1), levels):
        at = np.searchsorted(level.nodes, _shorter(nodes, depth))
        seen = np.where(bits == 1, level.ones[at], level.zeros[at])
        estimate = (seen + 0.5) / (level.ones[at] + level.zeros[at] + 1)
        mixed += level.own[at] * (estimate - mixed)
    return np.log10(mixed).sum(1)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted events in blocks that end where the bytes that bring them together change."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= BLOCK_EVENTS:
            table = pa.Table.from_batches(kept)
            group = table.column(0).to_numpy() >> _TOP - 8 * TOGETHER
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield table.slice(0, cut)
            kept = table.slice(cut).combine_chunks().to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def _counted(texts: DataFrame, kind: str) -> DataFrame:
    """``item``, ``n`` and ``learnt``: how often each word or event occurs, in all and in training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, words, events = ["item", "train", "n"], {True: Counter(), False: Counter()}, []
        for part in slices(batches, 2, BLOCK_BYTES):
            train = part.column(1).to_pylist()
            own = [words_of(t) for t in part.column(2).to_pylist()]
            if kind == "word":
                for learn, listed in zip(train, own):
                    words[learn].update(listed)
                if sum(map(len, words.values())) > COUNTED:
                    yield from words_sent(words, names)
                continue
            for text, event in events_of(own):
                events.append(np.unique(event << 1 | np.array(train)[text], return_counts=True))
                if sum(len(found) for found, _ in events) > HELD_EVENTS:
                    events = [_merged(*map(np.concatenate, zip(*events)))]
                    if 2 * len(events[0][0]) > HELD_EVENTS:
                        yield events_sent(events.pop(), names)
        yield from words_sent(words, names)
        if events:
            yield events_sent(_merged(*map(np.concatenate, zip(*events))), names)

    def events_sent(counted: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
        found, n = counted
        return pa.RecordBatch.from_arrays(
            [pa.array(found >> 1), pa.array(found & 1 == 1), pa.array(n.astype(np.int64))], names)

    def words_sent(words: dict[bool, Counter], names: list[str]) -> Iterator[pa.RecordBatch]:
        for learn, found in words.items():
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.binary()), pa.array([learn] * len(found)),
                     pa.array(found.values(), pa.int64())], names)
                found.clear()

    rows = texts.mapInArrow(count, f"item {'binary' if kind == 'word' else 'long'}, train boolean, n long")
    return rows.groupBy("item").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("train"), F.col("n")).otherwise(0)).alias("learnt"))


def event_scores(texts: DataFrame) -> DataFrame:
    """``item``, ``n``, ``score``: log10 probability of every event's byte after its context."""
    spark = texts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = cut_lineage(_counted(texts, "event")
                         .repartition(tasks, F.shiftright("item", _TOP - 8 * TOGETHER)).sortWithinPartitions("item"))

    def deep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            above = deep_levels(table.column(0).to_numpy(), table.column(2).to_numpy())[1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in above], ["node", "zeros", "ones", "below"])

    above = (events.mapInArrow(deep, "node long, zeros double, ones double, below double").groupBy("node")
             .agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).orderBy("node").toArrow())
    short = spark.sparkContext.broadcast(build(*(c.to_numpy() for c in above.columns), range(TOGETHER - 1, -1, -1))[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            item, counts = table.column(0).to_numpy(), table.column(2).to_numpy()
            found = log10_probability(item, deep_levels(item, counts)[0] + short.value)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(table.column(1).to_numpy()), pa.array(found)],
                                             ["item", "n", "score"])

    return cut_lineage(events.mapInArrow(score, "item long, n long, score double"))


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of every text under what the training texts teach.

    Gives ``key``, ``trained`` (whether ``train`` holds), ``n_tokens`` (words and
    the end), ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone, each raised by one
    half), ``score`` (log10 probability by the context trees) and
    ``bits_per_byte``, the code length.

    White space and the case of A to Z don't matter. A NULL text is an empty
    one and has only its end. Each repeated row counts and gets its own result.
    Without training texts every byte has the same probability. A text is held
    whole in its task, with about ten times its size.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    words, events = cut_lineage(_counted(texts, "word")), event_scores(texts)
    all_words, tokens, distinct = words.agg(F.sum("n"), F.sum("learnt"), F.count_if(F.col("learnt") > 0)).first()
    all_events = events.agg(F.sum("n")).first()[0]
    common_word = F.col("n") * FREQUENT_WORDS >= (all_words or 0)
    common_event = F.col("n") * FREQUENT_EVENTS >= (all_events or 0)
    listed = events.where(common_event).select("item", "score").toArrow()
    sent = spark.sparkContext.broadcast((
        {r["item"]: r["learnt"] for r in words.where(common_word).toArrow().to_pylist()},
        listed.column(0).to_numpy(), np.append(listed.column(1).to_numpy(), 0)))  # 0 for those not found

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, common, scores = sent.value
        table, most = EventTable(common), 1 << TEXT_BITS
        few = (batch.slice(at, most) for batch in batches for at in range(0, batch.num_rows, most))
        for part in slices(few, 2, BLOCK_BYTES):
            own = [words_of(t) for t in part.column(2).to_pylist()]
            counts = [np.fromiter(map(known.get, w, repeat(-1)), np.int64, len(w)) for w in own]
            rare_words = [[w[at] for at in np.flatnonzero(c < 0)] for w, c in zip(own, counts)]
            total, size = np.zeros(len(own)), np.zeros(len(own), np.int64)
            rare = [np.zeros((2, 0), np.int64)]
            for text, event in events_of(own):
                text, event, at = table.look_up(text, event)
                total += np.bincount(text, scores[at], len(own))
                size += np.bincount(text, minlength=len(own))
                rare.append(np.stack([text[at < 0], event[at < 0]]))
            place, event = np.concatenate(rare, 1)
            order = np.argsort(place, kind="stable")
            place, event = place[order], event[order]
            rare_events = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(place, np.arange(len(own) + 1)), pa.int32()), pa.array(event))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([len(w) for w in own], pa.int64()), pa.array(size),
                 pa.array([int((c > 0).sum()) for c in counts], pa.int64()),
                 pa.array([float(np.log10(c[c >= 0] + 0.5).sum()) for c in counts]), pa.array(total),
                 pa.array(rare_words, pa.list_(pa.binary())), rare_events],
                ["id", "train", "n_tokens", "n_bytes", "known", "base", "score", "words", "events"])

    kind = texts.schema["id"].dataType.simpleString()
    found = cut_lineage(texts.mapInArrow(
        look_up, f"id {kind}, train boolean, n_tokens long, n_bytes long, known long, base double, score double, "
                 "words array<binary>, events array<long>").withColumn("row", F.monotonically_increasing_id()))
    rare = (found.select("row", F.explode("words").alias("item")).join(words.where(~common_word), "item")
            .select("row", (F.col("learnt") > 0).cast("long").alias("more_known"),
                    F.log10(F.col("learnt") + 0.5).alias("more_base"), F.lit(0.0).alias("more_score")))
    rare = rare.union(found.select("row", F.explode("events").alias("item")).join(events.where(~common_event), "item")
                      .select("row", F.lit(0).cast("long"), F.lit(0.0), "score"))
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(c) for c in rare.columns[1:]))
    plus = lambda name, more: F.col(name) + F.coalesce(more, F.lit(0))
    each = math.log10((tokens or 0) + 0.5 * ((distinct or 0) + 1))
    return found.join(rare, "row", "left").select(
        F.col("id").alias(key), F.col("train").alias("trained"), "n_tokens",
        plus("known", F.col("more_known")).alias("n_known"), F.lit(tokens or 0).cast("long").alias("train_tokens"),
        (plus("base", F.col("more_base")) - F.col("n_tokens") * each).alias("base_score"),
        plus("score", F.col("more_score")).alias("score"),
        (-plus("score", F.col("more_score")) * (_LN10 / _LN2) / F.col("n_bytes")).alias("bits_per_byte"))
