"""Near-duplicate groups of texts whose SimHash fingerprints differ in few bits.

Texts with the same fingerprint are one node. Nodes are dealt into buckets by
masks: the bits form two blocks more than a pair may differ in, so that any
pair to be found has two equal blocks, and there is a mask for every two. Thus
every such pair meets in the bucket of some mask. A bucket that is too large for one task is
dealt again by more of its free bits, by the same argument, until it fits.

Inside a task a hierarchical index finds the pairs. Fingerprints are sorted by
Gray rank, which puts those next to each other that differ in few bits. A leaf
holds neighbours, and a node keeps the bits that all below it share: two nodes
are compared by these bits alone, and if they differ in too many of them, all
pairs below are ruled out at once. Linked fingerprints of a bucket leave the
task as links to the smallest one they reach, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.batches import keyed_text, slices
from seastate.llm.components import connected_components
from seastate.storage import cut_lineage

BITS = 64
SEED = 42
#: Fingerprints that a bucket may hold, and that a task reads before it looks for links.
BUCKET_ROWS = 20_000
READ_ROWS = 200_000
#: Children of an index node, and pairs of nodes that are compared at once.
FANOUT = 8
STEP_PAIRS = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    Letters A to Z count as lower case. Words are what ASCII white space
    separates; a text with too few words is a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    # Shingles are cut out of the joined words, from each word's start to a later one's end.
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), ">u8", len(ends))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint``, the 64 bits as a signed long, of every whole text."""
    narrow = keyed_text(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in part.column(1).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))],
                                             [key, "fingerprint"])

    return narrow.mapInArrow(run, T.StructType([
        narrow.schema[key], T.StructField("fingerprint", T.LongType())]))


def _split(bits: int, parts: int) -> list[int]:
    """The set bits of a mask, dealt to masks of neighbouring bits of about equal number."""
    places = [i for i in range(BITS) if bits >> i & 1]
    cut = np.array_split(places, parts)
    return [sum(1 << int(i) for i in part) for part in cut if len(part)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _deal(spark: SparkSession, nodes: DataFrame, finer: dict[int, list[int]]) -> DataFrame:
    """Put every fingerprint into the bucket of each finer mask of its mask."""
    masks = spark.createDataFrame([(_signed(m), _signed(f)) for m, fs in finer.items() for f in fs],
                                  "mask long, finer long")
    return (nodes.join(F.broadcast(masks), "mask")
            .select(F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("part"),
                    "fingerprint"))


def _buckets(spark: SparkSession, nodes: DataFrame, distance: int) -> DataFrame:
    """Buckets of at most ``BUCKET_ROWS`` fingerprints in which all close pairs meet."""
    everything = (1 << BITS) - 1
    blocks = _split(everything, distance + 2)
    masks = [sum(kept) for kept in combinations(blocks, 2)]
    dealt = _deal(spark, nodes.withColumn("mask", F.lit(0).cast("long")), {0: masks})
    ready = None
    while True:
        large = dealt.groupBy("mask", "part").count().where(F.col("count") > BUCKET_ROWS)
        large = cut_lineage(large.select("mask", "part"))
        fits = dealt.join(large, ["mask", "part"], "left_anti") if not large.isEmpty() else dealt
        ready = fits if ready is None else ready.unionByName(fits)
        if fits is dealt:
            return ready
        finer = {m: [m | block for block in _split(everything & ~m, distance + 1)] for m in masks}
        dealt = _deal(spark, dealt.join(large, ["mask", "part"], "left_semi"), finer)
        masks = list({f for fs in finer.values() for f in fs})


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """Hierarchical index over the fingerprints of some buckets.

    ``levels[0]`` are the fingerprints in the order of bucket and Gray rank. A
    node of a higher level covers up to ``FANOUT`` neighbours of one bucket and
    has the bits that they share (``kept`` says which, ``values`` what they are).
    """

    def __init__(self, bucket: np.ndarray, values: np.ndarray):
        self.order = np.lexsort((_gray_rank(values), bucket))
        bucket, values = bucket[self.order], values[self.order]
        kept = np.full(len(values), ~np.uint64(0))
        self.levels = [(values, kept, None)]
        while True:
            new = np.r_[True, bucket[1:] != bucket[:-1]]
            if new.all():
                return
            place = np.arange(len(bucket)) - np.maximum.accumulate(np.where(new, np.arange(len(bucket)), 0))
            first = np.flatnonzero(place % FANOUT == 0)
            sizes = np.diff(np.r_[first, len(bucket)])
            same = kept & ~(values ^ np.repeat(values[first], sizes))
            bucket, values, kept = bucket[first], values[first], np.bitwise_and.reduceat(same, first)
            self.levels.append((values, kept, np.r_[first, first[-1] + sizes[-1]]))

    def close_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all pairs within a bucket that differ in at most ``distance`` bits."""
        roots = np.arange(len(self.levels[-1][0]))
        todo = [(len(self.levels) - 1, roots, roots)]
        while todo:
            level, a, b = todo.pop()
            if len(a) * FANOUT * FANOUT > STEP_PAIRS and len(a) > 1:
                half = len(a) // 2
                todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            if level:
                # Children of both nodes of each pair, every pair of children once.
                first = self.levels[level][2]
                wide = first[b + 1] - first[b]
                each = (first[a + 1] - first[a]) * wide
                pair = np.repeat(np.arange(len(a)), each)
                step = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
                a, b = first[a][pair] + step // wide[pair], first[b][pair] + step % wide[pair]
                once = a <= b if level > 1 else a < b
                a, b, level = a[once], b[once], level - 1
                values, kept, _ = self.levels[level]
                apart = np.bitwise_count((values[a] ^ values[b]) & kept[a] & kept[b])
                todo.append((level, a[apart <= distance], b[apart <= distance]))
            elif len(a) and a is not b:
                yield a, b


def _links(bucket: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For every linked fingerprint of a bucket, one that stands for all it reaches there."""
    _, bucket, sizes = np.unique(bucket, return_inverse=True, return_counts=True)
    several = sizes[bucket] > 1
    if not several.any():
        return values[:0], values[:0]
    bucket, values = bucket[several], values[several]
    index = GrayIndex(bucket, values)
    values = values[index.order]
    root = np.arange(len(values))
    for a, b in index.close_pairs(distance):
        while len(a):
            a, b = root[a], root[b]
            differ = a != b
            a, b = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
            np.minimum.at(root, b, a)
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Near-duplicate group of every document: ``key``, ``fingerprint``, ``component_id``.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits, and a group is what links connect; ``component_id`` is
    its smallest ``key``. Texts without words, NULL ones too, have fingerprint 0
    and are linked like others. Repeated rows are kept.
    """
    spark = docs.sparkSession
    marked = cut_lineage(fingerprints(docs, shingle_words, key, text))
    nodes = cut_lineage(marked.groupBy("fingerprint").agg(F.min(key).alias("least")))
    dealt = (_buckets(spark, nodes.select("fingerprint"), distance)
             .repartition("mask", "part").sortWithinPartitions("mask", "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, values in _whole_buckets(batches):
            a, b = _links(bucket, values, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    groups = connected_components(dealt.mapInArrow(run, "a long, b long"))
    groups = groups.withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    by_fingerprint = grouped.join(least, "group").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(key, "fingerprint", "component_id")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows in runs that end where a bucket ends: bucket number and fingerprint."""
    held: list[np.ndarray] = []
    rows = 0
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]))
        rows += batch.num_rows
        if rows < READ_ROWS:
            continue
        mask, part, values = np.concatenate(held, axis=1)
        new = np.flatnonzero((mask[1:] != mask[:-1]) | (part[1:] != part[:-1])) + 1
        if len(new):
            yield _numbered(mask[:new[-1]], part[:new[-1]]), values[:new[-1]].view(np.uint64)
            held = [np.stack([mask[new[-1]:], part[new[-1]:], values[new[-1]:]])]
            rows = held[0].shape[1]
    if rows:
        mask, part, values = np.concatenate(held, axis=1)
        yield _numbered(mask, part), values.view(np.uint64)


def _numbered(mask: np.ndarray, part: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])])
