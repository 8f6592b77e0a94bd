"""Find benchmark items inside documents, so that tests stay out of training data.

An item is short and a document may be long, so the measure is containment:
the share of the item's word shingles that the document holds. Items are
partitioned by size. A partition fixes how many of an item's smallest shingle
hashes form its MinHash signature: one more than an item of that size can miss
and still be contained. A document that contains an item therefore holds at
least one hash of its signature, whatever else it says, and the search loses
nothing. What it finds is verified by the exact shingles.

An item with fewer words than a shingle is one shingle of its own length: a
document contains it if it holds the whole word sequence.

Items travel to the tasks in blocks of bounded size, so documents are neither
shuffled nor compared with each other.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.batches import text_function
from seastate.storage import cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Bytes of item texts whose index a task holds at once.
BLOCK_BYTES = 4 << 20
#: Characters of a long text, and words of several texts, that are searched at once.
PIECE_CHARS, RUN_WORDS = 1 << 18, 1 << 16

_MATCHES = T.ArrayType(T.StructType([
    T.StructField("item", T.LongType()), T.StructField("containment", T.DoubleType())]))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Letters of scripts that put no space between words: Thai to Myanmar, Khmer, kana, Chinese characters.
_UNSPACED = ("\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
             "\U00020000-\U0003ffff")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")
_ASCII_WORD = re.compile("[0-9a-z]+")
_GAP = re.compile(rf"[\W_{_UNSPACED}]")
#: Soft hyphens and characters of no width, which may stand inside a word.
_UNSEEN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")


def word_runs(text: str, overlap: int = SHINGLE_WORDS - 1) -> Iterator[list[str]]:
    """Words of a text; those of a long one in pieces that share ``overlap`` words.

    Words are runs of letters and digits in lower case, and in scripts without
    spaces single letters. Letters that differ only in form count as the same.
    """
    word = _ASCII_WORD
    if not text.isascii():
        text, word = _UNSEEN.sub("", unicodedata.normalize("NFKC", text)), _WORD
    text, start, tail = text.lower(), 0, []
    while start < len(text):
        gap = _GAP.search(text, start + PIECE_CHARS)
        stop = gap.start() if gap else len(text)
        words = tail + word.findall(text, start, stop)
        yield words
        start, tail = stop, words[len(words) - overlap:] if len(words) > overlap else words


def shingles(words: list[str], size: int) -> set[str]:
    """Distinct runs of ``size`` words."""
    return {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, from the hashes of the words."""
    count = max(0, len(words) - size + 1)
    mixed = np.zeros(count, np.uint64)
    for at in range(size):
        mixed = (mixed ^ words[at:at + count]) * _FACTOR
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _hashes(words: list[str]) -> np.ndarray:
    """Hashes that hold within one process, which is where they are compared."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class ItemIndex:
    """Signatures of a block of items, and their shingles for the exact check."""

    def __init__(self, items: list[tuple[int, str]], size: int, containment: float):
        self.largest, self.containment = size, containment
        self.items = []
        partitions = defaultdict(list)
        signed = defaultdict(list)
        for item, text in items:
            words = [w for run in word_runs(text, 0) for w in run]
            if words:
                length = min(size, len(words))
                own = np.unique(shingle_hashes(_hashes(words), length))
                partitions[length, len(own).bit_length()].append((len(self.items), own))
                self.items.append((item, length, shingles(words, length)))
        for (length, bits), members in partitions.items():
            most = (1 << bits) - 1
            kept = most - math.ceil(containment * most - 1e-9) + 1
            signed[length] += [(h, place) for place, own in members for h in own[:kept]]
        self.signatures = {}
        for length, pairs in signed.items():
            pairs.sort()
            hashes = np.array([h for h, _ in pairs], np.uint64)
            seen = np.zeros(1 << 20, bool)  # by the first bits, to pass over most hashes
            seen[hashes >> np.uint64(44)] = True
            self.signatures[length] = hashes, np.array([p for _, p in pairs], np.int64), seen

    def _candidates(self, runs: list[tuple[int, list[str]]]) -> Iterator[tuple[int, int]]:
        """Texts with the items of whose signatures they hold a hash."""
        text = np.repeat([t for t, _ in runs], [len(w) for _, w in runs])
        words = _hashes([w for _, run in runs for w in run])
        for length, (signed, places, seen) in self.signatures.items():
            hashes = shingle_hashes(words, length)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(44)])
            maybe = maybe[text[maybe] == text[maybe + length - 1]]
            first, until = (np.searchsorted(signed, hashes[maybe], side) for side in ("left", "right"))
            for at in np.flatnonzero(first < until):
                for place in places[first[at]:until[at]].tolist():
                    yield int(text[maybe[at]]), place

    def search(self, texts: list[str]) -> list[list[tuple[int, float]]]:
        """For each text the items it contains, with the share of their shingles."""
        candidates, runs, size = defaultdict(set), [], 0
        for number, text in enumerate(texts):
            for words in word_runs(text, self.largest - 1):
                runs.append((number, words))
                size += len(words)
                if size >= RUN_WORDS:
                    for at, place in self._candidates(runs):
                        candidates[at].add(place)
                    runs, size = [], 0
        for at, place in self._candidates(runs) if runs else ():
            candidates[at].add(place)
        found: list[list[tuple[int, float]]] = [[] for _ in texts]
        for at, places in candidates.items():
            held = {place: set() for place in sorted(places)}
            lengths = {self.items[place][1] for place in places}
            for words in word_runs(texts[at], self.largest - 1):
                has = {length: shingles(words, length) for length in lengths}
                for place, own in held.items():
                    own |= self.items[place][2] & has[self.items[place][1]]
            for place, own in held.items():
                share = len(own) / len(self.items[place][2])
                if share >= self.containment:
                    found[at].append((self.items[place][0], share))
        return found


def item_searches(items: DataFrame, item_key: str = "item_id", item_text: str = "text", size: int = SHINGLE_WORDS,
                  containment: float = CONTAINMENT) -> Iterator[Callable[[Column], Column]]:
    """For each block of items a function that gives those a text contains, as ``item`` and ``containment``.

    An item with fewer than ``size`` words is contained where all its words
    stand in a row, so a one-word item is found wherever that word is. In scripts
    without spaces each letter is a word. An item without a word is never found,
    nor is a NULL one, and a NULL or empty text contains nothing. An item that is
    listed twice is found twice. Long texts are searched piece by piece.
    """
    spark = items.sparkSession
    narrow = items.select(F.col(item_key).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull())
    total = narrow.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = narrow.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block) if blocks > 1 else narrow
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows.collect()])
        yield text_function(lambda sent=sent: ItemIndex(sent.value, size, containment).search, _MATCHES)


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       **how) -> DataFrame:
    """One row for each document and item that it contains: ``key``, ``item_id``, ``containment``.

    Repeated documents are searched and reported each time.
    """
    found = None
    for search in item_searches(items, **how):
        part = docs.select(F.col(key), F.explode(search(F.col(text))).alias("found"))
        found = part if found is None else found.union(part)
    return found.select(key, F.col("found.item").alias("item_id"), "found.containment")


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **how) -> DataFrame:
    """The documents that contain none of the items, all columns unchanged.

    With several blocks of items the documents that passed one are stored before
    the next, so that no task holds more than one block's index.
    """
    for number, search in enumerate(item_searches(items, **how)):
        docs = (cut_lineage(docs) if number else docs).where(F.size(search(F.col(text))) == 0)
    return docs
