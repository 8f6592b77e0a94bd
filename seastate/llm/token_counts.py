"""Token counts of whole texts, for length limits and token budgets.

Only lengths leave the tasks. Texts go to the encoder in groups of about equal
bytes; a long text is cut into pieces where no token can cross the cut, so a
single long document neither fills the memory of a task nor delays a group.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from seastate.llm.batches import keyed_text, read_file, slices
from seastate.llm.vocabulary import WORD_PATTERN, Vocabulary, unusual_characters

#: Characters of a piece of a long text, at least.
PIECE_CHARACTERS = 64 << 10
#: Characters of one word from which the ``tokenizers`` library is the faster one.
LONG_WORD = regex.compile(r"\S{2000}")
#: White space behind a character that is none: a word always starts here.
SAFE_CUT = regex.compile(r"(?<=\S)\s")


def pieces(text: str, size: int = PIECE_CHARACTERS) -> Iterator[str]:
    """Cut a text where words start anyway, so that counts of the pieces add up.

    A piece has ``size`` characters and what follows up to the next white space.
    """
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Counter:
    """Counts tokens with ``tiktoken``, or ``tokenizers`` where the two could differ."""

    def __init__(self, content: bytes):
        vocabulary = Vocabulary(content)
        self.fast = tiktoken.Encoding("counts", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary.ids,
                                      special_tokens=vocabulary.special)
        self.exact = Tokenizer.from_str(content.decode())
        self.unusual = unusual_characters().search

    def counts(self, texts: list[str]) -> list[int]:
        odd = [i for i, t in enumerate(texts) if self.unusual(t) or LONG_WORD.search(t)]
        found = dict(zip(odd, map(len, self.exact.encode_batch_fast(
            [texts[i] for i in odd], add_special_tokens=False))))
        plain = [t for i, t in enumerate(texts) if i not in found]
        rest = iter(self.fast.encode_batch(plain, num_threads=1, allowed_special="all"))
        return [found[i] if i in found else len(next(rest)) for i in range(len(texts))]


@functools.lru_cache(maxsize=1)
def _worker_counter(content: bytes) -> Counter:
    return Counter(content)


def count_tokens(docs: DataFrame, vocabulary_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Length of every whole text: ``key``, ``n_bytes`` (UTF-8), ``n_tokens``.

    Counts equal those of the ``tokenizers`` library without added special
    tokens; a special string inside a text is one token. A NULL or empty text
    has no tokens. Repeated rows are kept; other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary_path))
    narrow = keyed_text(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(vocabulary.value)
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            cut = [list(pieces(t)) for t in texts]
            counts = np.array(counter.counts([p for c in cut for p in c]), np.int64)
            first = np.cumsum([0, *map(len, cut[:-1])])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pc.binary_length(part.column(1)).cast(pa.int64()),
                 pa.array(np.add.reduceat(counts, first))], [key, "n_bytes", "n_tokens"])

    return narrow.mapInArrow(run, T.StructType([
        narrow.schema[key], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]))
