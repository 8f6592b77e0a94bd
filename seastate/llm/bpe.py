"""Byte-pair encoding of whole texts, and the way back.

Words repeat far more often than texts do, so a task encodes each distinct
word once. The words that are new to it are walked in sorted order, which is the
depth-first order of their trie: what a word shares with the one before it is
a path already walked, and its states are kept.

The state of a trie node is the last token of the encoding of the prefix that
ends there. It is the only vocabulary token that is a suffix of the prefix and
that the merges leave apart from the last token of what stands before it, so a
node needs no more than the states above it. Following the states back from a
word's end gives its tokens.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from seastate.llm.batches import keyed_text, read_file, slices
from seastate.llm.vocabulary import PLAIN_WORD_PATTERN, Vocabulary, unusual_characters

#: Distinct words and token pairs a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
REMEMBERED_PAIRS = 300_000
#: Rows of token ids that are decoded at once.
DECODED_ROWS = 512


class TrieEncoder:
    """Encodes words by walking their trie; see the module's description."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = vocabulary.ids
        self.lengths = {i: len(piece) for piece, i in self.ids.items()}
        # What the end of a prefix can still grow into, found as it is needed.
        self.starts = [b"", *{piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}]
        self.start_of = {start: place for place, start in enumerate(self.starts)}
        self.steps: dict[int, int] = {}
        self.suffixes: dict[int, list[tuple[int, int]]] = {}
        size = max(vocabulary.pieces) + 1
        self.born = [-1] * size
        self.halves = [(0, 0)] * size
        self.merged_at = {}
        for order, (left, right, whole) in enumerate(vocabulary.merges):
            self.born[whole], self.halves[whole] = order, (left, right)
            self.merged_at[left, right] = order
        self.apart: dict[int, bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens.

        Undoes the merges of both, latest first, and looks at the pair that
        faces each other: it must not merge before one of them is used up.
        """
        born, merged_at = self.born, self.merged_at
        used_up = len(merged_at)
        while merged_at.get((left, right), used_up) >= used_up:
            if born[left] > born[right]:
                used_up, left = born[left], self.halves[left][1]
            elif born[right] >= 0:
                # Of equal merges the left one comes first.
                used_up, right = born[right] + 1, self.halves[right][0]
            else:
                return True
        return False

    def step(self, start: int, byte: int) -> int:
        """The longest start of a token at the end of a prefix, one byte further on."""
        longest = self.starts[start] + bytes([byte])
        while longest not in self.start_of:
            longest = longest[1:]
        found = self.steps[start << 8 | byte] = self.start_of[longest]
        if found not in self.suffixes:
            self.suffixes[found] = [(len(longest) - cut, self.ids[longest[cut:]])
                                    for cut in range(len(longest)) if longest[cut:] in self.ids]
        return found

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its token ids, in sorted order."""
        steps, suffixes, apart, lengths = self.steps, self.suffixes, self.apart, self.lengths
        last, states, before = [-1], [0], b""
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], states[shared + 1:]
            state = states[-1]
            for end in range(shared + 1, len(word) + 1):
                byte = word[end - 1]
                state = steps.get(state << 8 | byte) or self.step(state, byte)
                for length, token in suffixes[state]:
                    if length == end:
                        break
                    pair = last[end - length] << 32 | token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stay_apart(last[end - length], token)
                    if fits:
                        break
                last.append(token)
                states.append(state)
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= lengths[last[end]]
            yield word, tokens[::-1]
            before = word
        if len(apart) > REMEMBERED_PAIRS:
            apart.clear()


class TextEncoder:
    """Encodes whole texts, remembering the words it has seen."""

    def __init__(self, content: bytes):
        vocabulary = Vocabulary(content)
        self.trie = TrieEncoder(vocabulary)
        self.find_words = re.compile(PLAIN_WORD_PATTERN).findall
        self.unusual = unusual_characters().search
        self.content = content
        self.known = {name: np.int32(i).tobytes() for name, i in vocabulary.special.items()}
        self.special = dict(self.known)
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(names)})").split if names else lambda text: [text]

    @functools.cached_property
    def library(self) -> Tokenizer:
        """The ``tokenizers`` library, for texts with characters that it may class differently."""
        return Tokenizer.from_str(self.content.decode())

    def words(self, text: str) -> list[str]:
        """The words of a text, special strings being words of their own."""
        found = []
        for part in self.cut(text) if any(s in text for s in self.special) else [text]:
            if part in self.special:
                found.append(part)
            elif self.unusual(part):
                spans = self.library.pre_tokenizer.pre_tokenize_str(part)
                found += [part[start:end] for _, (start, end) in spans]
            else:
                found += self.find_words(part)
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.special)
        known = self.known
        new = set().union(*split).difference(known)
        for word, tokens in self.trie.encode(map(str.encode, new)):
            known[word.decode()] = np.array(tokens, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
                for words in split]


def encode(docs: DataFrame, vocabulary_path: str, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key``, ``token_ids``.

    Ids equal those of the ``tokenizers`` library without added special
    tokens; a special string inside a text is one token. A NULL or empty text
    has no tokens. Repeated rows are kept; other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary_path))
    narrow = keyed_text(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary.value)
        for part in slices(batches):
            ids = encoder.encode(part.column(1).to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, values)], [key, "token_ids"])

    schema = T.StructType([narrow.schema[key], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return narrow.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary_path: str, key: str = "doc_id",
           token_ids: str = "token_ids") -> DataFrame:
    """Texts of token ids: ``key``, ``token_ids``, ``text``.

    Special tokens are written out. Bytes that are no UTF-8, which only ids cut
    out of a text can give, become replacement characters. NULL ids count as none.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_file(vocabulary_path))
    narrow = encoded.select(key, token_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Vocabulary(vocabulary.value).pieces
        piece = [pieces.get(i, b"") for i in range(max(pieces) + 1)].__getitem__
        for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, b.num_rows, DECODED_ROWS)):
            texts = pa.array((b"".join(map(piece, ids.values.to_numpy().tolist() if ids.is_valid else ()))
                              .decode("utf-8", "replace") for ids in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [key, token_ids, "text"])

    return narrow.mapInArrow(run, T.StructType([*narrow.schema, T.StructField("text", T.StringType())]))
