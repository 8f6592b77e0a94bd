"""Byte-level BPE vocabularies in the ``tokenizers`` JSON format."""

from __future__ import annotations

import functools
import json
import re
import unicodedata

#: How a byte-level vocabulary splits text into words before merging bytes.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                r"""|\s+(?!\S)|\s+""")
#: The same in terms of Python's own classes, which is twice as fast. It holds for
#: texts without the characters of ``unusual_characters``.
PLAIN_WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+"""
                      r"""|\s+(?!\S)|\s+""")


@functools.cache
def unusual_characters() -> re.Pattern:
    """Characters whose class may differ between Python and the ``tokenizers`` library:
    numbers that are no decimal digits, information separators, unassigned code points
    and all that lie beyond the basic plane."""
    odd = [c for c in range(0x10000)
           if unicodedata.category(chr(c)) in {"No", "Nl", "Cn"} or 0x1C <= c <= 0x1F]
    return re.compile(f"[{''.join(map(chr, odd))}\U00010000-\U0010ffff]")


def _byte_characters() -> dict[str, int]:
    """The printable character by which the JSON format writes each byte."""
    printable = [b for b in range(256)
                 if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, the merges that build them and the special tokens.

    ``pieces[id]`` is a token's bytes, ``ids`` the way back, ``merges`` lists
    (left id, right id, merged id) in the order in which they apply, and
    ``special`` maps each special string to its id.
    """

    def __init__(self, content: bytes):
        data = json.loads(content)
        to_byte = _byte_characters()
        if (data.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or data.get("normalizer"):
            raise ValueError("a byte-level vocabulary without a normalizer is needed")
        names = data["model"]["vocab"]
        self.ids = {bytes(to_byte[c] for c in name): i for name, i in names.items()
                    if all(c in to_byte for c in name)}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.pieces |= {i: name.encode() for name, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.merges = [(names[a], names[b], names[a + b]) for a, b in pairs]
