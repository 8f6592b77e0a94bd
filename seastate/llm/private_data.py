"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form. Other words can reveal them as
well: a word that hardly occurs without a certain address tells a reader whose
text it is. How much of an entity's information a word reveals is estimated
from the corpus: the pointwise mutual information of the two, as a share of
the entity's own information content. It is 1 if the word never occurs without
the entity. Words above a threshold are generalised, those above a higher one
removed.

Any word that shares several different texts with an entity is considered, so
copies of one text alone are no evidence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.batches import text_function
from seastate.storage import cut_lineage

KINDS = ("email", "ip", "card", "phone")
HINTS = ("hint", "reveal")
#: Different texts that an entity and a word must share.
LEAST_TEXTS = 3
#: Share of an entity's information from which a word is generalised or removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Words, entities or pairs that are sent to all tasks at once.
BLOCK_WORDS = 500_000
#: What stands in a sanitised text for each kind of span.
MASKS = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "hint": "[word]", "reveal": ""}

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))
_PAIRS = T.ArrayType(T.StructType([T.StructField("entity", T.StringType()), T.StructField("word", T.StringType())]))

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long runs of letters cost no more."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        begin = domain.end() if domain else at + 1
        if domain:
            yield start, begin
        at = text.find("@", begin)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data of known form, by start and kind."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _words_outside(text: str, spans: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """The words of a text that no span touches; ``spans`` are ordered by start."""
    taken = iter([*spans, ("", len(text) + 1, len(text) + 1)])
    _, start, end = next(taken)
    covered = 0
    for m in _WORD.finditer(text):
        while start < m.end():
            covered = max(covered, end)
            _, start, end = next(taken)
        if m.start() >= covered:
            yield m


def _terms(text: str) -> list[str]:
    """Distinct entities and words of a text, in lower case."""
    spans = entities(text)
    words = {m[0] for m in _words_outside(text, spans)} if spans else set(_WORD.findall(text))
    return list({w.lower() for w in words} | {text[start:end].lower() for _, start, end in spans})


def _pairs(text: str, reach: dict[str, float], common: dict[str, int]) -> list[tuple[str, str]]:
    """Entities of ``reach`` in a text, each with the words that are rare enough to reveal it."""
    spans = entities(text)
    found = {text[start:end].lower() for _, start, end in spans} & reach.keys()
    words = {m[0].lower() for m in _words_outside(text, spans)} if found else ()
    return [(e, w) for e in found for w in words if common.get(w, 0) <= reach[e]]


def _sent(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that goes to all tasks, unless it is large."""
    return F.broadcast(df) if df.count() <= BLOCK_WORDS else df


def _pairs_of(text: str, alone: DataFrame, words: DataFrame, total: int) -> Column:
    """Pairs of entity and word in a text whose share can reach the lowest threshold.

    A word in more than ``alone * (total / alone) ** (1 - GENERALISE)`` texts
    cannot, even if it is in all texts of the entity. The most frequent words
    are known to the tasks and left out; what passes is counted exactly later.
    """
    spark = alone.sparkSession
    most = lambda n: 1.000001 * n * (total / n) ** (1 - GENERALISE)
    frequent = words.where(F.col("texts") > most(LEAST_TEXTS)).orderBy(F.desc("texts")).limit(BLOCK_WORDS)
    common = spark.sparkContext.broadcast({r["word"]: r["texts"] for r in frequent.collect()})
    blocks = alone.count() // BLOCK_WORDS + 1
    found = []
    for block in range(blocks):
        rows = alone.where(F.pmod(F.xxhash64("entity"), F.lit(blocks)) == block).collect()
        reach = spark.sparkContext.broadcast({r["entity"]: most(r["alone"]) for r in rows})
        make = lambda reach=reach: lambda batch: [_pairs(t, reach.value, common.value) for t in batch]
        found.append(text_function(make, _PAIRS)(text))
    return F.concat(*found)


def revealing_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``share``: the words that reveal an entity, by the largest share.

    Every text of ``docs`` counts, for words, entities and pairs alike. NULL and
    empty texts hold nothing.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    total = max(2, texts.count())
    terms = text_function(lambda: lambda batch: list(map(_terms, batch)), T.ArrayType(T.StringType()))
    # A term with one hash is in copies of a single text.
    counts = cut_lineage(texts.select("hash", F.explode(terms("text")).alias("term")).groupBy("term")
                         .agg(F.count("*").alias("texts"), F.min("hash").alias("first"), F.max("hash").alias("last"))
                         .where((F.col("texts") >= LEAST_TEXTS) & (F.col("first") < F.col("last")))
                         .select("term", "texts"))
    is_entity = F.col("term").rlike("[@0-9]")  # every entity has such a character, and no word
    words = counts.where(~is_entity).withColumnRenamed("term", "word")
    alone = counts.where(is_entity & (F.col("texts") < total)).toDF("entity", "alone")
    pairs = texts.select("hash", F.explode(_pairs_of("text", alone, words, total)).alias("pair"))
    pairs = cut_lineage(pairs.groupBy("pair.entity", "pair.word", "hash").agg(F.count("*").alias("copies"))
                        .groupBy("entity", "word").agg(F.sum("copies").alias("together"), F.count("*").alias("different"))
                        .where(F.col("different") >= LEAST_TEXTS).drop("different"))
    given = F.col("together") / F.col("texts")
    content = F.log(F.lit(float(total)) / F.col("alone"))
    return (words.join(_sent(pairs), "word").join(_sent(alone), "entity")
            .groupBy("word").agg(F.max(1 + F.log(given) / content).alias("share"))
            .where(F.col("share") >= GENERALISE))


def _finder(words: DataFrame) -> Callable[[], Callable[[str], list[tuple[str, int, int]]]]:
    """Makes a function that finds all spans of a text, by start, then by kind.

    ``words`` go to the tasks in blocks of bounded size.
    """
    spark, words = words.sparkSession, cut_lineage(words)
    blocks = words.count() // BLOCK_WORDS + 1
    sent = [spark.sparkContext.broadcast(
        {r["word"]: "reveal" if r["share"] >= REMOVE else "hint"
         for r in words.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block).collect()}) for block in range(blocks)]
    order = {kind: place for place, kind in enumerate(KINDS + HINTS)}

    def make():
        hints = [s.value for s in sent if s.value]

        def find(text: str) -> list[tuple[str, int, int]]:
            found = entities(text)
            revealing = [(kind, *m.span()) for m in _words_outside(text, found) for block in hints
                         if (kind := block.get(m[0].lower()))] if hints else []
            return sorted(found + revealing, key=lambda s: (s[1], order[s[0]]))

        return find

    return make


def private_spans(text: Column, words: DataFrame) -> Column:
    """All spans to hide, as an array of ``kind``, ``start`` and ``end`` by start.

    Positions are code points, ``end`` is exclusive. ``words`` are those of
    ``revealing_words``. Words inside an entity are part of it. A NULL or empty
    text has no spans.
    """
    finder = _finder(words)
    return text_function(lambda: lambda texts, find=finder(): list(map(find, texts)), SPANS)(text)


def masked(text: Column, words: DataFrame) -> Column:
    """The text with all its ``private_spans`` masked, found and replaced in one step; NULL stays NULL."""
    finder = _finder(words)

    def make():
        find = finder()
        return lambda texts: [_masked(t, [{"kind": k, "start": a, "end": b} for k, a, b in find(t)]) for t in texts]

    return F.when(text.isNotNull(), text_function(make, T.StringType())(text))


def _masked(text: str, spans: list[dict]) -> str:
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], MASKS[span["kind"]]]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def sanitised(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The text with every span replaced by its mask; overlapping spans count as the first.

    A text without spans, NULL or not, stays as it is.
    """
    return pa.array((_masked(t.as_py(), s.as_py()) if s.is_valid and len(s) else t.as_py()
                     for t, s in zip(text, spans)), pa.string())
