"""Benchmark items inside documents, against a plain search. All texts are made up for the tests."""

import random
import re
import resource

import pytest

from seastate.llm import contamination

DOCS = "doc_id long, text string, lang string"
ITEMS = "item_id long, text string"


def search(spark, texts, items, **how):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    table = spark.createDataFrame(items, ITEMS)
    found = contamination.find_contamination(docs, table, **how)
    left = contamination.without_contaminated(docs, table, **how)
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert {r["doc_id"] for r in left.collect()} == set(range(len(texts))) - {d for d, _ in pairs}
    assert left.columns == docs.columns
    return pairs


def plain_search(texts, items):
    words = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    grams = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
    found = set()
    for item, text in items:
        size = min(5, len(words(text)))
        own = grams(words(text), size) if size else set()
        found |= {(d, item) for d, t in enumerate(texts) if own and len(own & grams(words(t), size)) >= 0.8 * len(own)}
    return found


@pytest.mark.parametrize("block", [4 << 20, 300])  # with 300 bytes there are several blocks of items
def test_search_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcd", k=3))
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 9, 14, 40])))) for i in range(40)]
    texts = [None, "", "..."]
    for _ in range(120):
        own = items[rng.randrange(40)][1].split()
        for _ in range(rng.randrange(3)):
            own[rng.randrange(len(own))] = word()
        texts.append(", ".join([word().upper() for _ in range(rng.randrange(30))] + own + [word()]))
    items += [(90, None), (91, ""), (92, "?!")]
    wanted = plain_search(texts, items)
    assert len(wanted) > 60 and search(spark, texts, items) == wanted


def test_short_and_long_items_in_long_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [[word() for _ in range(n)] for n in (5, 14, 40, 90, 3)]
    filler = [word() for _ in range(5000)]
    texts = [" ".join(filler[:2000] + item + filler[2000:]) for item in items]
    texts += [" ".join(items[2]).upper().replace(" ", ",  "), " ".join(items[3][:80]), " ".join(items[3][:60]),
              " ".join(items[4][:2])]
    table = [(i, " ".join(t)) for i, t in enumerate(items)]
    assert search(spark, texts, table) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 2), (6, 3)}
    docs = spark.createDataFrame([(1, "a", "")], DOCS)
    assert contamination.find_contamination(docs, spark.createDataFrame([], ITEMS)).count() == 0


def test_copies_with_other_punctuation_are_found(spark):
    items = [(1, "\"What's the well-known height of a wave?\" she asked"), (2, "Größe über dem Café am See"), (3, "too short")]
    texts = ["So: “What’s the well–known height of a wave?” she asked.",
             "Die Größe über dem Café am See", "Die Größe üb­er dem Caﬁ am See",
             "Far TOO—short!"]
    assert search(spark, texts, items) == {(0, 1), (1, 2), (3, 3)}


def test_scripts_without_spaces(spark):
    items = [(1, "海浪的高度是多少米"), (2, "波の高さは何メートルですか"), (3, "短い")]
    texts = ["问题：海浪的高度是多少米？请回答", "次の波の高さは何メートルですかと聞く", "海浪 too short 短い", "い短"]
    assert search(spark, texts, items) == {(0, 1), (1, 2), (2, 3)}


def test_an_item_across_the_pieces_of_a_very_long_text():
    index = contamination.ItemIndex([(7, "one two three four five six seven")], 5, 0.8)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    for shift in range(0, 40, 7):
        text = "x" * shift + " " + "filler " * (contamination.PIECE_CHARS // 7 - 3) + "one two three four five six seven" + " more" * 2000
        assert index.search([text, "one two"]) == [[(7, 1.0)], []]
    assert index.search(["some words of a text " * 1_000_000 + "one two three four five six seven"]) == [[(7, 1.0)]]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 200_000  # KB, for a text of 21 MB
