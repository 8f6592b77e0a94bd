"""Corpus operators against brute force, round trips and the libraries they must equal.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seastate.llm import (
    batches, bpe, components, html_text, private_data, quality, simhash, token_counts, top_vectors,
    toxicity, warc,
)

ODD_TEXTS = [None, "", " ", "  \n\t ", "a", "<|endoftext|>x<|endoftext|>", "it's  ½ ² ՘'s 漢字 😀\x1c\x00", "z" * 3000,
             "word " * 40_000, "don't\r\n\r\n  stop", "word " * 3, "word " * 3]
DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(ODD_TEXTS)], DOCS).repartition(3)


def none(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_library_and_decodes_back(spark, docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text
    assert bpe.decode(bpe.encode(none(spark), vocabulary), vocabulary).count() == 0


def test_words_encode_as_in_the_library(vocabulary):
    rng = random.Random(1)
    parts = ["a", "th", "ing", " ", "'s", "1", "é", "漢", "😀", "\n", "aaaa", "_", "½", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    with open(vocabulary, "rb") as f:
        found = bpe.TextEncoder(f.read()).encode(texts)
    wanted = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [f.tolist() for f in found] == [w.ids for w in wanted]


def test_token_counts_equal_the_library(spark, docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for row in token_counts.count_tokens(docs, vocabulary).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())
    assert token_counts.count_tokens(none(spark), vocabulary).count() == 0


def plain_fingerprint(text):
    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 20)  # so that buckets must be dealt again
    rng = random.Random(2)
    texts = [None, "", "One", "one", "É a\x1cb c d"]
    for _ in range(25):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(150)]
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:-1]), " ".join(words[2:] + ["x"])]
    docs = spark.createDataFrame([(i + 7, t, "en") for i, t in enumerate(texts)], DOCS)
    prints = [plain_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r["doc_id"] - 7: r for r in simhash.near_duplicates(docs, 3, 3).collect()}
    assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i]["component_id"] - 7 for i in range(len(texts))] == group
    assert simhash.near_duplicates(none(spark), 3, 3).count() == 0


def test_index_finds_all_close_pairs_of_a_bucket():
    rng = np.random.default_rng(3)
    values = np.unique(np.concatenate([v ^ (np.uint64(1) << rng.integers(0, 64, 9, dtype=np.uint64))
                                       for v in rng.integers(0, 1 << 63, 80, dtype=np.uint64)]))
    bucket = rng.integers(0, 3, len(values))
    index = simhash.GrayIndex(bucket, values)
    found = [tuple(sorted((int(index.order[i]), int(index.order[j])))) for a, b in index.close_pairs(3) for i, j in zip(a, b)]
    close = np.bitwise_count(values[:, None] ^ values) <= 3
    wanted = {(i, j) for i, j in zip(*np.nonzero(close & (bucket[:, None] == bucket))) if i < j}
    assert len(found) == len(set(found)) and set(found) == wanted


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert len(found) == 63 and len({found[i] for i in range(61)}) == 1 and found[100] == found[101] != found[0]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_entities_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "@", ".", "b.c", "12", "7.8", " ", "-", "+1 (555) 123-4567", "4111 1111 1111 1111", "_", "é", "10.0.0.1", "0"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=12))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        keep = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda m: 14 <= len(digits(m)) <= 19 and private_data._luhn(digits(m)),
                "phone": lambda m: 10 <= len(digits(m)) <= 15}
        wanted = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if keep[k](m)]
        assert private_data.entities(text) == sorted(wanted, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_words_that_reveal_an_address_are_hidden(spark):
    texts = [f"note {'xyzwv'[i]}{'abcde'[i]}q from Zorblatt ann@example.org today" for i in range(5)]
    texts += ["nothing to see today"] * 40 + ["Zorblatt called", None, ""]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    words = private_data.revealing_words(docs)
    assert "zorblatt" in {r["word"] for r in words.collect()}
    assert "today" not in {r["word"] for r in words.collect()}
    spans = private_data.private_spans(F.col("text"), words)
    masked = {r[0]: r[1] for r in docs.select("doc_id", private_data.sanitised(F.col("text"), spans)).collect()}
    assert "ann@" not in masked[0] and "Zorblatt" not in masked[0] + masked[45] and masked[5] == texts[5]
    assert masked[47] == "" and not masked[46]
    assert masked == {r[0]: r[1] for r in docs.select("doc_id", private_data.masked(F.col("text"), words)).collect()}
    assert private_data.revealing_words(none(spark)).count() == 0


def revealed(spark, texts):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    return {r["word"]: r["share"] for r in private_data.revealing_words(docs).collect()}


def test_copies_do_not_hide_a_revealing_word(spark):
    texts = [f"{w} Zorblatt ann@example.org" for w in ("one", "two", "three")]
    others = [f"text number {i}" for i in range(200)]
    assert revealed(spark, texts + others)["zorblatt"] == 1
    assert revealed(spark, texts + texts[:1] * 500 + others)["zorblatt"] == 1
    assert "zorblatt" not in revealed(spark, texts[:2] + texts[:1] * 500 + others)


def test_a_fixed_line_in_different_texts_reveals_its_name(spark):
    signed = [f"text number {i}\nContact Jane Zorblatt: jane@example.org" for i in range(20)]
    assert revealed(spark, signed + [f"text number {i}" for i in range(200)])["zorblatt"] == 1


def test_words_anywhere_in_a_text_can_reveal_an_address(spark):
    far = " ".join(["word"] * 300)
    texts = [f"Zorblatt\n{far} {i}\nann@example.org\nSnarvel" for i in range(4)]
    found = revealed(spark, texts + [f"{far} and text number {i}" for i in range(200)])
    assert found == {"zorblatt": 1, "snarvel": 1}


def test_toxicity_learns_insults_and_weighs_clauses(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(40)]
        if i % 5 == 0:
            words[3], words[9] = "glorptic", "snarvel"
        rows.append((i, " ".join(words), "en"))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    tests = spark.createDataFrame([(0, "Such a glorptic snarvel.", ""), (1, "abcd efgh", ""), (2, None, "")], DOCS)
    score = {r[0]: r[1] for r in tests.select("doc_id", model.score(F.col("text"))).collect()}
    assert score[0] > 0.5 > score[1] and score[2] < 0.5
    weigh = toxicity.Grammar({}).weight
    assert weigh("you are an idiot") > weigh("an idiot") > weigh("he said you idiot") > weigh("kill time") == 0
    assert weigh("not an idiot") < weigh("an idiot") and weigh("i will kill you") > 0
    lone = [r[0] for r in spark.createDataFrame([("glorptic",), ("Abcd glorptic efgh. Dcba abcd.",)], "text string")
            .select(model.score(F.col("text"))).collect()]
    assert max(lone) < 0.5 < score[0]
    empty = toxicity.fit(none(spark), docs.select("doc_id", F.lit(1).alias("toxic")))
    assert none(spark).select(empty.score(F.col("text"))).count() == 0


def test_clause_patterns_say_what_the_transducers_accept():
    patterns = toxicity.Grammar(["snarv*"]).patterns
    assert patterns("You snarvel! He said: you are not an idiot; fine.") == ["insult target", "insult target negation"]
    assert patterns("She wrote idiot. Scum and trash.") == ["insult report", "insults"]
    assert patterns("I will kill you. We kill time, and you wait. Not you.") == ["threat target"]
    assert patterns("") == patterns("you said no") == []


def test_pattern_weights_follow_labels_and_keep_first_weights_of_rare_ones():
    weights, start = toxicity._pattern_weights(
        [([], 0, 900), (["insult"], 0, 50), (["insult"], 1, 5), (["insults"], 1, 100), (["threat target"], 1, 1)])
    assert start + weights["insult"] < 0 < start + weights["insults"]
    assert weights["threat target"] >= toxicity.first_weight("threat target")


def test_arrow_batches_are_bounded_by_bytes(spark):
    texts = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("x"), 5000).alias("text"))
    sizes = batches.keyed_text(texts, "id", "text").mapInArrow(
        lambda parts: (pa.RecordBatch.from_pydict({"bytes": [part.nbytes]}) for part in parts), "bytes long").collect()
    assert sum(r[0] for r in sizes) > 3000 * 5000 and max(r[0] for r in sizes) < 1.1 * batches.BATCH_BYTES


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(7)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) + "." * (i % 9 == 8) for i in range(90))
    junk = [lambda: "SPAM!! " * 60, lambda: "".join(f"{w}### " for w in prose().split()), lambda: "same " * 90]
    texts = [junk[i % 3]() if i % 4 == 0 else prose() for i in range(200)] + [None, "", "hi"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    found = {r[0]: r[1] for r in docs.select("doc_id", quality.fit(docs).score(F.col("text"))).collect()}
    assert all((found[i] < 0.5) == (i % 4 == 0) for i in range(200)) and found[200] == found[201] == 0
    assert none(spark).select(quality.fit(none(spark)).score(F.col("text"))).count() == 0


def test_page_layout():
    page = ("<html><head><title>t</title></head><body><p>Hello <b>wor</b>ld<br>next<p style='display:none'>no<ul><li>One"
            "<li>Two</ul><table><tr><th>A<th>Long<tr><td>value<td>b</table><script>x</p></script>end &amp; fin")
    assert html_text.visible_text(page) == "Hello world\nnext\n\n- One\n- Two\n\nA      Long\nvalue  b\n\nend & fin"
    assert html_text.visible_text("<div>" * 3000 + "deep") == "deep" and html_text.visible_text("") == ""


def test_pages_without_end_of_head_or_with_drawings_keep_their_text():
    text = html_text.visible_text
    assert text("<html><head><title>t</title><meta charset=utf-8>\n<p>Hello<p>you") == "Hello\n\nyou"
    assert text("<head><style>x</style> Hello <b>you</b>") == "Hello you"
    assert text("<head><title>t</title></head><body>Hello") == "Hello"
    assert text("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>tex</annotation></math> holds") == "so x=2 holds"
    assert text("a<svg><title>t</title><defs/><path d='M0'/><text>North</text><text>South</text></svg>b") == "a\nNorth\nSouth\nb"
    assert text("<div>a <svg width='1'/>b <svg><title/><defs><text>no</text></defs></svg>c</div>") == "a b c"


def test_archive_records_refer_to_their_source(spark):
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a:1>\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    rows = spark.createDataFrame([(head + body + b"\r\n\r\n",), (b"broken",), (None,), (b"",)], "record binary")
    found = {r["record_type"]: r for r in warc.derived_records(rows).collect()}
    assert set(found) == {"metadata", "conversion"} and found["conversion"]["block"] == "Hello"
    assert {r["refers_to"] for r in found.values()} == {"<urn:a:1>"}
    assert found["conversion"]["block_digest"] == warc.digest(b"Hello")


def test_top_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(400, 6)) * 40).astype(int)
    vectors[50:90] = vectors[0]  # copies, so that ties matter
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)], "vec_id long, vector array<long>")
    found = top_vectors.top_inner_products(rows, rows.where("vec_id % 50 = 0")).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    scores = vectors @ vectors.T
    wanted = {(q, n + 1): (i, int(scores[q, i])) for q in range(0, 400, 50)
              for n, i in enumerate(sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:5])}
    assert got == wanted
    assert top_vectors.top_inner_products(rows.limit(0), rows).count() == 0
    assert top_vectors.top_inner_products(rows.where("vec_id < 3"), rows.where("vec_id = 0")).count() == 2


def test_samples_of_huge_tables_are_not_empty(spark):
    keys = spark.range(100_000)
    share = lambda rows, wanted: keys.where(batches.sampled(F.col("id"), rows, wanted)).count()
    assert share(100, 100) == share(0, 1) == 100_000 and 900 < share(10**12, 10**10) < 1100
    limit = batches.sampled(F.col("id"), 50 * 10**9, 10_000)._jc.toString().split("<")[1]
    assert int("".join(filter(str.isdigit, limit))) > 10**11  # of 2^62 hashes
