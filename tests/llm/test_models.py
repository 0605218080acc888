"""Language, quality and encoding, over small made-up rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import langid, pieces, quality
from strata.llm.lattice import Lattice, Pieces
from strata.llm.vocabulary import Vocabulary, load_vocabulary

PIECES = ["a", "b", "ab", "ba", "aba", " ", " a", "bb", "é"]


def splits(word):
    """Every way to cut a word into pieces or single characters."""
    for cuts in itertools.product([False, True], repeat=max(0, len(word) - 1)):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [word[a:z] for a, z in zip(at, at[1:])]
        if all(p in PIECES or len(p) == 1 for p in parts):
            yield parts


WORDS = ["a", "ab", "abab", " abba", "xabé", "bbbb", " a a", "zz"]


def test_forward_sums_all_segmentations():
    draw = np.random.default_rng(1)
    chances = draw.random((len(PIECES) + 1, 3))
    number = {p: i for i, p in enumerate(PIECES)}
    lattice = Lattice(Pieces(PIECES), WORDS)
    ways = [[np.prod([chances[number.get(p, len(PIECES))] for p in parts], axis=0) for parts in splits(w)] for w in WORDS]
    assert np.allclose(lattice.forward(chances)[lattice.last], [np.sum(w, axis=0) for w in ways])
    counts = np.zeros(len(PIECES) + 1)
    for word in WORDS:
        shares = [(np.prod([chances[number.get(p, len(PIECES)), 0] for p in parts]), parts) for parts in splits(word)]
        for share, parts in shares:
            for p in parts:
                counts[number.get(p, len(PIECES))] += share / sum(s for s, _ in shares)
    assert np.allclose(lattice.expected(chances[:, 0], np.ones((len(WORDS), 1)))[:, 0], counts)


def test_both_encoders_find_the_best_segmentation(spark):
    scores = np.random.default_rng(2).normal(-3, 1, len(PIECES))
    vocabulary = Vocabulary(PIECES, list(range(300, 300 + len(PIECES))), scores, 3)
    ids = {p: [i] for p, i in zip(PIECES, vocabulary.ids)}
    spelled = lambda p: ids.get(p) or [3 + b for b in p.encode()]
    value = dict(zip(PIECES, scores))
    best = {w: sum(map(spelled, max(splits(w), key=lambda parts: sum(value.get(p, vocabulary.unknown) for p in parts))), []) for w in WORDS}
    table = spark.createDataFrame([(w,) for w in [*WORDS, None, "", "ab"]], "word string")
    assert {r.word: r.ids for r in pieces.encode_words(table, vocabulary).collect()} == best
    encoder = pieces.Encoder(vocabulary, {})
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder([w for w in WORDS if " " not in w])] == [best[w] for w in WORDS if " " not in w]


def test_texts_come_back_when_decoded(spark):
    texts = [None, "", " ", "Hello  world\r\n\tagain ", "▁literal mark", "日本語 🎉 é", "\x00\x85 ", "word" * 60, "a b " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    vocabulary = load_vocabulary()
    encoded = pieces.encode(docs, "text", vocabulary, frequent=3)
    rows = pieces.decode(encoded, "ids", vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == texts and rows[0].ids is None and rows[1].ids == []
    assert pieces.encode(docs.limit(0), "text", vocabulary).count() == 0


def test_ids_without_text_add_none_and_wrong_ids_fail(spark):
    vocabulary = load_vocabulary()
    letter, byte = vocabulary.ids[vocabulary.pieces.index("a")], vocabulary.first_byte
    rows = spark.createDataFrame([(1, [letter, None, 1, letter]), (2, None), (3, []), (4, [byte + 0xC3, byte + 0xA9])], "n int, ids array<int>")
    decoded = pieces.decode(rows, "ids", vocabulary, "text").orderBy("n").collect()
    assert [r.text for r in decoded] == ["aa", None, "", "é"]
    for wrong in ([10**6], [byte + 0xC3]):
        with pytest.raises(Exception, match="Arrow"):
            pieces.decode(spark.createDataFrame([(wrong,)], "ids array<int>"), "ids", vocabulary).collect()


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_language_of_held_out_documents(spark, documents):
    vocabulary, out = load_vocabulary(), langid.held_out("doc_id")
    languages, chances = langid.learn(documents.filter(~out), "text", "lang", vocabulary)
    assert languages == ["de", "en", "es", "fr"] and np.allclose(chances[:-1].sum(axis=0), 1, atol=1e-3)
    found = langid.identify(documents, "doc_id", "text", languages, chances, vocabulary).join(documents.filter(out), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "½ ² ① \u0301")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in langid.identify(odd, "doc_id", "text", languages, chances, vocabulary).collect()} == {("und", 0.0)}
    nothing = langid.learn(documents.limit(0), "text", "lang", vocabulary)
    assert langid.identify(documents.limit(5), "doc_id", "text", *nothing, vocabulary).select("lang_pred").distinct().first()[0] == "und"


def test_words_keep_their_marks():
    assert langid._split("हिन्दी x²y e\u0301t\u00e9_3") == ["हिन्दी", "x", "y", "e\u0301t\u00e9"]


def made_up_documents():
    """Prose, shouting, and prose with one of two rude words, made up for the test."""
    draw = random.Random(4)
    words = ["river", "stone", "walks", "under", "the", "green", "bridge", "slowly", "home", "again"]
    for i in range(600):
        text = [draw.choice(words) for _ in range(40)]
        if i % 5 == 1:
            text = [f"{w.upper()}!!" for w in text]
        elif i % 5 == 2:
            text[draw.randrange(40)] = draw.choice(["blorgish", "snarfel"])
        yield i, " ".join(text), "src1" if i % 5 else "src2", "en", i % 5 not in (1, 2)


def test_quality_separates_unseen_documents(spark):
    rows = list(made_up_documents())
    docs = spark.createDataFrame([r[:4] for r in rows] + [(900, None, None, None), (901, " \n", "src1", "en")],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows[:400]] + [(500, None), (7777, True)], "doc_id long, good boolean")
    model = quality.train(docs, labels, "doc_id", "text", ["source", "lang"], "good")
    found = {r.doc_id: r.quality for r in quality.score(docs, "text", ["source", "lang"], model, ["doc_id", "source"]).collect()}
    right = [(found[r[0]] >= 0.5) == r[4] for r in rows[400:]]
    assert sum(right) / len(right) > 0.98 and found[900] == found[901] == 0


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", "a")], "doc_id long, text string, source string")
    for rows, least in (([], 0), ([(1, True)], 0)):
        labels = spark.createDataFrame(rows, "doc_id long, good boolean")
        model = quality.train(docs, labels, "doc_id", "text", ["source"], "good")
        assert quality.score(docs, "text", ["source"], model, ["doc_id"]).first().quality >= least


def test_all_unlabelled_documents_can_teach(spark):
    # Made up for the test: labels name only one bad word, but every bad document comes from one source.
    draw = random.Random(3)
    rows = []
    for i in range(1200):
        bad = i % 3 == 0
        sign = ("spam" if i < 300 else "scam") if bad else "fine"
        rows.append((i, " ".join(draw.choice("abcdefgh") * 3 for _ in range(12)) + " " + sign, "farm" if bad else "press", not bad))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows[:300]] + [(1, False)], "doc_id long, good boolean")
    model = quality.train(docs, labels, "doc_id", "text", ["source"], "good")
    found = quality.score(docs, "text", ["source"], model, ["doc_id"]).collect()
    assert all((r.quality >= 0.5) == rows[r.doc_id][3] for r in found)
