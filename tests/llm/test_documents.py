"""Operators on documents, against brute-force versions over small made-up rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from strata.llm import contamination, kdtree, simhash, substrings
from strata.llm.grayindex import GrayIndex, gray_rank

DOCS = "doc_id long, text string, size string"  # ``size`` clashes with names that operators use


def made_up_texts():
    """Texts with shared passages, copies, odd white space, nulls and one long text."""
    draw = random.Random(5)
    word = lambda: draw.choice(["alpha", "Beta", "gamma,", "ñu", "delta", "x"]) + str(draw.randrange(40))
    passage = [word() for _ in range(45)]
    texts = [None, "", "  \n ", "one", "Two words", " ".join(passage), "\t".join(passage[:20]), " ".join(passage[1:20])]
    for i in range(30):
        words = [word() for _ in range(draw.randrange(5, 80))]
        if i % 3 == 0:
            at = draw.randrange(len(words))
            words[at:at] = passage[draw.randrange(10) : draw.randrange(25, 46)]
        texts.append(("\n" if i % 2 else " ").join(words))
    texts += [texts[9], texts[9], " ".join(passage * 60)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s") for i, t in made_up_texts()], DOCS).repartition(3).cache()


def test_repeated_passages_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(substrings, "DOCUMENTS_PER_FILE", 5)
    seen, expected = set(), {}
    for i, text in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            key = tuple(words[at : at + 20])
            if key in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(key)
        kept = " ".join(w for w, out in zip(words, gone) if not out)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept.split())
    rows = substrings.drop_repeats(docs, "doc_id", "text").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.text.split()) for r in rows} == expected
    assert sum(v[1] for v in expected.values()) > 1000
    texts = dict(made_up_texts())
    assert all(r.text == (texts[r.doc_id] or "") for r in rows if not r.n_removed)


def test_long_texts_lie_in_smaller_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(substrings, "BYTES_PER_FILE", 32_000)
    monkeypatch.setattr(substrings, "DOCUMENTS_PER_FILE", 320)
    monkeypatch.setattr(substrings, "new_work_dir", lambda _, name: str(tmp_path / name))
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(1, passage), (2, f"x {passage}"), (3, f"{passage} {'tail ' * 200}"), (4, None), (5, "one")]
    found = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "doc_id", "text")
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 20, 3: 20 + 199, 4: 0, 5: 0}
    files = [pq.read_table(f)["doc"].to_pylist() for f in (tmp_path / "texts").glob("*.parquet")]
    assert sorted(files) == [[1, 2], [3], [4, 5]]


def test_long_words_that_differ_are_not_repeats(spark):
    # Made up for the test: two letters in an order for which polynomials modulo 2**64 are equal.
    turns = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = turns.translate({97: "b", 98: "a"})
    rows = [(i, " ".join([*map(str, range(19)), word])) for i, word in enumerate([turns, other, turns])]
    found = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert {r.doc_id: r.n_removed for r in found.collect()} == {0: 0, 1: 0, 2: 20}


def test_benchmark_passages_match_brute_force(spark, docs):
    texts = dict(made_up_texts())
    items = [(7, texts[5]), (11, texts[8]), (10, "Alpha1 beta2"), (3, "TWO, words!"), (5, None), (6, "?!"), (9, "not found " * 6)]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, text in items:
        of = words(text)
        for at in range(max(1, len(of) - 9) if of else 0):
            windows.setdefault(tuple(of[at : at + 10]), set()).add(str(item))
    expected = {}
    for i, text in texts.items():
        of, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(of) - size + 1):
                if tuple(of[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(of[at : at + size])]
        expected[i] = (len(of), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    result = contamination.contamination(docs, "doc_id", "text", spark.createDataFrame(items, "id int, words string"), "id", "words")
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == expected
    assert sum(v[4] for v in expected.values()) > 5


def brute_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    prints = {i: brute_fingerprint(t) for i, t in made_up_texts()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    rows = simhash.near_duplicates(docs, "doc_id", "text").collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_gray_index_finds_all_links():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 2**64, 400, np.uint64)
    near = prints[:200] ^ (np.uint64(1) << draw.integers(0, 64, 200, np.uint64))
    prints = np.concatenate((prints, near, near[:50] ^ np.uint64(3), prints[:9]))
    index = GrayIndex(prints)
    root = np.arange(len(index.prints))
    links = [np.flatnonzero(np.bitwise_count(index.prints ^ p) <= 2) for p in index.prints]
    for _ in range(10):
        root = np.array([root[x].min() for x in links])
    assert (index.groups(2) == root).all()
    order = np.argsort(gray_rank(np.arange(16, dtype=np.uint64)))
    assert set(np.bitwise_count(order[1:] ^ order[:-1])) == {1}


def test_shards_are_even_and_gapless(spark):
    # A third of the rows share one value in every dimension.
    rows = [(i, None if i % 50 == 0 else 1 + i % 90, 0.0 if i % 3 else i / 3000, None if i % 7 else float("nan")) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, size long, shard double, other double")
    result = kdtree.kdtree_shards(table, "id", "size", [table["shard"], table["other"]], target=sum(r[1] or 0 for r in rows) / 8)
    found = result.select("id", "size", result["shard"].alias("at"), "slot").collect()
    assert sorted(r.id for r in found) == list(range(3000))
    sizes = [sum(r["size"] or 0 for r in found if r["at"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 500
    for s in range(8):
        slots = sorted(r.slot for r in found if r["at"] == s)
        assert slots == list(range(len(slots)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "id int, words string")
    assert substrings.drop_repeats(none, "doc_id", "text").count() == 0
    assert contamination.contamination(none, "doc_id", "text", items, "id", "words").count() == 0
    assert simhash.near_duplicates(none, "doc_id", "text").count() == 0
    assert kdtree.kdtree_shards(none, "doc_id", "doc_id", [none["doc_id"]], target=10).count() == 0


def test_document_shards_query(spark, sf0001):
    from strata.llm.queries import document_shards

    rows = document_shards(spark, sf0001).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert {r.shard for r in rows} <= set(range(8))
