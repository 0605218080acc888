"""Texts cut to fill in the middle, the words of sources, and nearest neighbours."""

import hashlib
import random

import numpy as np
import pytest

from strata.llm import divergence, infill, neighbours, queries, queries_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark

CASES = [(queries.infilled_documents, queries_sql.INFILLED_DOCUMENTS_SQL),
         (queries.source_divergence, queries_sql.SOURCE_DIVERGENCE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_jobs_match_sql(spark, request, job, sql, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), source, sql)


def test_segments_are_exchanged_and_restored(monkeypatch):
    monkeypatch.setattr(infill, "SCANNED", 5)
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice("<>PSMaé漢😀") for _ in range(draw.randrange(1, 14)))
        if any(s in text for s in ("<P>", "<S>", "<M>")):
            continue
        a, b = sorted(draw.randrange(len(text) + 1) for _ in range(2))
        p, m, s = text[:a], text[a:b], text[b:]
        for form, expected in (("psm", f"<P>{p}<S>{s}<M>{m}"), ("spm", f"<S>{s}<P>{p}<M>{m}")):
            output = infill.rearrange(text.encode(), form, a, b - a)
            assert output.decode() == expected
            assert infill.restore(bytes(output), form).decode() == text


def test_fill_in_middle_of_odd_rows(spark):
    texts = [None, "", "x", "has <S> inside", "é漢😀" * 5, "long " * 300_000, "same", "same"]
    rows = [(i if i < 7 else 6, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "key long, text string, form string")
    done = infill.fill_in_middle(table, "key", "text", plain=0)
    found = done.select("doc_id", "n", "form", "output").collect()
    assert sorted((r.doc_id, r.n) for r in found) == sorted((k, len(t or "")) for k, t, _ in rows)
    assert {r.doc_id for r in found if r.form == "plain"} == {0, 1, 3}
    assert len({r.output for r in found if r.doc_id == 6}) == 1
    back = {r.doc_id: r.output for r in infill.originals(done).collect()}
    assert back == {k: t or "" for k, t, _ in rows}
    assert infill.fill_in_middle(table.limit(0), "key", "text").count() == 0


def made_up_sources():
    """Texts in two languages: frequent and rare words, some very long and alike."""
    draw, long = random.Random(4), "donau" * 30
    words = ["Alpha", "beta", "ÄÖ", "x", "gammadelta", long, long + "a", long + "b", *(f"rare{chr(97 + i)}{chr(105 - i)}" for i in range(9))]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "b", "b", None, "ü"]), " 1,".join(draw.choices(words[: draw.randrange(1, 18)], k=draw.randrange(30)))) for _ in range(70)]
    return [*rows, ("xx", "only", "few words"), ("xx", "other", None), ("xx", "", ""), ("yy", "alone", "one one one")]


@pytest.mark.parametrize("held,cells", [(400_000, 1 << 20), (3, 5)])
def test_divergence_of_odd_rows(spark, tmp_path, monkeypatch, held, cells):
    monkeypatch.setattr(divergence, "HELD", held)
    monkeypatch.setattr(divergence, "CELLS", cells)
    table = spark.createDataFrame([(*r, 1) for r in made_up_sources()], "lang string, source string, text string, value int")
    table.coalesce(1).write.parquet(str(tmp_path / "made"))
    con = duck(str(tmp_path))
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/made/*.parquet'")
    expected = sorted(con.sql(queries_sql.SOURCE_DIVERGENCE_SQL).fetchall())
    assert sorted(rows_of_spark(divergence.divergence(table))) == expected
    assert any("donau" in r[3] for r in expected) and ("xx", "", "pair", "only", 0, 1) in expected
    assert divergence.divergence(table.limit(0)).count() == 0


def brute_neighbours(ids, vectors, k):
    found = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors[i] * vectors).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def test_neighbours_reach_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 60)
    monkeypatch.setattr(neighbours, "LIST_ROWS", 100)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 1500)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 40))
    vectors = centres[draw.integers(0, 12, 4000)] + draw.normal(size=(4000, 40))
    vectors[draw.integers(0, 4000, 30)] *= 5  # a few much longer ones
    vectors[1000:2300] = vectors[7]  # a third of all rows alike
    ids = draw.permutation(4000) * 3
    table = spark.createDataFrame([(int(i), v.tolist(), int(i) % 20 == 0) for i, v in zip(ids, vectors)], "id long, rank array<double>, ask boolean")
    found = {}
    for r in neighbours.nearest(table, "id", "rank", "ask", 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    expected = brute_neighbours(ids, vectors, 10)
    assert found.keys() == expected.keys() and all(sorted(f) == list(range(1, 11)) for f in found.values())
    hits = sum(len({x[0] for x in f.values()} & {x[0] for x in expected[q]}) for q, f in found.items())
    assert hits >= 0.95 * sum(map(len, expected.values()))
    # Ties among copies go to the smaller ids.
    alike = next(int(i) for i in ids[1000:2300] if i % 20 == 0)
    assert [found[alike][r][0] for r in range(1, 11)] == [e[0] for e in expected[alike]]


def test_neighbours_of_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (20, None), (40, [0.0, 0.0]), (60, [1.0, None]), (80, [float("nan"), 1.0]), (1, [1.0]), (2, [-1.0, 5.0]), (2, [-1.0, 5.0]), (100, [float("inf")]), (3, [])]
    table = spark.createDataFrame([(*r, r[0] % 20 == 0) for r in rows], "vec_id long, v array<float>, ask boolean")
    found = neighbours.nearest(table, "vec_id", "v", "ask").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 9.0), (0, 2, 2, 9.0), (0, 3, 1, 1.0)]
    assert neighbours.nearest(table.limit(0), "vec_id", "v", "ask").count() == 0
    assert neighbours.nearest(table.filter("vec_id = 0"), "vec_id", "v", "ask").count() == 0


def test_restored_digest_is_that_of_the_text(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = queries.infilled_documents(spark, sf0001).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
