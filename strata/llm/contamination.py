"""Benchmark passages in training documents, found by winnowing.

Of every run of ``SPAN - GRAM + 1`` word grams the smallest hash is kept as a
fingerprint.  Two texts that share ``SPAN`` words in a row keep the same one there,
so no such passage is missed, while most grams are never joined.  Where a document
shares a fingerprint with a benchmark item, the windows around it are compared word
for word and merged into the passages that are hit.

Everything is DataFrame functions.  Texts are not shuffled while the fingerprints found in
documents, and the benchmark's, are few enough bytes to be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.files import written
from strata.session import checkpoint_root

SPAN, GRAM = 10, 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything that is not part of a word: ASCII other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The lower-case words of a text column; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN)
    return F.array_remove(parts, "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _places(n: Column) -> Column:
    """1 to ``n``; empty if that is below 1."""
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _grams(of: Column, span: int) -> Column:
    size = min(GRAM, span)
    return F.transform(_places(F.size(of) - (size - 1)), lambda i: F.xxhash64(F.slice(of, i, size)))


def fingerprints(of: Column, span: int) -> Column:
    """The smallest gram hash of each window of ``span`` words, each once."""
    grams = span - min(GRAM, span) + 1
    return _let(_let(of, lambda w: _grams(w, span)), lambda h: F.array_distinct(
        F.transform(_places(F.size(h) - (grams - 1)), lambda i: F.array_min(F.slice(h, i, grams)))))


def _passages(docs: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """(doc, at, stop, items) of each window of ``span`` words that items hold."""
    known = written(items.select(F.explode(fingerprints(F.col("words"), span)).alias("print")).distinct(), F.lit(16))
    texts = items.select("item", F.explode(F.transform(
        _places(F.size("words") - (span - 1)), lambda i: F.array_join(F.slice("words", i, span), " "))).alias("window"))
    texts = written(texts.groupBy("window").agg(F.collect_set("item").alias("items")),
                    F.octet_length("window") + F.octet_length(F.array_join("items", " ")))
    seeds = (docs.select("doc", F.explode(fingerprints(words("text"), span)).alias("print"))
                 .join(known, "print", "left_semi").groupBy("doc").agg(F.collect_set("print").alias("seeds")))
    seeds = written(seeds, 8 * F.size("seeds") + 32)
    grams = span - min(GRAM, span) + 1
    around = lambda w: _let(_grams(w, span), lambda h: F.filter(
        _places(F.size(h) - (grams - 1)), lambda i: F.arrays_overlap(F.slice(h, i, grams), F.col("seeds"))))
    windows = _let(words("text"), lambda w: F.transform(around(w), lambda i: F.struct(
        i.alias("at"), (i + span).alias("stop"), F.array_join(F.slice(w, i, span), " ").alias("window"))))
    return docs.join(seeds, "doc").select("doc", F.inline(windows)).join(texts, "window").drop("window")


def _covered(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda a, s: F.struct(F.greatest(a["end"], s["stop"]).alias("end"),
                                 (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["end"], s["at"]))).alias("n"))
    return F.aggregate(spans, start, step, lambda a: a["n"])


def contamination(docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``).

    A window is ``SPAN`` words in a row of an item, or all words of a shorter one.
    ``n_hit`` counts the document's words inside any occurrence of a window,
    ``items_sha256`` is of the ids of the items found, sorted as text and joined by
    commas.  Null and empty texts have no words and items without words no
    window.  Document ids are taken to be unique.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    items = (items.select(F.col(item_id).cast("string").alias("item"), words(item_text).alias("words"))
                  .filter(F.size("words") > 0).checkpoint())
    # One pass for long items, and one for each length below SPAN that occurs.
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SPAN))).distinct().collect()]
    passages = docs.sparkSession.createDataFrame([], f"doc {docs.dtypes[0][1]}, at int, stop int, items array<string>")
    for span in lengths:
        of = items.filter(F.size("words") >= SPAN if span == SPAN else F.size("words") == span)
        passages = passages.unionByName(_passages(docs, of, span))
    found = passages.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("at", "stop"))).alias("spans"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    found = found.select("doc", _covered(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"))
    counted = docs.select("doc", F.size(words("text")).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, "doc", "left").select(
        F.col("doc").alias(doc_id), "n_words", hit.alias("n_hit"), F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (hit > 0).alias("contaminated"))
