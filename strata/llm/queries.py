"""The operators applied to whole landing tables; each returns its full result.

Every function takes (spark, source_dir), where source_dir holds the tables as
<table>.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (contamination, divergence, infill, kdtree, langid, neighbours, pagetext, pieces, quality, simhash,
                        substrings, topk, warc)
from strata.llm.files import small_batches
from strata.llm.vocabulary import load_vocabulary


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, by source, language
    and length.  A document weighs its UTF-8 bytes plus one; a null text has none."""
    docs = _table(spark, source_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.crc32("source").alias("s"), F.crc32("lang").alias("l"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    sharded = kdtree.kdtree_shards(rows, "doc_id", "size", [F.col("s") / 2**32, F.col("l") / 2**32, F.log2("size") / 32],
                                   target=max(1, total / 8))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: what its record says."""
    pages = _table(spark, source_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    archives = warc.write_archives(warc.with_originals(pages, "page_id", "payload"), "page_id", "url", "payload")
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return warc.read_archives(archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that an earlier
    document, or the document itself before, already holds."""
    docs = _table(spark, source_dir, "documents")
    return substrings.drop_repeats(docs, "doc_id", "text", span=20, texts=False).drop("text")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document are passages of benchmark items."""
    return contamination.contamination(_table(spark, source_dir, "documents"), "doc_id", "text",
                                       _table(spark, source_dir, "benchmark"), "item_id", "text")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector,
    over all others, with components rounded down to 1/1024."""
    vectors = _table(spark, source_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: _floor(x.cast("double") * 1024)).alias("whole"),
        (F.col("vec_id") % 100 == 0).alias("asks"))
    return topk.top_k(vectors, "vec_id", "whole", "asks")


def _floor(x: Column) -> Column:
    """Rounded down, as a double of any size."""
    near = F.rint(x)
    return F.when(near > x, near - 1).otherwise(near)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, vocabulary = _table(spark, source_dir, "documents"), load_vocabulary()
    held_out = langid.held_out("doc_id")
    languages, chances = langid.learn(docs.filter(~held_out), "text", "lang", vocabulary)
    found = langid.identify(docs, "doc_id", "text", languages, chances, vocabulary)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    docs, vocabulary = _table(spark, source_dir, "documents").select("doc_id", "text"), load_vocabulary()
    docs = docs.withColumn("hash", F.sha1("text"))
    decoded = pieces.decode(pieces.encode(docs, "text", vocabulary).drop("text"), "ids", vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          F.sha1("decoded").eqNullSafe(F.col("hash")).alias("restored"))


def graded(spark: SparkSession, docs: DataFrame, source_dir: str, returned: list[str]) -> DataFrame:
    """Columns of ``docs`` with quality scores and ``kept``; good documents are those
    labelled as of quality and not toxic."""
    labels = _table(spark, source_dir, "labels").withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))
    model = quality.train(docs, labels, "doc_id", "text", ["source", "lang"], "good")
    return quality.score(docs, "text", ["source", "lang"], model, returned).withColumn("kept", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good every document is, and whether it is good enough to keep."""
    return graded(spark, _table(spark, source_dir, "documents"), source_dir, ["doc_id"])


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pagetext.main_text(_table(spark, source_dir, "pages"), "page_id", "url", "html")


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of the result
    and of the text rebuilt from it."""
    rows = infill.fill_in_middle(_table(spark, source_dir, "documents"), "doc_id", "text")
    rows = infill.originals(rows.withColumn("output_sha256", F.sha2("output", 256)))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("output", 256).alias("restored_sha256"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ in their words: from each other, and by
    which terms from the whole language."""
    return divergence.divergence(_table(spark, source_dir, "documents"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the twenty vectors with the largest inner product for every twentieth vector,
    over all others."""
    vectors = _table(spark, source_dir, "embeddings").withColumn("asks", F.col("vec_id") % 20 == 0)
    return neighbours.nearest(vectors, "vec_id", "embedding", "asks")
