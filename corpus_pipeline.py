"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run`` writes what
a stage returns and hands it to the next.  All but the last return the columns of
``documents``.  ``source_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import contamination, pieces, queries, simhash, substrings
from strata.llm.vocabulary import load_vocabulary
from strata.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return queries.graded(spark, docs, source_dir, docs.columns).filter("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = simhash.near_duplicates(docs, "doc_id", "text")
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left empty go."""
    left = substrings.drop_repeats(docs, "doc_id", "text").filter("n_words > n_removed").select("doc_id", "text")
    # Spark cannot foresee the size of these texts and would broadcast them.
    return (docs.drop("text", "n_chars").join(left.hint("merge"), "doc_id")
                .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    found = contamination.contamination(docs, "doc_id", "text", items, "item_id", "text")
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The piece ids of every document."""
    encoded = pieces.encode(docs.select("doc_id", "text"), "text", load_vocabulary())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", drop_repeated_passages),
    ("contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` on."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
