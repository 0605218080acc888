"""Near-duplicate groups of documents by SimHash fingerprints.

Documents with equal fingerprints collapse into one row first, so a group of
copies costs one fingerprint.  Two fingerprints that differ in few bits agree
in one of ``limit + 1`` bit bands at least; each band's rows are dealt out by its
bits, and each task links its own through a hierarchical index in Gray order.
A task passes on its groups' members, not their pairs, and groups that share a
member then grow together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grayindex import GrayIndex
from strata.operators.graph import connected_components
from strata.session import checkpoint_root

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles whose bits are counted together.
SHINGLES = 1 << 16


def fingerprint(text: str | None, size: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if over half of the shingles' XXH64 values (seed 42) have it.
    Fewer than ``size`` words are one shingle; a text without words gives 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[size - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:z], 42) for a, z in zip(starts.tolist(), last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES):
        ones += np.unpackbits(hashes[at : at + SHINGLES].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, size: int = 3) -> DataFrame:
    """(doc, print) of every document."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([fingerprint(t.as_py(), size) for t in b.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), prints], ["doc", "print"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(mapped, "doc long, print long")


def _linked(limit: int) -> object:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        for band in range(limit + 1):
            prints = [p[k == band] for k, p in table]
            if not sum(map(len, prints)):
                continue
            index = GrayIndex(np.concatenate(prints).view(np.uint64))
            root = index.groups(limit)
            grouped = np.bincount(root, minlength=len(root))[root] > 1
            prints = index.prints.view(np.int64)
            yield pa.RecordBatch.from_pydict({"print": prints[grouped], "band": np.full(grouped.sum(), band, np.int32),
                                              "root": prints[root[grouped]]})

    return link


def near_duplicates(docs: DataFrame, doc_id: str, text: str, size: int = 3, limit: int = 2) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every document.

    Documents are linked when their fingerprints differ in ``limit`` bits or
    fewer; a component is named by its smallest document id.  Null and empty texts
    have fingerprint zero and are linked like any other.
    """
    checkpoint_root(docs.sparkSession)
    slim = fingerprints(docs, doc_id, text, size).checkpoint()
    distinct = slim.groupBy("print").agg(F.min("doc").alias("first")).checkpoint()
    cuts = [64 * i // (limit + 1) for i in range(limit + 2)]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (z - a)) - 1)).alias("key"))
                      for i, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))])
    dealt = distinct.select("print", F.inline(bands)).repartition("band", "key").select("band", "print")
    members = dealt.mapInArrow(_linked(limit), "print long, band int, root long")
    grown = connected_components(members.select("print", F.struct("band", "root").alias("local")), "print", "local")
    named = distinct.join(grown, "print", "left").withColumn("component", F.coalesce("component", "print")).checkpoint()
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(firsts, "component").select("print", "component_id").checkpoint()
    return slim.join(found, "print").select(F.col("doc").alias(doc_id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                                            "component_id")
