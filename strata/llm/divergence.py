"""How the sources of a corpus differ from each other in the words they use.

Only terms in enough documents of their language count.  They are found by refining
prefixes: a pass over the texts counts the documents that hold each prefix, prefixes in
too few documents are discarded with all terms behind them, and the next pass extends
the rest, until only whole terms are left.  So a term that occurs once, as most do in a
large corpus, is dropped in the task that reads it and never counted by itself.

Tasks know the prefixes that are left from a bit map of a fixed greatest size.  It may
keep a few too many; the counts that follow are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.files import small_batches
from strata.session import checkpoint_root

#: Bytes of the first prefixes; each pass doubles them.
FIRST_LENGTH = 8
#: Shares of a term are whole parts of this.
UNIT = 10**9
#: Bits of the largest map of prefixes, and counters that a task holds at once.
MOST_BITS, HELD = 1 << 26, 400_000
#: Shares of terms in sources that are compared in one task.
CELLS = 1 << 20

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Small letters for large ones, a space for other ASCII; bytes of other characters stay.
_PLAIN = bytes(c if c >= 128 or c in _LETTERS else c + 32 if c + 32 in _LETTERS and 64 < c < 91 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters in UTF-8; only A-Z are lower-cased."""
    return text.translate(_PLAIN).split()


class BitMap:
    """A set of (language, prefix) pairs that may hold a few more than were put in."""

    def __init__(self, rows: DataFrame, prefix: str):
        """From the columns ``lang`` and ``prefix`` of ``rows``."""
        n = rows.count()
        self.size = min(MOST_BITS, max(1 << 10, 1 << (16 * n).bit_length()))
        bit = F.crc32(F.concat(F.col("lang").cast("binary"), prefix)) % self.size
        word = rows.select((bit / 64).cast("int").alias("at"), F.expr("1L").alias("one"), (bit % 64).cast("int").alias("bit"))
        words = word.groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
        self.words = np.zeros(self.size // 64, np.int64)
        self.words[words["at"].to_numpy()] = words["bits"].to_numpy()

    def held(self, lang: bytes, prefixes: list[bytes]) -> np.ndarray:
        seed = zlib.crc32(lang)
        bit = np.fromiter((zlib.crc32(p, seed) for p in prefixes), np.int64, len(prefixes)) % self.size
        return self.words[bit // 64] >> (bit % 64) & 1 == 1


def _counted(rows: DataFrame, groups: list[str], found: Callable[[bytes], object], known: BitMap | None, size: int | None) -> DataFrame:
    """How often ``found`` gives each item for a text, over the rows of each group.

    Left out are items whose first ``size`` bytes are not in ``known``.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)

        def ready() -> Iterator[pa.RecordBatch]:
            for group, items in counts.items():
                names, n = list(items), np.fromiter(items.values(), np.int64, len(items))
                if known:
                    left = known.held(group[0].encode(), [x[:size] for x in names])
                    names, n = [x for x, is_left in zip(names, left.tolist(), strict=True) if is_left], n[left]
                columns = [*(pa.repeat(pa.scalar(v, pa.string()), len(n)) for v in group), pa.array(names, pa.binary()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, [*groups, "prefix", "n"])
            counts.clear()

        for b in batches:
            for *group, text in zip(*(c.to_pylist() for c in b.columns), strict=True):
                counts[tuple(group)].update(found(text))
            if sum(map(len, counts.values())) > HELD:
                yield from ready()
        yield from ready()

    schema = ", ".join([*(f"{g} string" for g in groups), "prefix binary, n long"])
    parts = rows.select(*groups, "text").mapInArrow(counted, schema)
    return parts.groupBy(*groups, "prefix").agg(F.sum("n").alias("n"))


def kept_terms(rows: DataFrame, least: int) -> DataFrame:
    """(lang, prefix): the terms in ``least`` rows or more of their language.

    ``rows`` has ``lang`` and, as UTF-8 bytes, ``text``, both without nulls.
    """
    kept, known, done, size = None, None, 0, FIRST_LENGTH
    while True:
        # Shorter terms were settled in the pass before.
        level = _counted(rows, ["lang"], lambda text, done=done, size=size: {t[:size] for t in set(terms(text)) if len(t) >= done}, known, done)
        level = level.filter(F.col("n") >= least).select("lang", "prefix").checkpoint()
        whole, open_ = (level.filter(c) for c in (F.octet_length("prefix") < size, F.octet_length("prefix") == size))
        kept = whole if kept is None else kept.unionByName(whole)
        if open_.isEmpty():
            return kept
        known, done, size = BitMap(open_, "prefix"), size, 2 * size


def _share(count: Column, total: Column, kinds: Column) -> Column:
    """The share of a term, with one more occurrence of each, in parts of ``UNIT``."""
    parts = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", parts, (total + kinds).cast("decimal(20,0)")) + 1


def _gain(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compared(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """What each source's shares of some terms differ from each other's, summed up."""
    names = sources["source"].to_pylist()
    row_of = {s: i for i, s in enumerate(names)}
    term_of: dict[bytes, int] = {}
    column = [term_of.setdefault(t, len(term_of)) for t in shares["prefix"].to_pylist()]
    p = np.repeat(sources["none"].to_numpy()[:, None], max(1, len(term_of)), axis=1)
    p[[row_of[s] for s in shares["source"].to_pylist()], column] = shares["p"].to_numpy()
    sums = [((row - p) ** 2 // p).sum(axis=1) if term_of else np.zeros(len(p), np.int64) for row in p]
    n = len(names)
    return pa.table({"lang": pa.repeat(sources["lang"][0], n * n), "source": np.repeat(np.array(names, object), n),
                     "item": names * n, "value": np.concatenate(sums)})


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = 3, shown: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source in every language.

    A term's value is the square of the difference of its shares, by the other share.
    ``pair`` rows give the sum over all kept terms against each other source of the
    language; ``term`` rows give the ``shown`` terms that most exceed their share in the
    whole language.  Larger values come first, and equal ones by name.

    Terms in fewer than ``least`` rows of their language are left out.  Each row is a
    document, repeated or not.  Null texts, languages and sources count as empty ones, and
    other columns are left out.  A source without terms still gets its pairs.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    full = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = docs.select(full(lang).alias("lang"), full(source).alias("source"), full(text).cast("binary").alias("text"))
    kept = kept_terms(rows, least).checkpoint()
    counts = _counted(rows, ["lang", "source"], terms, BitMap(kept, "prefix"), None)
    counts = counts.join(kept, ["lang", "prefix"], "left_semi").checkpoint()

    kinds = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"))
    totals = (rows.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n"))
                  .unionByName(counts.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
                  .join(kinds, "lang", "left").fillna(0, ["kinds"]))
    langs = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources"))
    # Sources without terms are compared too, in a language that has none as well.
    totals = totals.join(langs, "lang").select(
        "*", F.ceil(F.greatest(F.lit(1), F.col("kinds") * F.col("sources")) / CELLS).cast("int").alias("blocks"),
        F.when(F.col("kinds") > 0, _share(F.lit(0), F.col("total"), F.greatest("kinds", F.lit(1)))).otherwise(1).alias("none")).checkpoint()
    shares = counts.join(totals, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("kinds")))

    block = F.pmod(F.xxhash64("prefix"), F.col("blocks")).cast("int")
    cells = shares.select("lang", block.alias("block"), "source", "prefix", "p")
    sources = totals.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "none")
    pairs = (cells.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
                  .applyInArrow(_compared, "lang string, source string, item string, value long")
                  .filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    usual = counts.groupBy("lang", "prefix").agg(F.sum("n").alias("lang_n"))
    above = (shares.join(usual, ["lang", "prefix"]).withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("kinds")))
                   .filter("p > q").select("lang", "source", F.col("prefix").cast("string").alias("item"), _gain(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    listed = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return listed(pairs, "pair").unionByName(listed(above, "term").filter(F.col("rank") <= shown))
