"""SentencePiece encoding and decoding with a relational lattice.

``encode_words`` segments a table of words with Spark alone: it explodes each
word's substrings, joins them to the piece table, groups the edges by word and folds
them with ``aggregate`` into the best segmentation.

``encode`` counts the words of all texts, segments the most frequent ones that way
and sends them to every task as a table of bounded size.  A task segments any other
word it meets itself, with the same scores and the same rule for ties, so no word
is left out and texts never have to be taken apart and put together by a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.files import small_batches
from strata.llm.langid import _slices
from strata.llm.lattice import Lattice, Pieces
from strata.llm.vocabulary import Vocabulary

#: A word or some signs, with the space before, or a white space; longer ones are cut.
UNIT = re.compile(r" ?\w{1,40}| ?[^\w\s]{1,40}|\s")
#: Words in the table that every task gets, and words a task remembers besides.
FREQUENT, REMEMBERED, TOGETHER = 100_000, 100_000, 16_384
#: Tasks that segment the words of that table.
WORD_TASKS = 48


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, ids) of every non-empty ``word``: the segmentation with the highest
    sum of scores, of equal ones that with the longest last piece.

    Characters without a piece are spelled in bytes.  Null and empty words are left out.
    """
    spark = words.sparkSession
    table = spark.createDataFrame(list(zip(vocabulary.pieces, vocabulary.ids, vocabulary.scores.tolist(), strict=True)),
                                  "piece string, id int, score double")
    longest = max(map(len, vocabulary.pieces))
    size = F.length("word")
    edges = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), size - at + 1)),
        lambda n: F.struct(at.alias("at"), (at + n).alias("to"), F.substring(F.col("word"), at, n).alias("piece")))))
    digits = F.hex(F.encode("piece", "UTF-8"))
    spelled = F.transform(F.sequence(F.lit(0), (F.length(digits) / 2 - 1).cast("int")), lambda i: (
        F.conv(F.substring(digits, i * 2 + 1, F.lit(2)), 16, 10).cast("int") + vocabulary.first_byte))
    # The vocabulary's size is fixed, so it is safe to broadcast.
    fit = (words.select("word").filter(size > 0).distinct().select("word", F.inline(edges))
                .join(F.broadcast(table), "piece", "left").filter(F.col("id").isNotNull() | (F.col("to") - F.col("at") == 1))
                .select("word", "to", F.struct("at", F.coalesce("score", F.lit(vocabulary.unknown)).alias("score"),
                                               F.when(F.col("id").isNotNull(), F.array("id")).otherwise(spelled).alias("ids")).alias("edge")))
    places = (fit.groupBy("word", "to").agg(F.collect_list("edge").alias("edges"))
                 .groupBy("word").agg(F.array_sort(F.collect_list(F.struct("to", "edges"))).alias("places")))
    # One entry for each place so far: its best score, minus where the last piece began, and the ids.
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("back"), F.array().cast("array<int>").alias("ids")))
    step = lambda best, place: F.concat(best, F.array(F.array_max(F.transform(place["edges"], lambda e: F.struct(
        (F.element_at(best, e["at"])["score"] + e["score"]).alias("score"), (-e["at"]).alias("back"),
        F.concat(F.element_at(best, e["at"])["ids"], e["ids"]).alias("ids"))))))
    return places.select("word", F.aggregate("places", start, step, lambda best: F.element_at(best, -1)["ids"]).alias("ids"))


def _frequent(docs: DataFrame, text: str, most: int) -> DataFrame:
    """The words of all texts that occur most often: at most ``most``, and all those
    that occur as often as any of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for b in batches:
            for t in b.column(0):
                seen.update(UNIT.findall(t.as_py() or ""))
                if len(seen) > REMEMBERED:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    # How many words there are for each logarithm of the count, rounded: some hundred rows.
    level = F.floor(F.log2("n") * 8)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, least = 0, None
    for at, n in levels:
        total += n
        if total > most:
            break
        least = at
    return counts.filter(level >= least if least is not None else F.lit(False)).select("word")


class Encoder:
    """Texts to ids, as bytes of 32-bit numbers; remembers a bounded number of words."""

    def __init__(self, vocabulary: Vocabulary, frequent: dict[str, bytes]):
        self.frequent, self.known = frequent, dict(frequent)
        self.pieces, self.scores = Pieces(vocabulary.pieces), np.append(vocabulary.scores, vocabulary.unknown)
        self.ids, self.first_byte = np.array([*vocabulary.ids, -1], np.int32), vocabulary.first_byte

    def _spelled(self, ids: np.ndarray, codes: np.ndarray) -> bytes:
        """A word's ids, with bytes in place of characters that have none."""
        spell = lambda c: [self.first_byte + x for x in chr(c).encode()]
        return np.array([y for i, c in zip(ids.tolist(), codes.tolist(), strict=True) for y in ([i] if i >= 0 else spell(c))], np.int32).tobytes()

    def _learn(self, words: list[str]) -> None:
        lattice = Lattice(self.pieces, words)
        pieces, starts, bounds = lattice.best(self.scores)
        ids, codes = self.ids[pieces], lattice.codes[starts]
        odd = np.logical_or.reduceat(ids < 0, bounds[:-1])
        data, ends = ids.tobytes(), (bounds * 4).tolist()
        self.known.update((w, data[a:z]) for w, a, z in zip(words, ends[:-1], ends[1:], strict=True))
        for i in np.flatnonzero(odd):
            self.known[words[i]] = self._spelled(*(x[bounds[i] : bounds[i + 1]] for x in (ids, codes)))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        units = [UNIT.findall(t) if t else [] for t in texts]
        new = list(set().union(*units) - self.known.keys())
        if len(self.known) + len(new) > len(self.frequent) + REMEMBERED:
            self.known = dict(self.frequent)
            new = list(set().union(*units) - self.known.keys())
        for i in range(0, len(new), TOGETHER):
            self._learn(new[i : i + TOGETHER])
        return [b"".join(map(self.known.__getitem__, u)) for u in units]


def encode(docs: DataFrame, text: str, vocabulary: Vocabulary, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole text.

    Text is taken as it is: a space belongs to the word behind it, and every
    character comes back when the ids are decoded.  Null gives null, an empty text
    no ids.
    """
    # Few bytes, but each word takes long; a given number of partitions is kept as it is.
    table = encode_words(_frequent(docs, text, frequent).repartition(WORD_TASKS, "word"), vocabulary)
    known = {w: np.array(ids, np.int32).tobytes() for w, ids in table.toLocalIterator()}
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, known))
    at = docs.columns.index(text)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for b in batches:
            for a, z in _slices(b.column(at)):
                texts = b.column(at)[a:z]
                data = encoder(texts.to_pylist())
                offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in data]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(data), np.int32)), mask=texts.is_null())
                yield pa.RecordBatch.from_arrays([*(c[a:z] for c in b.columns), ids], [*b.schema.names, "ids"])

    return docs.mapInArrow(mapped, _with(docs, "ids array<int>"))


def _with(docs: DataFrame, column: str) -> str:
    return ", ".join([*(f"`{n.replace('`', '``')}` {t}" for n, t in docs.dtypes), column])


def _joined(ids: pa.ListArray, texts: pa.Array) -> pa.Array:
    """The text of each list of ids, taken from ``texts`` for all of them at once."""
    taken = texts.take(ids.flatten())
    _, offsets, data = taken.buffers()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    offsets = np.frombuffer(offsets, np.int32)[np.concatenate(([0], ends)).astype(np.int64)] if len(taken) else np.zeros(len(ids) + 1, np.int32)
    joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data or pa.py_buffer(b"")])
    return pc.if_else(ids.is_null(), None, joined.cast(pa.string()))


def decode(encoded: DataFrame, ids: str, vocabulary: Vocabulary, name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's ``ids``; null for null.

    Nulls among the ids and control pieces add no text.  Ids outside the vocabulary,
    and bytes that are no UTF-8, raise an error.
    """
    spelled = dict(zip(vocabulary.ids, map(str.encode, vocabulary.pieces), strict=True))
    spelled |= {vocabulary.first_byte + i: bytes([i]) for i in range(256)}
    texts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    small_batches(encoded.sparkSession)
    shared, at = encoded.sparkSession.sparkContext.broadcast(texts), encoded.columns.index(ids)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(shared.value, pa.binary())
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, _joined(b.column(at), texts)], [*b.schema.names, name])

    return encoded.mapInArrow(mapped, _with(encoded, f"{name} string"))
