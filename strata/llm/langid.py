"""Language identification by unigrams over a fixed vocabulary's pieces.

A language is a chance for each piece.  The chance of a word is summed over all its
segmentations by the forward algorithm, so no single split has to be right.  Piece
chances are learned from all labelled texts: how often each piece is expected in
their words, over all segmentations.

Words are scored once per task, as long as they are remembered; texts are read whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.lattice import Lattice, Pieces
from strata.llm.vocabulary import Vocabulary

#: Runs of letters with their marks, as vowel signs are; longer ones are cut.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,39}")
#: Words whose lattices are folded together, and words remembered.
TOGETHER, REMEMBERED = 16_384, 200_000
#: Characters of text that are looked at together.
CHARACTERS = 1_000_000
#: Added to each piece's expected count, and the chance of a character without piece.
SMOOTHING, UNKNOWN = 0.1, 1e-7


def _split(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Rows that hold some million characters together."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHARACTERS, "right")))
        yield at, to
        at = to


def learn(docs: DataFrame, text: str, language: str, vocabulary: Vocabulary) -> tuple[list[str], np.ndarray]:
    """The languages of all texts, and each piece's chance in each of them.

    Rows without text or language teach nothing.  Tasks send one row for each
    language and piece; the result has as many as the vocabulary.
    """
    start = np.append(np.exp(vocabulary.scores), UNKNOWN)
    known = docs.sparkSession.sparkContext.broadcast(Pieces(vocabulary.pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[str]] = {}
        sums: dict[str, np.ndarray] = {}

        def add() -> None:
            for lang, words in seen.items():
                total = sums.setdefault(lang, np.zeros(len(start)))
                every = list(words.items())
                for i in range(0, len(every), TOGETHER):
                    part = every[i : i + TOGETHER]
                    lattice = Lattice(known.value, [f" {w}" for w, _ in part])
                    total += lattice.expected(start, np.array([[n] for _, n in part], float))[:, 0]
            seen.clear()

        for b in batches:
            for t, lang in zip(b.column(0), b.column(1), strict=True):
                seen.setdefault(lang.as_py(), Counter()).update(_split(t.as_py()))
                if sum(map(len, seen.values())) > REMEMBERED:
                    add()
        add()
        for lang, total in sums.items():
            there = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(there), "piece": there.astype(np.int32), "n": total[there]})

    counted = (docs.select(text, language).filter(F.col(text).isNotNull() & F.col(language).isNotNull())
                   .mapInArrow(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    chances = np.full((len(start), len(languages)), SMOOTHING)
    chances[table["piece"], [languages.index(x) for x in table["lang"]]] += table["n"]
    chances /= chances.sum(axis=0)
    chances[-1] = UNKNOWN
    return languages, chances


class Scorer:
    """Log chances of words by language; remembers a bounded number of words."""

    def __init__(self, pieces: Pieces, chances: np.ndarray):
        self.pieces, self.chances = pieces, chances
        self.place: dict[str, int] = {}
        self.table = np.zeros((0, chances.shape[1]))

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.place) > REMEMBERED:
            self.place, self.table = {}, self.table[:0]
        new = list(set(words) - self.place.keys())
        rows = [self.table]
        for i in range(0, len(new), TOGETHER):
            lattice = Lattice(self.pieces, [f" {w}" for w in new[i : i + TOGETHER]])
            rows.append(np.log(lattice.forward(self.chances)[lattice.last]))
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
        self.table = np.concatenate(rows)
        return self.table[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))]


def identify(docs: DataFrame, doc_id: str, text: str, languages: list[str], chances: np.ndarray, vocabulary: Vocabulary) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``): the likeliest language of each text
    and its share of the chance, all languages being as likely before.

    Null texts and those without a letter are ``und`` with score 0; so is every
    text if no language was learned.
    """
    known = docs.sparkSession.sparkContext.broadcast((Pieces(vocabulary.pieces), chances, languages))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, chances, languages = known.value
        scorer = Scorer(pieces, chances)
        for b in batches:
            for at, to in _slices(b.column(1)):
                words = [_split(t) for t in b.column(1)[at:to].to_pylist()]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                names, shares = np.full(len(words), "und", object), np.zeros(len(words))
                full = np.flatnonzero(sizes)
                if len(full) and languages:
                    logs = np.add.reduceat(scorer([w for ws in words for w in ws]), (np.cumsum(sizes) - sizes)[full])
                    best = logs.argmax(axis=1)
                    names[full] = np.array(languages, object)[best]
                    shares[full] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([b.column(0)[at:to], pa.array(names, pa.string()), pa.array(shares)],
                                                 ["doc", "lang_pred", "score"])

    found = docs.select(F.col(doc_id).cast("long"), text).mapInArrow(predict, "doc long, lang_pred string, score double")
    return found.withColumnRenamed("doc", doc_id)


def held_out(doc_id: str) -> Column:
    """The quarter of documents that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2
