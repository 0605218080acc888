"""Removal of repeated passages, found by fixed-block anchors.

A passage of ``2 * BLOCK`` words or more that occurs twice holds, wherever it
lies, a whole aligned block of ``BLOCK`` words of either text.  So the aligned
blocks of all texts are the index and every rolling window of ``BLOCK`` words
probes it.  Only around hits are longer windows compared, which extends the hits
to maximal exact repeats.

Texts are written once to the work folder, in files of some thousand documents, or
fewer where they are long.
What travels between tasks are sorted arrays of hashes per file and hash range:
a few bytes for each window instead of a row.  An answer goes back to the file,
not the document, so a passage that a third of all documents share costs one entry
per file.  Every step reads files and shuffle output, and can be run again when an
executor is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.files import listed, store
from strata.llm.wordhash import FIRST, SECOND, Words, hash_words, text_bytes, whole, windows
from strata.session import checkpoint_root, new_work_dir

#: Documents in a file, and their bytes: what a task holds at once.  A longer text has its own.
DOCUMENTS_PER_FILE, BYTES_PER_FILE = 4096, 64 << 20
#: Documents in a file of long texts.
LONG_PER_FILE = 64
#: Hash ranges: so many at least, and one more for each so many bytes of text files.
LEAST_RANGES, BYTES_PER_RANGE = 64, 32 << 20
NO_ID = np.iinfo(np.int64).max

SENT = "part int, file string, keys binary, more binary"
ANSWER = "file string, keys binary"


def _pack(keys: np.ndarray) -> bytes:
    """Sorted numbers as differences, their high bytes together, which compress."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, keys.dtype.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def _load(file: str) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, Words]:
    """A file's documents by id, their ids, bytes and words."""
    system, path = store(file)
    with system.open_input_file(path) as f:
        docs = pq.read_table(f).combine_chunks()
    docs = docs.take(pc.sort_indices(docs, sort_keys=[("doc", "ascending")]))
    column = docs["text"].combine_chunks()
    data, offsets = text_bytes(column if isinstance(column, pa.Array) else pa.array([], pa.string()))
    ids = docs["doc"].fill_null(NO_ID).to_numpy()
    return docs, ids, data, offsets, hash_words(data, offsets)


def _in(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``found`` holds."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def _blocks(words: Words, size: int, parts: int) -> np.ndarray:
    """A key for each run of ``size`` words: hash range above 32 bits of hash."""
    part = windows(words, size, SECOND) % np.uint64(parts)
    return (part << np.uint64(32)) | (windows(words, size, FIRST) >> np.uint64(32))


def _probe(block: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends the hashes of all rolling windows, marking aligned blocks."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (x for b in batches for x in b.column(0).to_pylist()):
            words = _load(file)[4]
            keys, fits = _blocks(words, block, parts), whole(words, block)
            begin = np.searchsorted(words.text, words.text[: len(keys)])
            aligned = np.unique(keys[fits & ((np.arange(len(keys)) - begin) % block == 0)])
            keys = np.unique(keys[fits])
            bounds = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            marks = _in(keys, aligned)
            rows = [(p, file, _pack(keys[a:z].astype(np.uint32)), np.packbits(marks[a:z]).tobytes())
                    for p, (a, z) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < z]
            yield _rows(rows, SENT)

    return send


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(n, kinds[k]) for n, k in (x.split() for x in schema.split(", "))]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields, strict=True)],
                                      schema=pa.schema(fields))


def _anchors(sent: pa.Table) -> pa.Table:
    """For one hash range: tells each file which of its windows are anchors, that
    is, equal to an aligned block and found in two files."""
    files = sent["file"].to_pylist()
    part = np.uint64(sent["part"][0].as_py()) << np.uint64(32)
    keys = [_unpack(x, np.uint32) for x in sent["keys"].to_pylist()]
    marks = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(k)).astype(bool)
             for m, k in zip(sent["more"].to_pylist(), keys, strict=True)]
    every = np.sort(np.concatenate(keys))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    blocks = np.unique(np.concatenate([k[m] for k, m in zip(keys, marks, strict=True)]))
    found = np.intersect1d(twice, blocks, assume_unique=True)
    rows = [(f, _pack(k[hit].astype(np.uint64) | part)) for f, k in zip(files, keys, strict=True) if (hit := _in(k, found)).any()]
    return pa.Table.from_batches([_rows(rows, ANSWER)])


def _told(answers: pa.Table) -> np.ndarray:
    parts = [_unpack(x, np.uint64) for x in answers["keys"].to_pylist() if x]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _extend(block: int, span: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    """Sends the hashes of a file's spans that hold an anchor, with the smallest
    document id of each."""
    def send(answers: pa.Table) -> pa.Table:
        file = answers["file"][0].as_py()
        _, ids, _, _, words = _load(file)
        hits = np.concatenate(([0], np.cumsum(_in(_blocks(words, block, parts), _told(answers)))))
        at = np.flatnonzero(whole(words, span))
        at = at[hits[at + span - block + 1] > hits[at]]
        part = (windows(words, span, SECOND)[at] % np.uint64(parts)).astype(np.int64)
        keys, owners = windows(words, span, FIRST)[at], ids[words.text[at]]
        order = np.lexsort((owners, keys, part))
        part, keys, owners = part[order], keys[order], owners[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])
        part, keys, owners = part[new], keys[new], owners[new]
        bounds = np.searchsorted(part, np.arange(parts + 1))
        return pa.Table.from_batches([_rows(
            [(p, file, _pack(keys[a:z]), owners[a:z].tobytes())
             for p, (a, z) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < z], SENT)])

    return send


def _settle(sent: pa.Table) -> pa.Table:
    """For one hash range: tells each file which of its spans start earlier in a
    document of another file."""
    files = sorted(sent["file"].to_pylist())
    number = {f: i for i, f in enumerate(files)}
    keys = [_unpack(x, np.uint64) for x in sent["keys"].to_pylist()]
    owners = np.concatenate([np.frombuffer(x, np.int64) for x in sent["more"].to_pylist()])
    origin = np.repeat([number[f] for f in sent["file"].to_pylist()], [len(k) for k in keys])
    every = np.concatenate(keys)
    order = np.lexsort((origin, owners, every))
    every, origin = every[order], origin[order]
    later = np.zeros(len(every), bool)
    later[1:] = every[1:] == every[:-1]
    every, origin = every[later], origin[later]
    order = np.lexsort((every, origin))
    every, bounds = every[order], np.searchsorted(origin[order], np.arange(len(files) + 1))
    rows = [(f, _pack(every[a:z])) for f, a, z in zip(files, bounds[:-1], bounds[1:], strict=True) if a < z]
    return pa.Table.from_batches([_rows(rows, ANSWER)])


def _kept(data: np.ndarray, start: np.ndarray, stop: int, gone: np.ndarray) -> bytes:
    """A text's bytes from each kept word up to the next word."""
    edges = np.concatenate((start, [stop]))
    turns = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    return b"".join(data[edges[a] : edges[z]].tobytes() for a, z in zip(turns[::2], turns[1::2], strict=True))


def _strip(span: int, texts: bool) -> Callable[[pa.Table], pa.Table]:
    """Takes from a file's documents what earlier documents or places hold."""
    def strip(answers: pa.Table) -> pa.Table:
        docs, _, data, offsets, words = _load(answers["file"][0].as_py())
        keys, at = windows(words, span, FIRST), np.flatnonzero(whole(words, span))
        keys = keys[at]
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        at = at[again | _in(keys, _told(answers))]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        edges[at] += 1
        edges[at + span] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        bounds = np.searchsorted(words.text, np.arange(len(docs) + 1))
        removed = np.concatenate(([0], np.cumsum(gone)))[bounds]
        rows = []
        for i, doc in enumerate(docs["doc"].to_pylist()):
            a, z, n = bounds[i], bounds[i + 1], int(removed[i + 1] - removed[i])
            text = data[offsets[i] : offsets[i + 1]].tobytes() if not n else _kept(data, words.start[a:z], offsets[i + 1], gone[a:z])
            digest = hashlib.sha256(b" ".join(text.split())).hexdigest()
            rows.append((doc, int(z - a), n, digest, text.decode() if texts else None))
        return pa.Table.from_batches([_rows(rows, RESULT)])

    return strip


RESULT = "doc long, n_words long, n_removed long, kept_sha256 string, text string"


def drop_repeats(docs: DataFrame, doc_id: str, text: str, span: int = 20, texts: bool = True) -> DataFrame:
    """Removes every word inside a run of ``span`` words that also starts earlier:
    in a document with a smaller id, or before in the same one.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by one space) and ``text``: the kept words with the white space
    after them, or null without ``texts``.  Documents without repeats keep their
    text as it is; a null text counts as empty.  Runs are judged on the input.
    Documents with equal ids count as one after the other.  Word runs are compared
    by 64 bits of hash inside ranges that a second hash deals out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    block = span // 2
    folder = new_work_dir(spark, "texts")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    size, least = F.coalesce(F.octet_length("text"), F.lit(0)), -1
    for count in (DOCUMENTS_PER_FILE, LONG_PER_FILE, 1):
        most = BYTES_PER_FILE // count if count > 1 else 1 << 31
        (rows.filter((size > least) & (size <= most)).write.mode("append")
             .option("maxRecordsPerFile", count).option("compression", "zstd").parquet(folder))
        least = most
    files = listed(spark, folder, "*.parquet").select(F.col("path").alias("file"), "length").checkpoint()
    n, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    n, parts = max(1, n), max(LEAST_RANGES, size // BYTES_PER_RANGE)
    # A count is given with each key: partitions are small but take long, and would be put together.
    files = files.select("file").repartition(n)
    anchors = files.mapInArrow(_probe(block, parts), SENT).groupBy("part").applyInArrow(_anchors, ANSWER)
    spans = anchors.repartition(n, "file").groupBy("file").applyInArrow(_extend(block, span, parts), SENT)
    later = spans.groupBy("part").applyInArrow(_settle, ANSWER)
    every = later.unionByName(files.select("file", F.lit(None).cast("binary").alias("keys")))
    result = every.repartition(n, "file").groupBy("file").applyInArrow(_strip(span, texts), RESULT)
    return result.withColumnRenamed("doc", doc_id)
