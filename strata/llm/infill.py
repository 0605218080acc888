"""Texts rearranged to teach a model to fill in the middle, and back.

A text is cut twice.  A sentinel goes before each of its three segments, and neighbours
change places inside the same buffer: reversing each of two runs and then both together
swaps them.  The same rotation run backwards gives the text back from the output alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.files import small_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Text bytes that are scanned at once for the characters that begin there.
SCANNED = 1 << 20


def _rotate(data: bytearray, first: int, middle: int, last: int) -> None:
    """Swaps ``data[first:middle]`` with ``data[middle:last]``."""
    for a, z in ((first, middle), (middle, last), (first, last)):
        data[a:z] = data[a:z][::-1]


def _offset(data: bytearray, place: int) -> int:
    """Where in UTF-8 ``data`` the character numbered ``place`` from 0 begins."""
    for at in range(0, len(data), SCANNED):
        begins = np.flatnonzero(np.frombuffer(data[at : at + SCANNED], np.uint8) & 0xC0 != 0x80)
        if place < len(begins):
            return at + int(begins[place])
        place -= len(begins)
    return len(data)


def rearrange(text: bytes, form: str, prefix: int | None, middle: int | None) -> bytearray:
    """The text with ``prefix`` and ``middle`` characters in its first two segments,
    as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``)."""
    data = bytearray(text)
    if form == "plain":
        return data
    cut = _offset(data, prefix)
    end = cut + _offset(data[cut:], middle)
    for at, sentinel in ((end, SUFFIX), (cut, MIDDLE), (0, PREFIX)):
        data[at:at] = sentinel
    cut, end = cut + len(PREFIX), end + len(PREFIX) + len(MIDDLE)
    _rotate(data, cut if form == "psm" else 0, end, len(data))
    return data


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``rearrange`` gave ``output`` for."""
    data = bytearray(output)
    if form == "plain":
        return data
    # Sentinels begin with "<" and end with ">", so none can arise where segments meet.
    moved, middle = data.index(SUFFIX), data.index(MIDDLE)
    if form == "spm":
        middle = data.index(PREFIX)
    _rotate(data, moved, middle, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at : at + len(sentinel)]
    return data


def _changed(rows: DataFrame, name: str, change: Callable[..., bytearray], given: list[str]) -> DataFrame:
    """``rows`` with the bytes in ``name`` changed, given the columns ``given`` too."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = zip(*(b.column(b.schema.get_field_index(c)).to_pylist() for c in (name, *given)), strict=True)
            changed = pa.array([bytes(change(*v)) for v in values], pa.binary())
            yield b.set_column(b.schema.get_field_index(name), name, changed)

    small_batches(rows.sparkSession)
    return rows.mapInArrow(mapped, rows.schema)


def fill_in_middle(docs: DataFrame, doc_id: str, text: str, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row.

    The SHA-256 of ``seed`` and the id decides on the cuts and on the form, so equal ids
    are cut alike: ``plain`` per cent stay as they are, and of the others ``suffix_first``
    per cent get the suffix first.  Null counts as empty.  Empty texts and those that hold
    a sentinel stay plain, without cuts.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("output"),
                       *(number(i).alias(f"h{i + 1}") for i in range(4)))
    rows = rows.withColumn("n", F.char_length("output").cast("long"))
    held = [F.contains("output", F.lit(s.decode())) for s in (PREFIX, SUFFIX, MIDDLE)]
    form = (F.when((F.col("n") == 0) | held[0] | held[1] | held[2] | (F.col("h3") % 100 >= 100 - plain), "plain")
             .when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    a, b = (F.col(h) % (F.col("n") + 1) for h in ("h1", "h2"))
    cut = lambda length: F.when(F.col("form") != "plain", length)
    rows = rows.withColumn("form", form).select(
        "doc_id", "n", "form", cut(F.least(a, b)).alias("prefix_chars"), cut(F.abs(a - b)).alias("middle_chars"),
        F.col("output").cast("binary").alias("output"))
    return _changed(rows, "output", rearrange, ["form", "prefix_chars", "middle_chars"]).withColumn("output", F.col("output").cast("string"))


def originals(rearranged: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """``rearranged`` with the original text in ``output``, rebuilt from that column and
    ``form``, neither of which may be null."""
    back = _changed(rearranged.withColumn(output, F.col(output).cast("binary")), output, restore, [form])
    return back.withColumn(output, F.col(output).cast("string"))
