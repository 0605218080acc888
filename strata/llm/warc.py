"""Zstandard-compressed WARC archives: writing pages and reading records back.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record, so a record can be read without those before
it.  Archives are written and read by the tasks, a record at a time, on any file
system that pyarrow knows; a task never holds a whole archive.

A page whose payload another page with a smaller id already has is written as a
``revisit`` record: HTTP headers and a pointer, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.files import written
from strata.session import checkpoint_root, new_work_dir

#: Frame type for dictionaries in the public specification of .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
#: Records whose payloads train an archive's dictionary, and its size in bytes.
TRAINING_RECORDS, DICTIONARY_BYTES = 200, 16_384
CHUNK = 1 << 20
RECORDS = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


class BadArchive(ValueError):
    """An archive breaks the format: its frames, headers, lengths or digests."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_originals(pages: DataFrame, page_id: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest id with an equal payload of at
    least ``least_bytes``, null for that page itself and for smaller payloads.

    Payloads are compared by SHA-1 digest.  Only ids and digests are shuffled while the
    copies are few enough bytes to be broadcast.
    """
    checkpoint_root(pages.sparkSession)
    large = pages.filter(F.octet_length(payload) >= least_bytes)
    slim = large.select(F.col(page_id).alias("__id"), F.sha1(payload).alias("__digest"))
    repeated = (slim.groupBy("__digest").agg(F.min("__id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").drop("n").checkpoint())
    copies = slim.join(repeated, "__digest").filter("__id > refers_to").select("__id", "refers_to")
    return pages.drop("refers_to").join(written(copies, F.lit(32)), F.col(page_id) == F.col("__id"), "left").drop("__id")


def _headers(fields: dict[str, object]) -> bytes:
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n"


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record; with ``refers_to``, a revisit record without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields: dict[str, object] = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>"}
    if uri is not None:
        fields["WARC-Target-URI"] = " ".join(uri.split())
    fields["WARC-Payload-Digest"] = f"sha1:{sha1_base32(payload)}"
    if refers_to:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{refers_to}>"
    fields["Content-Type"] = "application/http; msgtype=response"
    block = http if refers_to else http + payload
    fields["Content-Length"] = len(block)
    return _headers(fields) + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, colon, v in pairs if colon}


def _joined(chunks: bytes) -> bytes:
    """The payload of a message that was sent in chunks."""
    parts, at = [], 0
    while True:
        end = chunks.find(b"\r\n", at)
        size = chunks[at:end].partition(b";")[0].strip() if end >= 0 else b""
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            raise BadArchive("a chunk does not start with its size")
        length, at = int(size, 16), end + 2
        if not length:
            return b"".join(parts)
        if chunks[at + length : at + length + 2] != b"\r\n":
            raise BadArchive("a chunk is not as long as its size says")
        parts.append(chunks[at : at + length])
        at += length + 2


def _http_payload(block: bytes, whole: bool) -> tuple[bytes, bytes, int | None]:
    """The body of an HTTP response as it was sent, the payload in it, and its length as
    the headers give it.  Only a ``whole`` body is checked against that length."""
    http, found, body = block.partition(b"\r\n\r\n")
    if not found:
        raise BadArchive("a response has no end of HTTP headers")
    fields = _fields(http)
    length = fields.get("content-length", "")
    if "chunked" in fields.get("transfer-encoding", "").lower():
        try:
            return body, _joined(body), None
        except BadArchive:
            # Many writers join the chunks but keep the header; the digest tells.
            return body, body, None
    if whole and length and (not length.isdigit() or len(body) != int(length)):
        raise BadArchive("the payload is not as long as its HTTP headers say")
    return body, body, int(length) if length.isdigit() else None


def decode_record(data: bytes) -> dict[str, object]:
    """The record's fields, after checks of its version, headers, lengths and, for a
    payload that is there whole, its SHA-1 digest.

    The payload of an HTTP response is its body, with chunks joined; that of any other
    record, such as ``warcinfo`` or ``request``, is its whole block.  A missing digest, or
    one of another kind, is replaced by SHA-1.  A revisit has no payload: its digest, its
    length and the record it refers to are null where its headers lack them.  A response
    marked as truncated is returned as far as it goes.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not found or not head.startswith(b"WARC/1."):
        raise BadArchive("a record does not start with WARC headers")
    missing = {"warc-type", "warc-record-id", "content-length"} - fields.keys()
    if missing:
        raise BadArchive(f"a record lacks {', '.join(sorted(missing))}")
    name, kind = fields["warc-record-id"].strip("<>"), fields["warc-type"]
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise BadArchive(f"{name} is not as long as its Content-Length says")
    block, whole = rest[:-4], "warc-truncated" not in fields
    algorithm, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    known = digest.upper() if digest and algorithm.lower() in ("", "sha1") else None
    row = {"record_id": name, "record_type": kind, "target_uri": fields.get("warc-target-uri", "").strip("<>") or None, "refers_to": None}
    try:
        if kind == "revisit":
            length = _http_payload(block, False)[2] if block else None
            return row | {"refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_digest": known,
                          "payload_bytes": length, "payload": None}
        http = kind == "response" and fields.get("content-type", "application/http").startswith("application/http")
        sent, payload, _ = _http_payload(block, whole) if http else (block, block, None)
    except BadArchive as e:
        raise BadArchive(f"{name}: {e}") from e
    found_digest = sha1_base32(payload)
    # Some writers take the digest of the chunks.
    if whole and known and known != found_digest and (sent is payload or known != sha1_base32(sent)):
        raise BadArchive(f"{name}: the payload does not match its digest")
    return row | {"payload_digest": found_digest, "payload_bytes": len(payload), "payload": payload}


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on the samples, or the samples' own start where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" "),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, page_id: str, uri: str, payload: str, folder: str | None = None) -> DataFrame:
    """Writes one archive per task and returns their paths, as ``archive``.

    ``pages`` holds ``refers_to`` (see ``with_originals``) and a binary payload;
    a null payload counts as empty.  A task that runs twice writes another file;
    the result names only files of tasks that ended well.
    """
    spark = pages.sparkSession
    folder = folder or new_work_dir(spark, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((f"urn:page:{i}", u, p or b"", None if r is None else f"urn:page:{r}")
                for b in batches for i, u, p, r in zip(*(b.column(k).to_pylist() for k in range(4)), strict=True))
        first = [row for _, row in zip(range(TRAINING_RECORDS), rows)]
        if not first:
            return
        system, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        dictionary = _dictionary([p for _, _, p, _ in first])
        press = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes())
            for part in (first, rows):
                for row in part:
                    out.write(press.compress(encode_record(*row)))
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder.rstrip('/')}/{name}"]})

    columns = pages.select(page_id, uri, payload, "refers_to")
    done = new_work_dir(spark, "warc-list")
    columns.mapInArrow(write, "archive string").write.parquet(done)
    return spark.read.schema("archive string").parquet(done)


def iter_frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, each from a frame of its own; archives may come without
    a dictionary."""
    head = stream.read(8)
    magic, length = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    if head[:4] == zstandard.FRAME_HEADER:
        press, data = zstandard.ZstdDecompressor(), head + stream.read(CHUNK)
    elif magic == DICTIONARY_FRAME:
        raw = stream.read(length)
        if len(raw) != length:
            raise BadArchive("the dictionary frame is cut short")
        if raw[:4] == zstandard.FRAME_HEADER:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        press, data = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw)), stream.read(CHUNK)
    else:
        raise BadArchive("the archive starts with neither a dictionary frame nor a record")
    while data:
        frame, parts = press.decompressobj(), []
        while not frame.eof:
            if not data:
                raise BadArchive("the last record is cut short")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as e:
                raise BadArchive(f"a frame cannot be read: {e}") from e
            data = frame.unused_data if frame.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives named in ``archive``, checked.

    Raises ``BadArchive`` for a broken archive.  Without ``payloads`` they are
    checked but not returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.partition(" ")[0] for f in RECORDS.split(", ")]
        types = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])
        for archive in (a for b in batches for a in b.column(0).to_pylist()):
            system, path = fs.FileSystem.from_uri(archive if ":" in archive else f"file://{archive}")
            with system.open_input_stream(path) as stream:
                rows, held = [], 0
                for data in iter_frames(stream):
                    row = decode_record(data) | {"archive": archive}
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > 4 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema=types)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=types)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
