"""Web archives with Zstandard frames and a shared dictionary.

An archive starts with a skippable frame that holds a dictionary, trained on
the archive's own first records; each record is one frame after it. The reader
loads the dictionary, decodes frame by frame, and checks version, type, lengths
and digests of every record. Pages with equal payloads are stored once: the
smallest ``page_id`` is a response and the others refer to it.

Each task writes files of its own and names them in its result, and only named
files are read, so files left by a lost task do no harm. A null page counts as
empty.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.session import work_dir

DICTIONARY_MAGIC = 0x184D2A5D
SMALLEST_SHARED = 100  # bytes
TRAINING_BYTES, DICTIONARY_BYTES = 1_000_000, 16_384
FILE_BYTES = 256_000_000
CHUNK = 65_536
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


class BrokenArchive(ValueError):
    """A record that does not keep to the format."""


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: an HTTP response, or for a repeated payload its head alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c.isprintable() else " " for c in url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """The fields of one record, checked."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    kind, length = fields.get("WARC-Type"), int(fields.get("Content-Length", -1))
    if version != "WARC/1.1" or kind not in ("response", "revisit"):
        raise BrokenArchive(f"not a page record: {version}, {kind}")
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise BrokenArchive(f"record of {len(rest) - 4} bytes declares {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise BrokenArchive("the payload differs from its length or digest")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
        "refers_to": number("WARC-Refers-To") if kind == "revisit" else None, "payload": payload if kind == "response" else None}


def trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary, or none where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(out, records: Iterator[bytes]) -> None:
    """Write records until they end or the file is full."""
    first, size = [], 0
    for raw in records:
        first.append(raw)
        size += len(raw)
        if size >= TRAINING_BYTES:
            break
    shared = trained(first)
    if shared:
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(shared)) + shared.as_bytes())
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
    for raw in first:
        out.write(packer.compress(raw))
    for raw in records:
        out.write(packer.compress(raw))
        if out.tell() >= FILE_BYTES:
            break


def read_archive(source) -> Iterator[bytes]:
    """The decoded frames of an archive, holding one record at a time."""
    data = source.read(8)
    shared = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        shared = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", data[4:])[0]))
        data = b""
    unpacker = zstandard.ZstdDecompressor(dict_data=shared)
    while data or (data := source.read(CHUNK)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            data = data or source.read(CHUNK)
            if not data:
                raise BrokenArchive("the last frame is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                html = batch.column("html").cast(pa.binary())
                rows = batch.select(["page_id", "url", "digest", "refers_to"]).to_pylist()
                for row, payload in zip(rows, html, strict=True):
                    yield record(row["page_id"], row["url"], payload.as_py() or b"", row["digest"], row["refers_to"])

        files, path = pafs.FileSystem.from_uri(folder)
        files.create_dir(path)
        rest = records()
        for raw in rest:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{path}/{name}") as out:
                write_archive(out, chain([raw], rest))  # leaves ``rest`` open for the next file
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["archive"])
    return write


def reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            files, path = pafs.FileSystem.from_uri(archive)
            with files.open_input_stream(path) as source:
                rows, size = [], 0
                for raw in read_archive(source):
                    rows.append(parsed(raw))
                    size += len(raw)
                    if size >= 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages into archives below ``folder``; returns their paths."""
    html = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    digests = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n")).filter(F.col("n") >= SMALLEST_SHARED)
    first = stored(digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    rows = named.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    return stored(rows.mapInArrow(writer(folder), "archive string"), "archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of archives, one row each; ``payload`` is null for revisits."""
    count = max(1, archives.count())
    return archives.repartition(count).mapInArrow(reader, RECORD)


def pages_through_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read them back."""
    return read_pages(archive_pages(pages, work_dir(pages.sparkSession, "warc"))).drop("payload")
