"""Web pages as WARC archives in seekable Zstandard bundles.

A bundle is a sequence of independent Zstandard frames, each holding whole
records, and a skippable frame with a seek table: every frame's compressed and
plain size. Any Zstandard reader can unpack a bundle; with the seek table and an
index of (record, frame, offset in the frame), one record costs one frame.

Pages with the same payload are stored once. The one with the smallest id is the
``response``; the others are ``revisit`` records that name it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.files import create, open_file
from churnlens.llm.tables import new_folder, stored, table

#: Payloads of fewer bytes are always stored.
LEAST_SHARED = 100
FRAME_BYTES = 1 << 20
LEVEL = 3
#: Numbers of the seekable Zstandard format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset int"


def record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has no payload, but its digest and size."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    head += [f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Bytes: {size}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
        payload = b""
    head += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and payload of the record at ``offset``, and where the next begins."""
    end = data.index(b"\r\n\r\n", offset)
    headers = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
    start, size = end + 4, int(headers["Content-Length"])
    return headers, data[start : start + size], start + size + 4


def write_bundle(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages (page_id, url, html, digest, size, refers_to) as one bundle; yields its index."""
    out, frames, held, waiting = None, [], [], 0
    coder = zstandard.ZstdCompressor(level=LEVEL)

    def close_frame():
        data = b"".join(x for _, x in held)
        packed = coder.compress(data)
        out.write(packed)
        offsets = [0]
        for _, x in held:
            offsets.append(offsets[-1] + len(x))
        index = pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in held], pa.int64()), pa.array([path] * len(held)), pa.array([len(frames)] * len(held), pa.int32()), pa.array(offsets[:-1], pa.int32())],
            ["page_id", "bundle", "frame", "offset"],
        )
        frames.append((len(packed), len(data)))
        held.clear()
        return index

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if out is None:
                path, out = create(folder, ".warc.zst")
            page_id, url, html, digest, size, refers_to = row
            held.append((page_id, record(page_id, url, (html or "").encode(), digest, size, refers_to, date)))
            waiting += len(held[-1][1])
            if waiting >= FRAME_BYTES:
                yield close_frame()
                waiting = 0
    if out is None:
        return
    if held:
        yield close_frame()
    seek_table = b"".join(struct.pack("<II", *x) for x in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    out.write(struct.pack("<II", SKIPPABLE, len(seek_table)) + seek_table)
    out.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Place and compressed size of each frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    at, places = 0, []
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((at, packed))
        at += packed
    return places


def read_record(bundle: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, unpacking only its frame."""
    with open_file(bundle) as file:
        at, packed = seek_table(file)[frame]
        file.seek(at)
        headers, payload, _ = parse(zstandard.ZstdDecompressor().decompress(file.read(packed)), offset)
    return headers, payload


def read_bundle(bundle: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records of a bundle, a frame at a time."""
    decoder = zstandard.ZstdDecompressor()
    with open_file(bundle) as file:
        for at, packed in seek_table(file):
            file.seek(at)
            data, offset = decoder.decompress(file.read(packed)), 0
            while offset < len(data):
                headers, payload, offset = parse(data, offset)
                yield headers, payload


def write_archives(pages: DataFrame, date: str | None = None) -> DataFrame:
    """Archive every page (page_id unique, url, html); returns the index of records.

    A null html has an empty payload; a null url leaves out the target's header.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    shared = pages.where(F.col("size") >= LEAST_SHARED).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = shared.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")
    rows = pages.join(revisits, "page_id", "left")
    payload = F.when(F.col("refers_to").isNull(), F.col("html"))
    folder = new_folder(pages.sparkSession, "archives")
    rows = rows.select("page_id", "url", payload, "digest", "size", "refers_to")
    return stored(rows.mapInArrow(lambda batches: write_bundle(batches, folder, date), INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles that the index names, with its payload's size and digest.

    A response's digest is computed from its payload, a revisit's is the one it carries.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def number(urn: str) -> int:
        return int(urn.strip("<>").rpartition(":")[2])

    def read(batches):
        for batch in batches:
            for bundle in batch.column(0).to_pylist():
                rows = []
                for headers, payload in read_bundle(bundle):
                    kind, key = headers["WARC-Type"], number(headers["WARC-Record-ID"])
                    if kind == "revisit":
                        rows.append((key, int(headers["X-Payload-Bytes"]), headers["WARC-Payload-Digest"].partition(":")[2], kind, number(headers["WARC-Refers-To"])))
                    else:
                        rows.append((key, len(payload), hashlib.sha256(payload).hexdigest(), kind, None))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return index.select("bundle").distinct().mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    return read_archives(write_archives(table(spark, data_dir, "pages")))
