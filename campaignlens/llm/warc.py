"""WARC archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with some whole WARC
records, and a seek table at its end, in a frame that decoders skip. Any
Zstandard tool unpacks a bundle to a plain WARC file, and a reader that knows a
record's frame and its offset in there unpacks that frame alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.sources.workspace import Scratch

#: Of the seekable format: the magic numbers of a skippable frame and of the seek table's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ESCAPED = "X-Escaped-Target-URI: line breaks and percent signs"  # marks addresses with line breaks
CAPTURED = "1970-01-01T00:00:00Z"  # for pages that come without a date

INDEX = "page_id long, file string, frame int, offset long, length long"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame, from each frame's compressed and plain size."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


class BundleReader:
    """Unpacks single frames of a file; nothing but the seek table and the
    frames asked for is read."""

    def __init__(self, file: BinaryIO):
        self._file, size = file, file.seek(0, 2)
        count, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("the bundle has no seek table")
        entry = 12 if flags & 128 else 8
        table = self._read(size - 9 - entry * count, entry * count)
        self._sizes = [struct.unpack_from("<I", table, entry * k)[0] for k in range(count)]
        self._starts = [0, *accumulate(self._sizes)]

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompressobj().decompress(self._read(self._starts[number], self._sizes[number]))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that names the response with the
    same payload. The HTTP header states the full payload's length in both."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None and re.search(r"[\r\n]", url):  # no header can hold it as it is
        head += ["WARC-Target-URI: " + re.sub(r"[\r\n%]", lambda m: f"%{ord(m[0]):02X}", url), ESCAPED]
    elif url is not None:
        head.append(f"WARC-Target-URI: {url}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(plain: bytes, offset: int = 0) -> tuple[dict, int]:
    """The record at ``offset`` and where the next one starts. A response's
    payload must have the length and the digest that its headers state."""
    end = plain.index(b"\r\n\r\n", offset)
    first, *lines = plain[offset:end].decode().split("\r\n")
    if first != "WARC/1.1":
        raise ValueError("no record starts here")
    head = dict(line.split(": ", 1) for line in lines)
    start = end + 4
    stop = start + int(head["Content-Length"])
    body = plain.index(b"\r\n\r\n", start) + 4
    number = lambda name: int(n) if name in head and (n := head[name][10:-1]) else None
    url = head.get("WARC-Target-URI")
    if ESCAPED in lines:
        url = re.sub("%(0D|0A|25)", lambda m: chr(int(m[1], 16)), url)
    revisit = head["WARC-Type"] == "revisit"
    payload = None if revisit else plain[body:stop]
    payload_bytes = int(re.search(rb"Content-Length: (\d+)", plain[start:body])[1])
    payload_digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), digest(payload)) != (payload_bytes, payload_digest):
        raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": url,
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": payload_digest,
        "record_type": head["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }, stop + 4


class _Bundle:
    """Writes one file, frame by frame."""

    def __init__(self, folder: str, frame_bytes: int):
        filesystem, path = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self._out = filesystem.open_output_stream(f"{path}/{self.name}", compression=None)
        self._zstd, self._frame_bytes = zstandard.ZstdCompressor(level=3), frame_bytes
        self._plain, self._frames, self.size = bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """(frame, offset in the frame) of the record."""
        if self._plain and len(self._plain) + len(record) > self._frame_bytes:
            self._flush()
        place = len(self._frames), len(self._plain)
        self._plain += record
        return place

    def _flush(self) -> None:
        packed = self._zstd.compress(bytes(self._plain))
        self._out.write(packed)
        self._frames.append((len(packed), len(self._plain)))
        self.size += len(packed)
        self._plain = bytearray()

    def close(self) -> None:
        if self._plain:
            self._flush()
        self._out.write(seek_table(self._frames))
        self._out.close()


def write_archive(pages: DataFrame, folder: str, *, revisit_min_bytes: int = 0, frame_bytes: int = 1 << 18, bundle_bytes: int = 32 << 20) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) into
    bundles below ``folder`` and return their index: page_id, file, frame,
    offset and length, the last two inside the unpacked frame.

    The payload is the html in UTF-8; NULL counts as empty. Among equal
    payloads of at least ``revisit_min_bytes`` the smallest page_id is the
    response and the others revisit it, without storing it again; rows that
    repeat that id are responses too. Other columns are ignored, and an empty
    table gives an empty index.

    ``folder`` is a URI that all executors can write to (file, hdfs, s3, gs). A
    task writes files under names of its own and a rerun takes new names, so
    only files that the index names belong to the archive.
    """
    scratch = Scratch(pages.sparkSession, "archive")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    hashed = scratch.write(pages.where(F.length("payload") >= revisit_min_bytes).select("page_id", F.unhex(F.sha1("payload")).alias("content")))
    first = hashed.groupBy("content").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    first = scratch.write(first.where("copies > 1").select("content", "refers_to"))
    revisits = scratch.write(hashed.join(first, "content").where("page_id <> refers_to").distinct())
    # joined by page, so that no task gets all copies of one payload
    records = pages.withColumn("content", F.unhex(F.sha1("payload"))).join(revisits, ["page_id", "content"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None or bundle.size > bundle_bytes:
                    if bundle:
                        bundle.close()
                    bundle = _Bundle(folder, frame_bytes)
                record = write_record(page_id, url, payload, refers_to)
                rows.append((page_id, bundle.name, *bundle.add(record), len(record)))
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["page_id", "file", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return scratch.write(records.select("page_id", "url", "payload", "refers_to").mapInArrow(run, INDEX))


def read_archive(index: DataFrame, folder: str, *, payloads: bool = True) -> DataFrame:
    """Every record that ``index`` lists, unpacked from the bundles in
    ``folder``: page_id, url, payload (NULL for revisits, or if ``payloads`` is
    off), payload_bytes, payload_digest, record_type, refers_to.

    Tasks get the names of frames, so no payload moves between them. Each reads
    its frames alone from the bundles, and checks that records start where the
    index says and that stored payloads are intact."""
    frames = index.groupBy("file", "frame").agg(F.collect_list("offset").alias("offsets"))  # a frame's records at most
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for name, own in groupby(rows, key=lambda row: row[0]):
            with filesystem.open_input_file(f"{path}/{name}") as file:
                bundle = BundleReader(file)
                for _, frame, offsets in own:
                    plain = bundle.frame(frame)
                    records = [read_record(plain, offset)[0] for offset in offsets]
                    if not payloads:
                        records = [r | {"payload": None} for r in records]
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], k) for n, k in zip(names, kinds)], names)

    return frames.sortWithinPartitions("file", "frame").mapInArrow(run, RECORDS)
