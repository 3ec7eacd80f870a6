"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each with a few records, then an index of the
records' identifiers, and ends in the seek table of the Zstandard seekable format.  So any Zstandard
reader unpacks the whole archive, and a record is found and read by unpacking one frame.  A page whose payload another page has already is written
as a revisit of that page.
"""

from __future__ import annotations

import bisect
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.storage import read_blobs, stored, write_blobs

#: Bytes of records after which a frame and a bundle are closed.
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 26
#: Payloads from this size on are written once.
SHARED_BYTES = 100

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Opens the frame with the index of records: 16 bytes of the identifier, frame, offset in it; sorted.
INDEX = 0x184D2A50
_ENTRY = struct.Struct("<16sII")
_FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic number

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None, digest: str) -> str:
    """The identifier of a page's record.  Rows that repeat an id with another payload have their own."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _id_bytes(record: str) -> bytes:
    return uuid.UUID(record.removeprefix("<urn:uuid:").removesuffix(">")).bytes


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record.  Header fields of our own carry the page's id and payload size."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Page-ID": "" if page_id is None else page_id,
        "X-Payload-Length": len(payload),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, digest), "X-Refers-To-Page": refers_to}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The header fields and payload of the record at an offset, and the offset of the next."""
    head_end = data.index(b"\r\n\r\n", at)
    lines = data[at:head_end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    end = head_end + 4 + int(fields["Content-Length"])
    return fields, data[data.index(b"\r\n\r\n", head_end + 4) + 4 : end], end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle, from the packed and unpacked size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + _FOOTER.size) + entries + _FOOTER.pack(len(frames), 0, SEEKABLE)


def record_index(places: list[tuple[bytes, int, int]]) -> bytes:
    """The frame that tells where each record is; Zstandard readers skip it."""
    entries = b"".join(_ENTRY.pack(*place) for place in sorted(places))
    return struct.pack("<II", INDEX, len(entries)) + entries


def frame_offsets(bundle: bytes) -> list[tuple[int, int]]:
    """Start and end of each frame of a bundle, read from its seek table."""
    frames, _, magic = _FOOTER.unpack_from(bundle, len(bundle) - _FOOTER.size)
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    at, found = 0, []
    for packed, _ in struct.iter_unpack("<II", bundle[len(bundle) - _FOOTER.size - 8 * frames : -_FOOTER.size]):
        found.append((at, at + packed))
        at += packed
    return found


def _revisits(pages: DataFrame) -> DataFrame:
    """Payloads of pages that a page with a smaller id has: revisit, digest, refers_to."""
    digests = pages.select("page_id", F.sha2("html", 256).alias("digest")).where(F.octet_length("html") >= SHARED_BYTES)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    later = digests.join(first.where("n > 1"), "digest").where("page_id > refers_to")
    return stored(later.select(F.col("page_id").alias("revisit"), "digest", "refers_to").distinct(), "revisits")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each of ``pages(page_id, url, html)`` to bundles in the folder ``path``.

    Of equal payloads of :data:`SHARED_BYTES` or more, the page with the smallest id is written in
    full and the others as revisits.  A NULL html is an empty payload.  Rows without an id, and
    rows that repeat the smallest id, are written in full.  The table of revisits is joined to the
    pages by whichever join its size on disk calls for.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        done, frames, records, places, size = [], [], [], [], 0

        def close_frame() -> None:
            data = b"".join(records)
            done.append(pack.compress(data))
            frames.append((len(done[-1]), len(data)))
            records.clear()

        def close_bundle() -> pa.RecordBatch:
            blob = b"".join([*done, record_index(places), seek_table(frames)])
            done.clear()
            places.clear()
            frames.clear()
            return pa.RecordBatch.from_pydict({"blob": pa.array([blob], pa.binary())})

        unpacked = 0
        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                page_id, url, html, digest, refers_to = page
                places.append((_id_bytes(record_id(page_id, digest)), len(frames), size))
                records.append(build_record(page_id, url, html, digest, refers_to))
                size += len(records[-1])
                if size >= FRAME_BYTES:
                    unpacked, size = unpacked + size, 0
                    close_frame()
                if unpacked >= BUNDLE_BYTES:
                    unpacked = 0
                    yield close_bundle()
        if records:
            close_frame()
        if frames:
            yield close_bundle()

    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    revisits = _revisits(pages)
    same = (pages.page_id == revisits.revisit) & (F.sha2(pages.html, 256) == revisits.digest)
    rows = pages.join(revisits, same, "left")
    rows = rows.select("page_id", "url", "html", F.sha2("html", 256).alias("digest"), "refers_to")
    write_blobs(rows.mapInArrow(bundles, "blob binary"), path, last=SEEKABLE >> 24)


RECORDS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "record_id string, url string, bundle string, frame int, offset int"
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The index of an archive: :data:`RECORDS`, where ``frame`` and ``offset`` (in the unpacked
    frame) say where a record begins.  Payloads of full records are checked against their digest."""
    from hashlib import sha256

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, content in zip(batch["path"], batch["content"], strict=True):
                rows, data = [], content.as_py()
                for frame, (start, end) in enumerate(frame_offsets(data)):
                    unpacked, at = zstandard.decompress(data[start:end]), 0
                    while at < len(unpacked):
                        offset = at
                        fields, payload, at = read_record(unpacked, at)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if fields["WARC-Type"] == "response" and sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{bundle.as_py()}: frame {frame}, offset {offset}: payload is damaged")
                        rows.append(
                            {
                                "page_id": int(fields["X-Page-ID"]) if fields["X-Page-ID"] else None,
                                "payload_bytes": int(fields["X-Payload-Length"]),
                                "payload_digest": digest,
                                "record_type": fields["WARC-Type"],
                                "refers_to": int(fields["X-Refers-To-Page"]) if "X-Refers-To-Page" in fields else None,
                                "record_id": fields["WARC-Record-ID"],
                                "url": fields["WARC-Target-URI"],
                                "bundle": bundle.as_py(),
                                "frame": frame,
                                "offset": offset,
                            }
                        )
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW)

    return read_blobs(spark, path).mapInArrow(records, RECORDS)


_KINDS = {"long": pa.int64(), "string": pa.string(), "int": pa.int32()}
_RECORDS_ARROW = pa.schema([(name, _KINDS[kind]) for name, kind in map(str.split, RECORDS.split(", "))])


def read_page(bundle: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record, by its place in the index; only its frame is unpacked."""
    start, end = frame_offsets(bundle)[frame]
    return read_record(zstandard.decompress(bundle[start:end]), offset)[:2]


def read_by_id(bundle: bytes, record: str) -> tuple[dict[str, str], bytes] | None:
    """The record of a bundle with the identifier ``record``, found by the index; None without one.

    Of rows with the same id and payload, which share an identifier, it is the first.
    """
    wanted, start = _id_bytes(record), frame_offsets(bundle)[-1][1] + 8
    count = struct.unpack_from("<I", bundle, start - 4)[0] // _ENTRY.size
    entry = bisect.bisect_left(range(count), wanted, key=lambda i: _ENTRY.unpack_from(bundle, start + i * _ENTRY.size)[0])
    found, *place = _ENTRY.unpack_from(bundle, start + entry * _ENTRY.size) if entry < count else (None,)
    return read_page(bundle, *place) if found == wanted else None
