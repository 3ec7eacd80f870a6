"""Token ids of a corpus in compressed shards that answer queries without being unpacked.

A shard holds the concatenated ids of neighbouring documents as a wavelet matrix: one bit-plane
for each bit of an id, most significant first, where each plane is sorted (stably) by the bit
before.  With the number of ones before every block, a token can be read, counted in any range
and found by its n-th occurrence by following one bit per plane.  Ids are renumbered by how
often they occur, so that the upper planes are nearly all zeros, and each block of a plane is
compressed on its own.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.storage import read_blobs, write_blobs
from tidewell.llm.tokens import encoder

MAGIC = b"WVMX1\0"
#: tokens, documents, distinct tokens, bit-planes, position of the shard in the corpus
HEADER = struct.Struct("<6sQQQQQ")
#: Bits of a plane that are compressed together.
BLOCK = 1 << 16
#: Tokens after which a shard is closed (a document is never divided).
SHARD_TOKENS = 2_000_000


def _narrow(size: int) -> str:
    """The smallest type for numbers below ``size``: half the bytes are moved twice as fast."""
    return "<u2" if size <= 1 << 16 else "<u4"


def build_shard(order: int, doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """The file of one shard, from its documents' ids and tokens."""
    tokens = np.concatenate(texts).astype("<u4")
    counts = np.bincount(tokens)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.empty(len(counts), _narrow(len(alphabet)))
    rank[alphabet] = np.arange(len(alphabet))
    codes = rank[tokens]
    planes = (len(alphabet) - 1).bit_length()
    zeros, ones_before, ends, blocks, end = [], [], [], [], 0
    pack = zstandard.ZstdCompressor(level=1)
    for level in reversed(range(planes)):
        bits = codes & codes.dtype.type(1 << level) != 0
        packed = np.packbits(bits, bitorder="little")
        before = 0
        for start in range(0, len(packed), BLOCK // 8):
            blocks.append(pack.compress(packed[start : start + BLOCK // 8].tobytes()))
            end += len(blocks[-1])
            ends.append(end)
            ones_before.append(before)
            before += int(np.count_nonzero(bits[start * 8 : start * 8 + BLOCK]))
        zeros.append(len(codes) - before)
        codes = np.concatenate([np.compress(~bits, codes), np.compress(bits, codes)])
    sections = [
        alphabet.astype("<u4"),
        np.array([i is not None for i in doc_ids], "u1"),
        np.array([i or 0 for i in doc_ids], "<i8"),
        np.array([len(t) for t in texts], "<i8"),
        np.array(zeros, "<i8"),
        np.array(ones_before, "<i8"),
        np.array(ends, "<i8"),
    ]
    header = HEADER.pack(MAGIC, len(tokens), len(texts), len(alphabet), planes, order)
    return b"".join([header, *(s.tobytes() for s in sections), *blocks, b"\n"])


class Shard:
    """Reads one shard file; only the blocks that a question touches are unpacked."""

    def __init__(self, data: bytes):
        magic, self.size, docs, distinct, self.planes, self.order = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self.data, at = data, HEADER.size
        blocks = -(-self.size // BLOCK)

        def section(dtype: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, dtype, n, at)
            at += found.nbytes
            return found

        self.alphabet = section("<u4", distinct)
        has_id, ids = section("u1", docs), section("<i8", docs)
        self.doc_ids = [int(i) if known else None for i, known in zip(ids, has_id, strict=True)]
        self.doc_ends = np.cumsum(section("<i8", docs))
        self.zeros = section("<i8", self.planes)
        self.ones_before = section("<i8", self.planes * blocks).reshape(self.planes, blocks)
        self.ends = section("<i8", self.planes * blocks)
        self.blocks_at = at
        self.unpacked: dict[int, np.ndarray] = {}

    def _block(self, plane: int, block: int) -> np.ndarray:
        """The bits of one block."""
        k = plane * self.ones_before.shape[1] + block
        if k not in self.unpacked:
            start, end = (int(self.ends[k - 1]) if k else 0), int(self.ends[k])
            packed = zstandard.decompress(self.data[self.blocks_at + start : self.blocks_at + end])
            bits = np.unpackbits(np.frombuffer(packed, "u1"), bitorder="little")
            self.unpacked[k] = bits[: min(BLOCK, self.size - block * BLOCK)].astype(bool)
        return self.unpacked[k]

    def _ones(self, plane: int, position: int) -> int:
        """Ones of a plane before a position."""
        block, rest = divmod(position, BLOCK)
        if block == self.ones_before.shape[1]:
            return self.size - int(self.zeros[plane])
        return int(self.ones_before[plane, block]) + int(np.count_nonzero(self._block(plane, block)[:rest]))

    def token(self, position: int) -> int:
        """The token at a position of the shard."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        code = 0
        for plane in range(self.planes):
            bit = bool(self._block(plane, position // BLOCK)[position % BLOCK])
            ones = self._ones(plane, position)
            position = int(self.zeros[plane]) + ones if bit else position - ones
            code = code << 1 | bit
        return int(self.alphabet[code])

    def _range(self, token: int, start: int, end: int) -> tuple[int, int, int] | None:
        """Where a range's occurrences of a token lie below the last plane, and its code."""
        at = np.flatnonzero(self.alphabet == token)
        if not len(at):
            return None
        code = int(at[0])
        for plane in range(self.planes):
            ones = self._ones(plane, start), self._ones(plane, end)
            if code >> (self.planes - 1 - plane) & 1:
                start, end = (int(self.zeros[plane]) + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end, code

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token in a range of positions."""
        found = self._range(token, start, self.size if end is None else end)
        return found[1] - found[0] if found else 0

    def _select(self, plane: int, bit: int, n: int) -> int:
        """Position of the n-th one or zero of a plane."""
        before = self.ones_before[plane]
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, n, side="right")) - 1
        return block * BLOCK + int(np.flatnonzero(self._block(plane, block) == bit)[n - int(before[block])])

    def find(self, token: int, n: int) -> int:
        """Position of the n-th occurrence of a token (from 0)."""
        found = self._range(token, 0, self.size)
        if not found or not 0 <= n < found[1] - found[0]:
            raise IndexError(n)
        position, code = found[0] + n, found[2]
        for plane in reversed(range(self.planes)):
            bit = code >> (self.planes - 1 - plane) & 1
            position = self._select(plane, bit, position - int(self.zeros[plane]) * bit)
        return position

    def tokens(self) -> np.ndarray:
        """All tokens, by undoing the sort of each plane from the last one up."""
        codes = np.zeros(self.size, _narrow(len(self.alphabet)))
        for plane in reversed(range(self.planes)):
            blocks = [self._block(plane, block) for block in range(self.ones_before.shape[1])]
            bits, zeros = np.concatenate(blocks), int(self.zeros[plane])
            above = np.empty_like(codes)
            above[np.flatnonzero(~bits)] = codes[:zeros]  # several times faster than by the mask itself
            above[np.flatnonzero(bits)] = codes[zeros:] | codes.dtype.type(1 << (self.planes - 1 - plane))
            codes = above
            self.unpacked.clear()
        return self.alphabet[codes]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` and write them to ``path`` in ascending order of doc_id.

    Every document ends with ``end_id``; a NULL text has no other token.  Documents without an
    id come first, and documents with the same id stay neighbours.  No documents: no files.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        order, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"blob": pa.array([build_shard(order, ids, texts)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = np.frombuffer(encode.encode(text.as_py()), encode.dtype)
                ids.append(doc_id.as_py())
                texts.append(np.append(tokens, encode.dtype.type(end_id)))
                size += len(texts[-1])
                if size >= SHARD_TOKENS:
                    yield close()
                    order, ids, texts, size = order + 1, [], [], 0
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_blobs(in_order.mapInArrow(shards, "blob binary"), path, last=ord("\n"))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the shards: shard (position in the corpus), place (in the shard, from 0),
    doc_id, start (tokens of the shard before it) and ids (little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = Shard(content.as_py())
                ends = shard.doc_ends.astype("<i8")
                starts = np.concatenate([[0], ends[:-1]])
                offsets = pa.py_buffer((np.concatenate([[0], ends]) * 4).astype("<i4"))
                ids = pa.py_buffer(shard.tokens().astype("<u4").tobytes())
                docs = len(ends)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(np.full(docs, shard.order, "i8")),
                        "place": pa.array(np.arange(docs)),
                        "doc_id": pa.array(shard.doc_ids, pa.int64()),
                        "start": pa.array(starts),
                        "ids": pa.Array.from_buffers(pa.binary(), docs, [None, offsets, ids]),
                    }
                )

    schema = "shard long, place long, doc_id long, start long, ids binary"
    return read_blobs(spark, path).select("content").mapInArrow(documents, schema)


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each given token occurs in each shard, from its bit-planes: shard, token, n."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = Shard(content.as_py())
                found = {"shard": [shard.order] * len(tokens), "token": tokens}
                found["n"] = [shard.count(token) for token in tokens]
                yield pa.RecordBatch.from_pydict(found)

    return read_blobs(spark, path).select("content").mapInArrow(counts, "shard long, token long, n long")
