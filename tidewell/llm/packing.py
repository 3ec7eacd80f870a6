"""Packing of documents into fixed-length training sequences.

A sequence has room for so many tokens, so many documents and so much attention cost (the sum of
squared lengths, as each document attends only to itself).  Pieces go from the longest to the
shortest, each to the open sequence that fits it best in all three respects at once.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.tokens import encoder

#: Text bytes packed together in one task.  A group wastes less than one sequence.
GROUP_BYTES = 16_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


@dataclasses.dataclass(frozen=True)
class Room:
    """What a sequence holds, how much each respect counts, and how the best fit is told:
    ``norm`` takes the sequence with the least room left after the piece, ``dot`` the one whose
    room is most alike to what the piece needs (the largest weighted dot-product)."""

    tokens: int
    documents: int
    attention: int
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    fit: str = "norm"


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; ``lengths`` are in descending order."""
    full = np.array([room.tokens, room.documents, room.attention], float)
    if len(lengths) and (lengths[0] > room.tokens or float(lengths[0]) ** 2 > room.attention):
        raise ValueError("a piece is longer than a sequence may be")
    weights = np.array(room.weights)[:, None]
    sequences, offsets = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    left, names = np.empty((3, 1024)), np.empty(1024, "i8")
    n_open = n_all = 0
    least = lengths[-1] if len(lengths) else 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        at = -1
        if n_open:
            own = left[:, :n_open]
            fits = np.flatnonzero((own >= need[:, None]).all(axis=0))
            if len(fits):
                share = own[:, fits] / full[:, None]
                if room.fit == "dot":
                    at = fits[np.argmax((weights * share * (need / full)[:, None]).sum(axis=0))]
                else:
                    at = fits[np.argmin((weights * (share - (need / full)[:, None]) ** 2).sum(axis=0))]
        if at < 0:
            if n_open == left.shape[1]:
                left, names = np.hstack([left, np.empty_like(left)]), np.append(names, np.empty_like(names))
            at, n_open = n_open, n_open + 1
            left[:, at], names[at] = full, n_all
            n_all += 1
        sequences[i], offsets[i] = names[at], room.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < least or left[1, at] < 1:  # nothing to come fits here
            n_open -= 1
            left[:, at], names[at] = left[:, n_open], names[n_open]
    return sequences, offsets


def cut(tokens: int, most: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a shorter first one where one is left."""
    pieces = [most] * (tokens // most)
    return [tokens % most, *pieces] if tokens % most else pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: Room) -> DataFrame:
    """Encode ``docs(doc_id, text)``, end each with ``end_id`` and place them in sequences.

    Only documents longer than a sequence are cut.  Returns :data:`PIECES`, ``ids`` as
    little-endian unsigned 32-bit.  A NULL text has the end token alone; rows with the same id,
    or without one, are packed one by one like any others; no documents give no rows.

    Documents are dealt at random into groups of a bounded size, which are packed side by side.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    groups = 1 + size // GROUP_BYTES

    def pack(table: pa.Table) -> pa.Table:
        encode = encoder(tokenizer)
        found, texts = [], []
        for k, (doc_id, text) in enumerate(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)):
            tokens = np.frombuffer(encode.encode(text), encode.dtype)
            texts.append(np.append(tokens, encode.dtype.type(end_id)))
            start = 0
            for piece, length in enumerate(cut(len(texts[-1]), room.tokens)):
                found.append((-length, -1 if doc_id is None else doc_id, piece, start, k))
                start += length
        found.sort()
        lengths = -np.array([f[0] for f in found], "i8")
        sequences, offsets = best_fit(lengths, room)
        group = table["pack_group"][0].as_py()
        ids = [texts[k][start : start - minus].astype("<u4").tobytes() for minus, _, _, start, k in found]
        return pa.table(
            {
                "doc_id": table["doc_id"].take(pa.array([f[4] for f in found], pa.int64())),
                "piece": pa.array([f[2] for f in found], pa.int32()),
                "start": pa.array([f[3] for f in found], pa.int64()),
                "length": pa.array(lengths),
                "ids": pa.array(ids, pa.binary()),
                "sequence_id": pa.array(sequences + (group << 32)),
                "offset": pa.array(offsets),
            }
        )

    group = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups))
    return rows.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(pack, PIECES)
