"""Near-duplicate texts by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in a few bits are linked, and linked texts form groups.
Every distinct fingerprint has a row in a table of distances to fixed reference fingerprints.  By
the triangle inequality, two fingerprints are no closer than any two entries of their rows
differ, which discards most pairs before their own distance is taken.  Pairs are proposed by
equal bits: of four blocks, two bits of difference leave at least two blocks as they are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import connected_components
from tidewell.llm.storage import stored

SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned fingerprint: each bit is set if more than half of the shingles' hashes have it."""
    words = (text or "").encode(errors="replace").lower().split()  # of bytes: A-Z and ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[start:end], SEED) for start, end in spans), "<u8", n)
    ones = np.zeros(64, "i8")
    for at in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="u4")
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs(doc_id, text)`` as doc_id, a hash of the text and its fingerprint (the bits of a signed long)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], "u8")
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "content": batch["content"], "fingerprint": pa.array(found.view("i8"))})

    content = F.xxhash64("text").alias("content")
    return docs.select(F.col("doc_id").cast("long"), "text", content).mapInArrow(rows, "doc_id long, content long, fingerprint long")


def _references(n: int) -> list[int]:
    """Fixed random fingerprints, as signed longs."""
    return np.random.default_rng(SEED).integers(-(1 << 63), 1 << 63, n, dtype="i8").tolist()


def _masks(max_bits: int) -> list[int]:
    """Of ``max_bits + 2`` blocks of bits, every choice of two, as signed longs."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(*pair)) for pair in itertools.pairwise(edges.tolist())]
    masks = [a | b for a, b in itertools.combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_pairs(prints: DataFrame, max_bits: int, references: int = 12) -> DataFrame:
    """Pairs of the distinct fingerprints in ``prints(fingerprint)`` that differ in at most ``max_bits``
    bits: a and b.  A pair may come more than once."""
    table = F.array(*(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).cast("byte") for r in _references(references)))
    parts = F.array(
        *(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_masks(max_bits)))
    )
    rows = prints.select("fingerprint", table.alias("table"), F.explode(parts).alias("same"))
    rows = rows.select("fingerprint", "same.part", "same.bits", *(F.col("table")[i].alias(f"r{i}") for i in range(references)))
    a, b = rows.alias("a"), rows.alias("b")

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    apart = F.greatest(*(F.abs(x - y) for x, y in (both(f"r{i}") for i in range(references))))
    x, y = both("fingerprint")
    close = (x < y) & (apart <= max_bits) & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)
    joined = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.bits") == F.col("b.bits")) & close)
    return joined.select(x.alias("a"), y.alias("b"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, content and fingerprint of each row, and the least (doc_id, content) of its group."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    least = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "content"))).alias("least")
    nodes = stored(prints.groupBy("fingerprint").agg(least), "distinct-fingerprints")
    groups = stored(connected_components(close_pairs(nodes, max_bits)), "fingerprint-groups")
    tied = nodes.join(groups, nodes.fingerprint == groups.node)
    first = tied.groupBy("component").agg(F.min("least").alias("first"))
    tied = tied.join(first, "component").select(F.col("fingerprint").alias("node"), "first")
    nodes = nodes.join(tied, nodes.fingerprint == tied.node, "left")
    nodes = nodes.select("fingerprint", F.coalesce("first", "least").alias("least"))
    return prints.join(nodes, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Group each of ``docs(doc_id, text)``: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``max_bits``
    bits.  Texts without a word, NULL ones too, have the fingerprint zero and are linked like any
    other.  Rows without an id get the group's smallest id, or NULL where no row of the group has
    one.  Equal fingerprints are merged first, so a text that is copied a million times is one
    node of the graph.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs``, all columns, with one document of each group of near-duplicates: that with the
    smallest doc_id.

    Different texts under one id are different documents; of equal rows with one id, one stays.  Rows
    without an id stay, as nothing tells them apart.
    """
    groups = stored(_grouped(docs, shingle_words, max_bits), "groups").where("doc_id is not null")
    own = F.struct("doc_id", "content")
    rows = docs.withColumn("_content", F.xxhash64("text"))

    def same(other: DataFrame) -> Column:
        return (rows.doc_id == other.doc_id) & (rows["_content"] == other.content)

    others = groups.where(own != F.col("least")).select("doc_id", "content").distinct()
    rest = rows.join(others, same(others), "left_anti")
    repeated = groups.where(own == F.col("least")).groupBy("doc_id", "content").count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(repeated, same(repeated), "left_anti").select(docs.columns)
    copies = rest.join(repeated, same(repeated), "left_semi").groupBy("doc_id", "_content").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return once.unionByName(copies.select("row.*"))
