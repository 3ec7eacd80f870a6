"""Benchmark passages in training documents, found by greedy string tiling.

Word sequences that a document shares with a benchmark item become tiles: the longest shared
sequence is marked in both, then the longest among what is left, until none has the least length.
Tiles may lie in any order, so an item is recognised though its sentences were moved about.  Their
share of the item's words tells whether the document leaks it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import Vocabulary

#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 16_000_000

LEAKS = "doc_id long, item_id long, coverage double, tiles array<struct<document:int,item:int,words:int>>"


def rolling_hashes(words: np.ndarray, least: int) -> np.ndarray:
    """Karp-Rabin hash of every sequence of ``least`` words."""
    n = max(0, len(words) - least + 1)
    hashes = np.zeros(n, "u8")
    for i in range(least):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n].astype("u8") + np.uint64(1)
    return hashes


def _corners(document: np.ndarray, item: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of equal seeds begin, as (offset, place in the document), in that order.

    A place in the document is paired only with equal places in the item that another seed comes
    before, so texts that repeat themselves have few pairs.  A document's seed of -1 equals none.
    """
    places = defaultdict(lambda: defaultdict(list))
    for i, (before, seed) in enumerate(zip([-2, *item[:-1].tolist()], item.tolist(), strict=True)):
        places[seed][before].append(i)
    found, before = [], -3
    for d, seed in enumerate(document.tolist()):
        for other, starts in places[seed].items() if seed in places else ():
            if other != before:
                found += [(d - i, d) for i in starts]
        before = seed
    return sorted(found)


def shared_runs(document: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """The longest runs of equal seeds: (place in the document, place in the item, seeds)."""
    last = len(document) - 1, len(item) - 1
    ends = sorted((last[0] - last[1] - offset, last[0] - d) for offset, d in _corners(document[::-1], item[::-1]))
    return [(d, d - offset, end - d + 1) for (offset, d), (_, end) in zip(_corners(document, item), ends, strict=True)]


def tile(
    document: np.ndarray, item: np.ndarray, runs: list[tuple[int, int, int]], least: int
) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the document, place in the item, words) from the :func:`shared_runs`
    of sequences of ``least`` words."""
    longest = [(1 - least - seeds, at, in_item) for at, in_item, seeds in runs]
    heapq.heapify(longest)
    taken_document, taken_item, tiles = np.zeros(len(document), bool), np.zeros(len(item), bool), []
    while longest and not taken_item.all():
        length, at, in_item = heapq.heappop(longest)
        in_document, in_words = slice(at, at - length), slice(in_item, in_item - length)
        taken = taken_document[in_document] | taken_item[in_words]
        if not taken.any():
            if np.array_equal(document[in_document], item[in_words]):
                tiles.append((at, in_item, -length))
                taken_document[in_document] = taken_item[in_words] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))
        for start, end in edges.reshape(-1, 2).tolist():  # what other tiles have left of it
            if end - start >= least:
                heapq.heappush(longest, (start - end, at + start, in_item + start))
    return tiles


class Items:
    """A block of benchmark items with the places of their word sequences."""

    def __init__(self, items: list[tuple[int, str | None]], least: int):
        self.least, self.ids = least, [i for i, _ in items]
        self.vocabulary = Vocabulary([text for _, text in items])
        self.words = [self.vocabulary.read(text) for _, text in items]
        #: Items shorter than a tile, by their length: each is one tile.
        self.short = defaultdict(list)
        for k, w in enumerate(self.words):
            if 0 < len(w) < least:
                self.short[len(w)].append(k)
        seeds = [rolling_hashes(w, least) for w in self.words]
        owners = np.repeat(np.arange(len(seeds)), [len(h) for h in seeds])
        self.seeds, numbers = np.unique(np.concatenate([np.zeros(0, "u8"), *seeds]), return_inverse=True)
        self.owners = owners[np.argsort(numbers, kind="stable")]
        self.ends = np.cumsum(np.bincount(numbers, minlength=len(self.seeds)))

    def leaks(self, text: str | None, share: float) -> Iterator[tuple[int, float, list[tuple[int, int, int]]]]:
        words = self.vocabulary.read(text)
        for length, items in self.short.items():
            hashes = rolling_hashes(words, length)
            for k in items if len(hashes) else ():
                at = np.flatnonzero(hashes == rolling_hashes(self.words[k], length))[:1].tolist()
                if at and np.array_equal(words[at[0] : at[0] + length], self.words[k]):
                    yield self.ids[k], 1.0, [(at[0], 0, length)]
        if len(words) < self.least or not len(self.seeds):
            return
        known = np.concatenate([[0], np.cumsum(words >= 0)])
        starts = np.flatnonzero(known[self.least :] - known[: -self.least] == self.least)
        if not len(starts):
            return
        hashes = rolling_hashes(words, self.least)[starts]
        at = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        found = self.seeds[at] == hashes
        if not found.any():
            return
        places = np.full(len(words), -1)
        places[starts[found]] = at[found]
        shared = [self.owners[self.ends[seed - 1] if seed else 0 : self.ends[seed]] for seed in np.unique(at[found])]
        items, counts = np.unique(np.concatenate([np.zeros(0, int), *shared]), return_counts=True)
        for item, count in zip(items.tolist(), counts.tolist(), strict=True):
            if count * self.least < share * len(self.words[item]):
                continue  # too few words even if no two sequences overlap
            own = np.searchsorted(self.seeds, rolling_hashes(self.words[item], self.least))
            tiles = tile(words, self.words[item], shared_runs(places, own), self.least)
            coverage = sum(n for _, _, n in tiles) / len(self.words[item])
            if coverage >= share:
                yield self.ids[item], coverage, sorted(tiles)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark in blocks of a bounded size."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5, share: float = 0.6) -> DataFrame:
    """Items of ``benchmark(item_id, text)`` that ``docs(doc_id, text)`` repeat: :data:`LEAKS`.

    A row for each document and item of whose words tiles of at least ``least_words`` cover
    ``share``.  Case and punctuation don't count.  An item shorter than one tile matches where all its
    words stand together; NULL and empty texts match nothing; repeated rows are reported as often as they come.

    The benchmark is sent to the tasks in blocks of a fixed size, each searched for in every
    document, so its own size has no bound.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], LEAKS)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    for block in _blocks(benchmark.select(F.col("item_id").cast("long"), "text")):
        sent = spark.sparkContext.broadcast(Items(block, least_words))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    {"doc_id": doc_id.as_py(), "item_id": item, "coverage": coverage, "tiles": tiles}
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for item, coverage, tiles in sent.value.leaks(text.as_py(), share)
                ]
                for row in rows:
                    row["tiles"] = [dict(zip(("document", "item", "words"), t, strict=True)) for t in row["tiles"]]
                yield pa.RecordBatch.from_pylist(rows, _LEAKS_ARROW)

        found = found.unionByName(docs.mapInArrow(search, LEAKS))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5, share: float = 0.6) -> DataFrame:
    """The rows of ``docs``, all columns, in which :func:`benchmark_leaks` finds no item."""
    for block in _blocks(benchmark.select(F.col("item_id").cast("long"), "text")):
        sent = docs.sparkSession.sparkContext.broadcast(Items(block, least_words))

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not any(sent.value.leaks(text.as_py(), share)) for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


_TILE = pa.struct([("document", pa.int32()), ("item", pa.int32()), ("words", pa.int32())])
_LEAKS_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))]
)
