"""Runs of words that repeat themselves, found on grammar-compressed texts.

Every text becomes a grammar by Re-Pair: in each round, the pairs of neighbouring symbols that the
text repeats are replaced by new symbols, the more frequent pair first where two overlap; what is
left is paired off until one symbol stands for the whole text.  A run lies inside the smallest
symbol that holds it, across the boundary between that symbol's two halves.  So runs are sought at
the boundary of each different symbol once, carried to every place where the symbol stands, and
merged.  All texts of a batch are worked on together in numpy.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and at least two periods.
LEAST_WORDS = 12
#: Sequences of so many words lead from a boundary to its runs.  A run repeats at least half of
#: LEAST_WORDS in one stretch that touches the boundary, so half of those lie on one side of it.
SEED_WORDS = LEAST_WORDS // 4
#: Text bytes worked on together.
BATCH_BYTES = 4_000_000
PRIME = (1 << 31) - 1

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


@dataclasses.dataclass(frozen=True)
class Symbols:
    """Places of grammar symbols: which symbol, its first word, the words of its first half, and all."""

    symbol: np.ndarray
    start: np.ndarray
    half: np.ndarray
    size: np.ndarray


def _chosen(weight: np.ndarray) -> np.ndarray:
    """Of overlapping neighbours, those that outweigh both others; every second one of equals."""
    n = len(weight)
    fresh = np.append(True, weight[1:] != weight[:-1])
    begin = np.flatnonzero(fresh)
    since = np.arange(n) - np.repeat(begin, np.diff(np.append(begin, n)))
    before, after = np.append(0, weight[:-1]), np.append(weight[1:], 0)
    return (weight > 0) & (since % 2 == 0) & (before <= weight) & (after <= weight)


def grammar(words: np.ndarray, text: np.ndarray) -> Symbols:
    """All places of the symbols that Re-Pair makes of ``words``, where ``text`` numbers the text
    that each word belongs to, in ascending order."""
    symbols, start, size = words.astype("i8"), np.arange(len(words)), np.ones(len(words), "i8")
    most = int(words.max(initial=0)) + len(words) + 1  # more than there will ever be symbols
    fresh = int(words.max(initial=0)) + 1
    found = []
    #: Where a pair may repeat: it did before, or holds a new symbol.
    open_ = np.append(text[1:] == text[:-1], False)
    while open_.any():
        at = np.flatnonzero(open_)
        pairs = pd.factorize((text[at] * most + symbols[at]) * most + symbols[at + 1])[0]
        often = np.bincount(pairs)[pairs]
        weight = np.zeros(len(symbols), "i8")
        mixed = pairs * 0x9E3779B1 & 0xFFFFFFFF  # in order of place, few of equals would win
        weight[at] = np.where(often > 1, (often << 32) + mixed, 0)
        numbers = np.zeros(len(symbols), "i8")
        numbers[at] = pairs
        left = np.flatnonzero(_chosen(weight))
        whole = size[left] + size[left + 1]
        new = pd.factorize(numbers[left])[0] + fresh
        found.append(Symbols(new, start[left], size[left], whole))
        symbols[left], size[left] = new, whole
        fresh = int(new.max(initial=fresh - 1)) + 1
        open_ = weight > 0
        open_[left] = open_[left - 1] = True
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        symbols, start, size, text, open_ = (v[keep] for v in (symbols, start, size, text, open_))
        open_ &= np.append(text[1:] == text[:-1], False)
    while True:  # pair off what is left
        inside = np.append(text[1:] == text[:-1], False)
        begin = np.flatnonzero(np.append(True, ~inside[:-1]))
        place = np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))
        left = np.flatnonzero(inside & (place % 2 == 0))
        if not len(left):
            break
        whole = size[left] + size[left + 1]
        found.append(Symbols(fresh + np.arange(len(left)), start[left], size[left], whole))
        fresh += len(left)
        size[left] = whole
        keep = place % 2 == 0
        start, size, text = start[keep], size[keep], text[keep]
    return Symbols(*(np.concatenate([getattr(part, f.name) for part in found]) for f in dataclasses.fields(Symbols)))


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``count`` numbers from ``first``: each number with its range."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


class Sameness:
    """Tells how far two places of a text agree, by hashes of its prefixes."""

    def __init__(self, words: np.ndarray, rng: np.random.Generator):
        values = rng.integers(1, PRIME, words.max() + 1)[words]
        self.power = np.ones(len(words) + 1, "i8")
        known, base = 1, int(rng.integers(2, PRIME))
        while known < len(self.power):
            more = self.power[known : 2 * known]
            more[:] = self.power[: len(more)] * pow(base, known, PRIME) % PRIME
            known *= 2
        self.sums = np.append(0, np.cumsum(values * self.power[:-1] % PRIME) % PRIME)

    def agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``a`` on (or before it) equal those at ``b``, where ``a < b``."""
        same, shift = np.zeros_like(a), self.power[b - a]
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step // 2:
            try_ = np.flatnonzero(same + step <= most)
            x, y = (v[try_] + same[try_] if forward else v[try_] - same[try_] - step for v in (a, b))
            left = (self.sums[x + step] - self.sums[x]) % PRIME * shift[try_] % PRIME
            same[try_[left == (self.sums[y + step] - self.sums[y]) % PRIME]] += step
        return same


def _boundary_runs(words: np.ndarray, text: np.ndarray, symbols: Symbols, same: Sameness) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each of ``symbols``: which of them, start, end and period."""
    n, k = len(words), SEED_WORDS
    seeds = text[: n - k + 1].astype("u8")
    for i in range(k):  # equal by chance does no harm: every run is checked
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words[i : n - k + 1 + i].astype("u8")
    order = np.argsort(seeds, kind="stable")
    number = np.cumsum(np.append(0, np.diff(seeds[order]) != 0))
    seeds = np.empty(len(order), "i8")
    seeds[order] = number
    places = number * n + order
    low, high, middle = symbols.start, symbols.start + symbols.size, symbols.start + symbols.half
    parts = []
    for at in (middle, middle - k):
        fits = np.flatnonzero((at >= low) & (at + k <= high))
        seed = seeds[at[fits]] * n
        first = np.searchsorted(places, seed + low[fits])
        owner, place = _spread(first, np.searchsorted(places, seed + high[fits] - k, side="right") - first)
        which, other = fits[owner], order[place]
        period = np.abs(other - at[which])
        near = (period > 0) & (2 * period <= symbols.size[which])
        parts.append((which[near], np.minimum(other, at[which])[near], period[near]))
    which, a, period = (np.concatenate(part) for part in zip(*parts, strict=True))
    start = a - same.agree(a, a + period, a - low[which], forward=False)
    end = a + period + same.agree(a, a + period, high[which] - a - period, forward=True)
    runs = (end - start >= np.maximum(LEAST_WORDS, 2 * period)) & (start < middle[which]) & (end > middle[which])
    return which[runs], start[runs], end[runs], period[runs]


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Of rows that agree in all but the last key, the one that is least in it, in order of the keys."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys[:-1]], axis=0)
    return order[new]


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of every run in ``words``, by start and period.

    Words are numbers from 0; ``text`` numbers the text of each word, in ascending order.
    """
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), "i8")
    symbols, rng = grammar(words, text), np.random.default_rng(len(words))
    long = np.flatnonzero(symbols.size >= LEAST_WORDS)
    symbols = Symbols(*(getattr(symbols, f.name)[long] for f in dataclasses.fields(Symbols)))
    once = _firsts(symbols.symbol, symbols.start)
    different = Symbols(*(getattr(symbols, f.name)[once] for f in dataclasses.fields(Symbols)))
    by_symbol = np.argsort(symbols.symbol, kind="stable")
    sorted_symbols = symbols.symbol[by_symbol]
    while True:
        which, start, end, period = _boundary_runs(words, text, different, Sameness(words, rng))
        # To every place of the symbol.
        first = np.searchsorted(sorted_symbols, different.symbol[which])
        owner, place = _spread(first, np.searchsorted(sorted_symbols, different.symbol[which], side="right") - first)
        moved = symbols.start[by_symbol[place]] - different.start[which[owner]]
        start, end, period = start[owner] + moved, end[owner] + moved, period[owner]
        # What an edge of a symbol cuts short lies inside the whole run.
        order = np.lexsort((-end, start, period))
        start, end, period = start[order], end[order], period[order]
        reach = np.maximum.accumulate(end + period * (len(words) + 1))
        whole = np.append(True, (end + period * (len(words) + 1))[1:] > reach[:-1]) if len(end) else np.zeros(0, bool)
        start, end, period = start[whole], end[whole], period[whole]
        least = _firsts(start, end, period)  # a multiple of a period is one as well
        start, end, period = start[least], end[least], period[least]
        owner, place = _spread(start, end - start - period)
        if np.array_equal(words[place], words[place + period[owner]]):
            break  # else two hashes were equal by chance: take others
    return np.column_stack([start, end, period])[np.lexsort((period, start))]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, ends = pc.list_flatten(split), np.cumsum(np.append(0, pc.list_value_length(split).to_numpy()))
    filled = pc.not_equal(flat, "")
    ends = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))[ends]
    flat = flat.filter(filled)
    words = flat.dictionary_encode().indices.to_numpy().astype("i8")
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    start, end, period = find_runs(words, text).T
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.append(0, np.cumsum(kept))[ends]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept))), " ")
    owner = text[start] if len(start) else start
    fields = {"start": start - ends[owner], "length": end - start, "period": period}
    runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), runs), collapsed


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with some BATCH_BYTES of text each; a longer text has its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype("i8")
    block = (np.cumsum(sizes) - sizes) // BATCH_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    yield from zip(edges, edges[1:], strict=False)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs in ``docs(doc_id, text)``, and the text without their repetitions: :data:`RUNS`.

    A run is a stretch of words, blanks apart, that repeats itself with a smallest period of q words
    for at least twelve words and two periods, and that no neighbouring word extends.  Starts
    count words from 0.  The collapsed text has the first period of each run, its words joined by
    single spaces.  NULL and empty texts have no runs and an empty collapsed text; repeated rows are
    treated one by one.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _slices(batch["text"]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_collapse(part["text"])], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS)
