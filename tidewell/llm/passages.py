"""Removal of long passages that occur more than once in a corpus, to the byte.

Two equal passages hold the same anchor: the sequence of bytes whose hash is the least in them.  So
all places that could repeat each other are brought together by their anchors, into shards of a
bounded size.  Each shard sorts its suffixes, by Larsson and Sadakane's doubling, and takes common
prefixes of neighbours, by Kasai's scan; both work on whole arrays in numpy.  Where one anchor's
places fill several shards, the sorted passages of those are merged by binary search.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import stored

#: Text bytes whose anchors are sought together.
BATCH_BYTES = 1_000_000
#: Bytes whose suffixes are sorted together.
SHARD_BYTES = 2_000_000
#: Bytes that one comparison covers.
WORD = 7

STRETCHES = "text_id binary, first int, passages int, anchor long, digest long"
SPANS = "text_id binary, start int, end int"
FOUND = SPANS + ", slice int, sorted array<struct<digest:long,text_id:binary,start:int,once:boolean>>"
KEPT = "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def stretches(text: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Passages of ``length`` bytes in ``text``, cut into stretches with one anchor: first start,
    number of passages and the anchor's hash.  Passages keep within one ``owner``."""
    width = 1 << (length // 3).bit_length() - 1
    if len(text) < length:
        return (np.zeros(0, "i8"),) * 3
    values = np.random.default_rng(0).integers(0, 1 << 63, 256).astype("u8")[text]
    size = 1
    while size < width:
        values = values[:-size] * np.uint64(0x9E3779B97F4A7C15) + (values[size:] ^ values[size:] >> np.uint64(29))
        size *= 2
    keys = (values >> np.uint64(32) << np.uint64(32)) + np.arange(len(values), dtype="u8")  # the first of equals
    anchors = (_least(keys, length - width + 1) & np.uint64(0xFFFFFFFF)).astype("i8")
    starts = np.flatnonzero(owner[: len(anchors)] == owner[length - 1 :])
    if not len(starts):
        return (np.zeros(0, "i8"),) * 3
    anchors = anchors[starts]
    new = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)))
    return starts[new], np.diff(np.append(new, len(starts))), values[anchors[new]].view("i8")


def _group_starts(new: np.ndarray) -> np.ndarray:
    """For each place, the last one up to it where ``new`` is set."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new), dtype="i4"), np.int32(0)))


class Suffixes:
    """The sorted suffixes of several texts, given as one array and the end of each text.

    Places are held in 4 bytes each, as a dozen arrays of them exist at a time.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray):
        n, ends = len(text), ends.astype("i4")
        owner = np.repeat(np.arange(len(ends), dtype="i4"), np.diff(np.append(0, ends)))
        self.room = ends[owner] - np.arange(n, dtype="i4")
        left = np.minimum(self.room, WORD).astype("u1")
        padded = np.append(text, np.zeros(WORD, "u1"))
        words = left.astype("u8")
        for i in range(WORD):
            byte = np.where(left > i, padded[i : i + n], np.uint8(0)).astype("u8")
            byte <<= np.uint64(8 * (WORD - i))
            words |= byte
        self.words = words
        order = np.argsort(words, kind="stable").astype("i4")
        rank = np.empty(n, "i4")
        in_order = words[order]
        new = np.append(True, in_order[1:] != in_order[:-1])
        del left, padded, byte, in_order
        rank[order] = _group_starts(new)
        size, unsorted = WORD, np.flatnonzero(~(new & np.append(new[1:], True))).astype("i4")
        while len(unsorted):
            # Groups of suffixes that agree so far, by the group of what follows; ends differ.
            at = order[unsorted]
            after = at + size
            inside = after < ends[owner[at]]
            key = rank[at].astype("i8")
            key *= n + len(ends)
            key += np.where(inside, rank[np.where(inside, after, 0)] + len(ends), owner[at])
            del after, inside
            by_key = np.argsort(key, kind="stable")
            at, key = at[by_key], key[by_key]
            order[unsorted] = at
            new = np.append(True, key[1:] != key[:-1])
            del by_key, key
            rank[at] = unsorted[_group_starts(new)]
            unsorted = unsorted[~(new & np.append(new[1:], True))]
            size *= 2
        self.order, self.rank, self.ends = order, rank, ends

    def repeated(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix: whether its first ``length`` bytes begin another one as well, and
        whether the suffix sorted before it begins so."""
        before = np.append(np.int32(-1), self.order[:-1])[self.rank]
        starts = np.append(0, self.ends[:-1])
        last = self.ends - length
        alike = np.zeros(len(self.rank), bool)
        known, at = np.zeros(len(starts), "i8"), starts
        # All texts side by side: a suffix agrees with its neighbour in one byte less than the
        # suffix one byte longer did, at least.
        while len(at):
            go = at <= last
            at, last, known = at[go], last[go], np.maximum(known[go] - 1, 0)
            open_ = np.flatnonzero(before[at] >= 0)
            while len(open_):
                step = np.minimum(known[open_], length - WORD)
                other = before[at[open_]]
                inside = self.room[other] >= step + WORD
                open_, step, other = open_[inside], step[inside], other[inside]
                open_ = open_[self.words[at[open_] + step] == self.words[other + step]]
                known[open_] = np.minimum(known[open_], length - WORD) + WORD
                open_ = open_[known[open_] < length]
            alike[at[known >= length]] = True
            at = at + 1
        both = alike.copy()
        both[before[alike]] = True
        return both, alike


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array, and where each text ends."""
    sizes = np.array([len(text) for text in texts.to_pylist()], "i8")
    return np.frombuffer(b"".join(texts.to_pylist()), "u1"), np.cumsum(sizes)


def _find_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(text) for text in batch["text"].to_pylist()], "i8")
        block = (np.cumsum(sizes) - sizes) // BATCH_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for low, high in zip(edges, edges[1:], strict=False):
            part = batch.slice(low, high - low)
            text, ends = _joined(part["text"])
            owner = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
            first, passages, anchor = stretches(text, owner, length)
            data, digest = memoryview(text), xxhash.xxh3_64_intdigest
            spans = zip(first.tolist(), (first + passages + length - 1).tolist(), strict=True)
            digests = np.array([digest(data[a:b]) for a, b in spans], "u8").view("i8")
            at = owner[first] if len(first) else first
            columns = [part["text_id"].take(pa.array(at)), pa.array(first - (ends - np.diff(np.append(0, ends)))[at], pa.int32())]
            columns += [pa.array(passages, pa.int32()), pa.array(anchor), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "first", "passages", "anchor", "digest"])


def _spans(marked: np.ndarray, text_ids: pa.Array, owner: np.ndarray, moved: np.ndarray, length: int) -> pa.Table:
    """What the passages that start at ``marked`` places cover."""
    at = np.flatnonzero(marked)
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0))) if len(at) else at
    first, last = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
    columns = [text_ids.take(pa.array(owner[first])), pa.array(first + moved[first], pa.int32())]
    columns += [pa.array(last + moved[last] + length, pa.int32()), pa.nulls(len(first), pa.int32()), pa.nulls(len(first), _SORTED)]
    return pa.table(columns, ["text_id", "start", "end", "slice", "sorted"])


def _search_shard(table: pa.Table, length: int, slices: int) -> pa.Table:
    """Spans of repeated passages; and, for anchors that are split over shards, one of each different
    passage, sorted by digest in ``slices``, to be looked up in the other shards."""
    table = table.combine_chunks()
    text, ends = _joined(table["text"])
    starts = np.append(0, ends[:-1])
    owner = np.repeat(np.arange(len(ends), dtype="i4"), ends - starts)
    moved = (table["first"].to_numpy() - starts).astype("i4")[owner]
    suffixes = Suffixes(text, ends)
    repeated, later = suffixes.repeated(length)
    ids = table["text_id"].combine_chunks()
    found = _spans(repeated, ids, owner, moved, length)
    split = table["split"].to_numpy()[owner] & (suffixes.room >= length) & ~later
    del suffixes
    at = np.flatnonzero(split)
    data = memoryview(text)
    digests = np.array([xxhash.xxh3_64_intdigest(data[i : i + length]) for i in at.tolist()], "u8").view("i8")
    order = np.lexsort((digests, digests % slices))
    at, digests = at[order], digests[order]
    columns = [pa.array(digests), ids.take(pa.array(owner[at])), pa.array(at + moved[at], pa.int32()), pa.array(~repeated[at])]
    passages = pa.StructArray.from_arrays(columns, fields=list(_PASSAGE))
    names, first = np.unique(digests % slices, return_index=True)
    runs = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), passages)
    nothing = [pa.nulls(len(names), kind) for kind in (pa.binary(), pa.int32(), pa.int32())]
    return pa.concat_tables([found, pa.table([*nothing, pa.array(names, pa.int32()), runs], found.column_names)])


def _merge_shards(table: pa.Table, length: int) -> pa.Table:
    """Of passages that their shard holds once, those that another shard holds as well."""
    digest, text_id, start, once = pc.list_flatten(table["sorted"].combine_chunks()).flatten()
    digests = digest.to_numpy()
    ordered = np.sort(digests)
    times = np.searchsorted(ordered, digests, side="right") - np.searchsorted(ordered, digests)
    passages = pa.table([text_id, start, pc.add(start, pa.scalar(length, pa.int32()))], ["text_id", "start", "end"])
    return passages.filter(pc.and_(once, pa.array(times > 1)))


def _cut_out(text: bytes, spans: list[dict]) -> tuple[list[dict], bytes]:
    """Merged spans, and the text without them."""
    merged, kept, at = [], [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    for span in merged:
        kept.append(text[at : span["start"]])
        at = span["end"]
    return merged, b"".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs(doc_id, text)`` without the passages that occur more than once: :data:`KEPT`.

    Every byte goes that is covered by ``length`` bytes which also start anywhere else, in the same
    text or another, whether or not the two overlap.  A NULL text is an empty one; rows with equal
    texts repeat each other, whatever their ids are.
    """
    if length < 8 * WORD:
        raise ValueError(f"passages of less than {8 * WORD} bytes are too common")
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("text_id"))

    pieces = texts.select("text_id", "text").mapInArrow(functools.partial(_find_stretches, length=length), STRETCHES)
    pieces = stored(pieces.distinct(), "stretches")
    size = F.col("passages") + (length - 1)

    # Equal stretches repeat each other; of several different ones with an anchor, one of each is sorted.
    one = F.min(F.struct("text_id", "first", "passages")).alias("one")
    forms = stored(pieces.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), one), "stretch-forms")
    again = forms.where("n > 1").select("anchor", "digest")
    whole = pieces.join(again, ["anchor", "digest"]).select(
        "text_id", F.col("first").alias("start"), (F.col("first") + size).alias("end")
    )
    forms = forms.select("anchor", "one.*")
    anchors = forms.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("size")).where("n > 1").drop("n")
    rest = stored(forms.join(stored(anchors, "open-anchors"), "anchor"), "open-stretches")

    shards = 1 + (rest.agg(F.sum(size)).first()[0] or 0) // shard_bytes
    parts = F.ceil(F.col("size") / (shard_bytes // 2))
    part = F.pmod(F.xxhash64("text_id", "first"), parts)
    shard = F.pmod(F.xxhash64("anchor", part), F.lit(shards)).alias("shard")
    wanted = rest.select("text_id", F.struct("first", "passages", shard, (parts > 1).alias("split")).alias("piece"))
    wanted = wanted.groupBy("text_id").agg(F.collect_list("piece").alias("pieces"))
    cut = texts.groupBy("text_id").agg(F.first("text").alias("text")).join(wanted, "text_id")
    cut_out = F.transform("pieces", lambda p: p.withField("text", F.substring(F.col("text"), p["first"] + 1, p["passages"] + (length - 1))))
    cut = cut.select("text_id", F.explode(cut_out).alias("piece")).select("text_id", "piece.*")

    def search(table: pa.Table) -> pa.Table:
        return _search_shard(table, length, shards)

    def merge(table: pa.Table) -> pa.Table:
        return _merge_shards(table, length)

    sorted_ = stored(cut.groupBy("shard").applyInArrow(search, FOUND), "sorted-passages")
    merged = sorted_.where("slice is not null").select("slice", "sorted").groupBy("slice").applyInArrow(merge, SPANS)

    copies = texts.groupBy("text_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("end"))
    copies = copies.where((F.col("n") > 1) & (F.col("end") >= length)).select("text_id", F.lit(0).alias("start"), "end")
    spans = whole.unionByName(sorted_.where("slice is null").select("text_id", "start", "end")).unionByName(merged).unionByName(copies)
    spans = stored(spans.groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            rows = [_cut_out(text, spans or []) for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True)]
            removed, kept = zip(*rows, strict=True) if rows else ([], [])
            columns = [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(removed, _REMOVED), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(remove, KEPT)


_PASSAGE = pa.struct([("digest", pa.int64()), ("text_id", pa.binary()), ("start", pa.int32()), ("once", pa.bool_())])
_SORTED = pa.list_(_PASSAGE)
_REMOVED = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
