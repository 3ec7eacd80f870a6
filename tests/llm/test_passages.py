"""Removal of repeated passages, against a count of every passage."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.conftest import data_dir

from tidewell.llm import passages, queries


def without_repeats(texts, length):
    """Number of removed stretches and what is left of each text."""
    digest = [[hash(text[i : i + length]) for i in range(len(text) - length + 1)] for text in texts]
    times, found = Counter(d for row in digest for d in row), []
    for text, row in zip(texts, digest, strict=True):
        covered = np.zeros(len(text) + 1, int)
        for i, d in enumerate(row):
            if times[d] > 1:
                covered[i] += 1
                covered[i + length] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        n = np.count_nonzero(gone & ~np.append(False, gone[:-1]))
        found.append((n, bytes(np.frombuffer(text, "u1")[~gone])))
    return found


#: Texts of two letters, and parts of one text.
NOISE = "".join(random.Random(1).choices("abcdefgh", k=120))
texts_alike = st.text("ab", min_size=1, max_size=40) | st.tuples(st.integers(0, 80), st.integers(1, 40)).map(lambda p: NOISE[p[0] :][: p[1]])


@settings(max_examples=300, deadline=None)
@given(st.lists(texts_alike, min_size=1, max_size=6), st.integers(8, 15))
def test_sorted_suffixes(texts, length):
    text, ends = np.frombuffer("".join(texts).encode(), "u1"), np.cumsum(list(map(len, texts)))
    starts = [0, *ends.tolist()]
    suffixes = [(t[i:], k, starts[k] + i) for k, t in enumerate(texts) for i in range(len(t))]
    found = passages.Suffixes(text, ends)
    assert found.order.tolist() == [place for *_, place in sorted(suffixes)]
    times = Counter(s[:length] for s, *_ in suffixes)
    assert found.repeated(length)[0].tolist() == [len(s) >= length and times[s[:length]] > 1 for s, *_ in suffixes]


def test_memory_of_sorted_suffixes():
    """Several tasks of an executor sort suffixes at once, beside its heap."""
    text = np.tile(np.random.default_rng(0).integers(97, 123, 100_000).astype("u1"), 3)
    tracemalloc.start()
    try:
        passages.Suffixes(text, np.arange(1000, len(text) + 1, 1000)).repeated(400)
        assert tracemalloc.get_traced_memory()[1] < 80 * len(text)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    docs = pq.read_table(data_dir(f"{folder}/documents.parquet")).to_pylist()
    texts = [(doc["text"] or "").encode() for doc in docs]
    expected = [
        (doc["doc_id"], len(text), len(text) - len(kept), n, hashlib.sha256(kept).hexdigest())
        for doc, text, (n, kept) in zip(docs, texts, without_repeats(texts, 400), strict=True)
    ]
    found = queries.repeated_passage_removal(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert sum(row.n_spans for row in found) > 10


@pytest.mark.parametrize("shard_bytes", [1_000, 100_000_000])
def test_shards_of_any_size(spark, shard_bytes):
    """Passages shared by many texts between others, so that small shards must split their anchors."""
    rng = random.Random(2)

    def noise(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared, chorus = noise(90), noise(150)
    texts = [noise(rng.randrange(60)) + shared[: rng.randrange(60, 90)] + noise(rng.randrange(60)) for _ in range(200)]
    texts += [chorus] * 20 + [noise(9) + chorus[i:] for i in range(20)] + ["a" * 200, "ab" * 100, None, "", "x", noise(3000) * 2]
    docs = spark.createDataFrame([(i % 50, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, first int")
    found = passages.remove_repeated_passages(docs, 64, shard_bytes).collect()
    plain = [(text or "").encode() for text in texts]
    expected = [(i % 50, len(t), n, kept) for i, (t, (n, kept)) in enumerate(zip(plain, without_repeats(plain, 64), strict=True))]
    assert sorted((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in found) == sorted(expected)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeated_passages(docs).collect() == []
