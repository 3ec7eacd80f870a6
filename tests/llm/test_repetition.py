"""Runs of repeated words, against a search of every period."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewell.llm import repetition


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        for same, group in itertools.groupby(range(len(words) - q), lambda i: words[i] == words[i + q]):
            places = list(group)
            if same and len(places) + q >= max(repetition.LEAST_WORDS, 2 * q):
                found.setdefault((places[0], places[-1] + q + 1), q)
    return sorted((start, q, end) for (start, end), q in found.items())


pieces = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9)).map(lambda p: p[0] * p[1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(pieces, max_size=4).map(lambda p: list(itertools.chain(*p))), min_size=1, max_size=4))
def test_runs_of_several_texts(texts):
    words = np.array([w for text in texts for w in text], "i8")
    owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    before = np.cumsum([0, *map(len, texts)]).tolist()
    expected = [[at + start, at + end, q] for at, text in zip(before, texts, strict=False) for start, q, end in runs_of(text)]
    assert repetition.find_runs(words, owner).tolist() == expected


def test_grammar_spells_out_each_text():
    rng = np.random.default_rng(1)
    words, owner = rng.integers(0, 3, 500), np.repeat(np.arange(5), 100)
    symbols = repetition.grammar(words, owner)
    whole = symbols.start[symbols.size == 100]
    assert sorted(whole.tolist()) == [0, 100, 200, 300, 400]
    spelled = {}
    for symbol, start, size in zip(symbols.symbol, symbols.start, symbols.size, strict=True):
        assert spelled.setdefault(symbol, words[start : start + size].tolist()) == words[start : start + size].tolist()
    assert len(spelled) < len(symbols.symbol)


def test_odd_texts(spark):
    chorus = " ".join(["la"] * 12)
    rows = [(1, None), (2, ""), (3, " \n "), (4, f" {chorus}\n"), (4, f" {chorus}\n"), (None, f"é {chorus} \x0b é"), (5, "x" * 100_000)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    found = sorted((tuple(r) for r in repetition.collapse_runs(docs).collect()), key=repr)
    run, later = [(0, 12, 1)], [(1, 12, 1)]
    expected = [(1, [], ""), (2, [], ""), (3, [], ""), (4, run, "la"), (4, run, "la"), (5, [], "x" * 100_000), (None, later, "é la é")]
    assert found == sorted(expected, key=repr)
    assert repetition.collapse_runs(docs.limit(0)).collect() == []


def test_batches_are_cut_by_size():
    size = repetition.BATCH_BYTES
    texts = pa.array(["a" * (size // 2)] * 5 + [None, "b" * 3 * size, "c"])
    edges = list(repetition._slices(texts))
    assert edges[0][0] == 0 and edges[-1][1] == len(texts)
    assert all(a[1] == b[0] for a, b in itertools.pairwise(edges)) and len(edges) >= 4
