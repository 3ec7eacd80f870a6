"""Quality rules: fixed limits on a document's statistics, then gradient-boosted trees over them.

The trees are fitted to a bounded sample of labelled documents and kept as flat arrays of nodes, so
that a whole batch is scored one level at a time.  For chosen statistics the score may only fall
as they rise: more symbols or repetition never make a document look better.
"""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_UPPER, _END_MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and -1 where the score may only fall as the value rises.
FEATURES = {
    "words (log)": 0,
    "characters a word": 0,
    "symbols a character": -1,
    "repeated lines": -1,
    "words in repeated sequences": -1,
    "capitals a character": -1,
    "exclamation and question marks a word": -1,
    "different words": 0,
}


def _repeat_words(words: list[bytes]) -> int:
    """Words in sequences of three that occur more than once."""
    sequences = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(sequences)) == len(sequences):
        return 0
    counts = Counter(sequences)
    repeated = np.fromiter((counts[s] > 1 for s in sequences), bool, len(sequences))
    within = np.zeros(len(words), bool)
    for i in range(3):
        within[i : i + len(sequences)] |= repeated
    return int(within.sum())


def statistics(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The :data:`COUNTS` and the :data:`FEATURES` of a text; NULL counts as empty."""
    text = text or ""
    data = text.encode(errors="replace")
    words = data.split()  # at the six ASCII blanks
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated_lines, repeated = len(lines) - len(set(lines)), _repeat_words(words)
    n, size = max(len(words), 1), max(len(data), 1)
    features = (
        float(np.log1p(len(words))),
        chars / n,
        symbols / size,
        repeated_lines / max(len(lines), 1),
        repeated / n,
        1 - len(data.translate(None, _UPPER)) / size if data else 0.0,
        (len(data) - len(data.translate(None, _END_MARKS))) / n,
        len(set(words)) / n,
    )
    return (len(words), chars, symbols, repeated_lines, repeated), features


def base_failed(n_words: int, repeat_words: int) -> bool:
    """Too short, or more than half of it repeated."""
    return n_words < 50 or 100 * repeat_words > 50 * n_words


@dataclasses.dataclass(frozen=True)
class Trees:
    """Complete binary trees: ``feature`` and ``limit`` of the inner nodes, level by level, and
    ``value`` of the leaves."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(rows), "i8")
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += value[node - len(feature)] if len(rows) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> Trees:
    """Fit boosted trees for the logistic loss on histograms of the features.

    ``signs`` hold 1 or -1 for features whose rise may only raise or lower the score.  A split that
    breaks this is not taken, and the leaves on either side of one that is stay on their side of
    its middle.  Rows of one class only give a constant score.
    """
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.999
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, limit = np.zeros((trees, inner), "i8"), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(np.unique(good)) < 2:
        return Trees(start, feature, limit, value)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)]
    total = np.full(len(rows), start)

    def weight(gradient: np.ndarray, curve: np.ndarray) -> np.ndarray:
        return gradient / (curve + 1.0)

    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curve = good - chance, chance * (1 - chance)
        members, bounds = {0: np.arange(len(rows))}, {0: (-np.inf, np.inf)}
        for node in range(inner):
            own, (low, high), best = members.pop(node), bounds.pop(node), (1e-6, None)
            g, h = gradient[own].sum(), curve[own].sum()
            for f, sign in enumerate(signs):
                left_g = np.bincount(binned[f][own], gradient[own], len(cuts[f]) + 1).cumsum()[:-1]
                left_h = np.bincount(binned[f][own], curve[own], len(cuts[f]) + 1).cumsum()[:-1]
                left = np.clip(weight(left_g, left_h), low, high)
                right = np.clip(weight(g - left_g, h - left_h), low, high)
                gain = left_g * left_g / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g * g / (h + 1)
                gain[(sign * (right - left) < 0) | (left_h < 1) | (h - left_h < 1)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = gain[k], (f, k, (left[k] + right[k]) / 2)
            left_bounds = right_bounds = low, high
            goes_right = np.zeros(len(own), bool)
            if best[1]:
                f, k, middle = best[1]
                feature[tree, node], limit[tree, node] = f, cuts[f][k]
                goes_right = binned[f][own] > k
                if signs[f] < 0:
                    left_bounds, right_bounds = (middle, high), (low, middle)
                elif signs[f] > 0:
                    left_bounds, right_bounds = (low, middle), (middle, high)
            members |= {2 * node + 1: own[~goes_right], 2 * node + 2: own[goes_right]}
            bounds |= {2 * node + 1: left_bounds, 2 * node + 2: right_bounds}
        for node, own in members.items():
            leaf = np.clip(weight(gradient[own].sum(), curve[own].sum()), *bounds[node]) * rate
            value[tree, node - inner] = leaf
            total[own] += leaf
    return Trees(start, feature, limit, value)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit the trees to ``docs(doc_id, text)`` by ``labels(doc_id, quality)``.

    At most ``max_rows`` labelled documents, chosen by a hash of their id, are used; no others
    reach the driver.  Without labels every document gets the same high score.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py())[1] for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"quality": batch["quality"], "features": pa.array(found, pa.list_(pa.float64()))})

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    table = rows.mapInArrow(features, "quality int, features array<double>").limit(2 * max_rows).toArrow()
    found = np.array(table["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    good = table["quality"].to_numpy().astype(float)
    order = np.lexsort([*found.T, good])  # tasks end in any order
    return fit_trees(found[order], good[order], list(FEATURES.values()))


JUDGED = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean, score double"


def judge_quality(docs: DataFrame, trees: Trees, least_score: float = 0.5) -> DataFrame:
    """Statistics and verdict for each of ``docs(doc_id, text)``: :data:`JUDGED`.

    A document is kept if it passes the fixed limits and scores at least ``least_score``.  NULL and
    empty texts have no words and fail.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py()) for text in batch["text"]]
            counts = np.array([c for c, _ in found], "i8").reshape(-1, len(COUNTS))
            scores = trees.scores(np.array([f for _, f in found], float).reshape(-1, len(FEATURES)))
            failed = np.array([base_failed(c[0], c[4]) for c, _ in found], bool)
            columns = {"doc_id": batch["doc_id"]} | {name: pa.array(counts[:, i]) for i, name in enumerate(COUNTS)}
            columns |= {"base_failed": pa.array(failed), "kept": pa.array(~failed & (scores >= least_score))}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(scores)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, JUDGED)


def keep_good(docs: DataFrame, trees: Trees, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`judge_quality` would keep."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py()) for text in batch["text"]]
            scores = trees.scores(np.array([f for _, f in found], float).reshape(-1, len(FEATURES)))
            failed = np.array([base_failed(c[0], c[4]) for c, _ in found], bool)
            yield batch.filter(pa.array(~failed & (scores >= least_score)))

    return docs.mapInArrow(good, docs.schema)
