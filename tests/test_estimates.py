"""Approximate and open-ended queries, checked against exact values within their tolerance."""

import math

import pytest

from tests.compare import duck
from tests.conftest import data_dir
from tidewell.plans import messages, streams, words

FOLDERS = ["sf0.01", "odd"]

_WORDS = """
SELECT date_trunc('hour', "timestamp") AS hour, unnest(CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN ['']
       WHEN rtrim(t, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(t, ','), ',') END) AS word
FROM (SELECT DISTINCT topic, partition, "offset", "timestamp", utf8_replace(value) AS t
      FROM topic_messages WHERE topic = 'lines.raw')
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(f"SELECT hour, count(DISTINCT word) FROM ({_WORDS}) GROUP BY 1").fetchall())
    got = {r.hour: r.distinct_words for r in words.approx_distinct_words_per_hour(spark, path).collect()}
    assert len(got) == len(exact)
    for hour, n in exact.items():
        key = hour.replace(tzinfo=None) if hour.tzinfo else hour
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_meet_their_bounds(spark, folder):
    path = data_dir(folder)
    counts = dict(duck(path).execute(f"SELECT word, count(*) FROM ({_WORDS}) GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.word: r.est_count for r in words.approx_word_frequency_top(spark, path).collect()}
    for w, c in counts.items():
        if c >= 0.011 * total:
            assert w in got
        if c < 0.009 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_size_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    sizes = {}
    for topic, n in duck(path).execute(
        'SELECT topic, octet_length(value) FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_messages) '
        "WHERE value IS NOT NULL"
    ).fetchall():
        sizes.setdefault(topic, []).append(n)
    got = {r.topic: r for r in messages.approx_value_size_quantiles(spark, path).collect()}
    assert set(got) == set(sizes)
    for topic, values in sizes.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[topic][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_tolerant_counts_never_exceed_full_counts(spark, folder):
    path = data_dir(folder)
    late = streams.late_tolerant_word_count(spark, path)
    full = words.sliding_word_counts(spark, path)
    over = late.join(full.withColumnRenamed("count", "full"), ["window_start", "window_end", "word"], "left")
    assert over.where("full IS NULL OR count > full").count() == 0
    assert late.count() > 0
