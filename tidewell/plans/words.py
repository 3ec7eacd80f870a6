"""Word statistics of the lines topic: per-period counts, windows, top words and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.functions.timeutil import utc_date, utc_trunc
from tidewell.operators import messages as msg, words as wd
from tidewell.plans.messages import LINES_TOPIC, WORDS_EXPR
from tidewell.sources.tables import read_table

#: The sliding window of the word count: 20 s wide, advancing every 2 s.
WIDTH, SLIDE = "20 seconds", "2 seconds"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages").where(F.col("topic") == LINES_TOPIC)


def _unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    return msg.dedup_messages(_lines(spark, folder).select("topic", "partition", "offset", "value", "timestamp"))


def word_count_by_topic_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily word frequencies, each logged message counted once."""
    words = wd.message_words(_unique_lines(spark, folder), ["timestamp"])
    return wd.counts_by(words, utc_date("timestamp"), "day")


_UNIQUE_WORDS = f"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", "timestamp", utf8_replace(value) AS t
           FROM topic_messages WHERE topic = 'lines.raw')
SELECT "timestamp", unnest({WORDS_EXPR}) AS word FROM m
"""

_ALL_WORDS = f"""
WITH m AS (SELECT "timestamp", utf8_replace(value) AS t FROM topic_messages WHERE topic = 'lines.raw')
SELECT "timestamp", unnest({WORDS_EXPR}) AS word FROM m
"""

WORD_COUNT_BY_TOPIC_DAY_SQL = f"""
SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, word, count(*)::BIGINT AS count
FROM ({_UNIQUE_WORDS}) w GROUP BY 1, 2
"""


def hourly_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent words of every UTC hour."""
    words = wd.message_words(_unique_lines(spark, folder), ["timestamp"])
    counts = wd.counts_by(words, utc_trunc("timestamp", "hour"), "hour")
    return wd.top_words(counts, ["hour"], 5).select("hour", "rank", "word", "count")


HOURLY_TOP_WORDS_SQL = f"""
SELECT hour, rank, word, count FROM (
  SELECT hour, word, count, (row_number() OVER (PARTITION BY hour ORDER BY count DESC, word))::INT AS rank
  FROM (SELECT date_trunc('hour', "timestamp") AS hour, word, count(*)::BIGINT AS count
        FROM ({_UNIQUE_WORDS}) w GROUP BY 1, 2) c) r
WHERE rank <= 5
"""


def approx_distinct_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per UTC hour (repeated deliveries cannot change it)."""
    words = wd.message_words(_lines(spark, folder), ["timestamp"])
    return wd.distinct_words(words, utc_trunc("timestamp", "hour"), "hour")


def approx_word_frequency_top(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 1% of all words, with their counts."""
    words = wd.message_words(_unique_lines(spark, folder), [])
    return wd.heavy_hitters(words, 0.01)


def tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per consecutive 2-second window of event time, every delivered row counted."""
    words = wd.message_words(_lines(spark, folder), ["timestamp"])
    return wd.tumbling_counts(words, "timestamp", SLIDE)


TUMBLING_WORD_COUNT_SQL = f"""
SELECT to_timestamp((epoch_us("timestamp") // 2000000) * 2) AS window_start,
       to_timestamp((epoch_us("timestamp") // 2000000) * 2 + 2) AS window_end, word, count(*)::BIGINT AS count
FROM ({_ALL_WORDS}) w GROUP BY 1, 2, 3
"""


def sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the 20 s / 2 s sliding word count over every delivered row."""
    words = wd.message_words(_lines(spark, folder), ["timestamp"])
    return wd.sliding_counts(words, "timestamp", WIDTH, SLIDE)


SLIDING_WORD_COUNTS_SQL = f"""
SELECT to_timestamp((p + i) * 2 - 20) AS window_start, to_timestamp((p + i) * 2) AS window_end, word,
       count(*)::BIGINT AS count
FROM (SELECT epoch_us("timestamp") // 2000000 AS p, word FROM ({_ALL_WORDS}) w) x, range(1, 11) r(i)
GROUP BY 1, 2, 3
"""


def window_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of every sliding window."""
    counts = sliding_word_counts(spark, folder)
    return wd.top_words(counts, ["window_end"], 10).select("window_end", "rank", "word", "count")


WINDOW_TOP_WORDS_SQL = f"""
SELECT window_end, rank, word, count FROM (
  SELECT *, (row_number() OVER (PARTITION BY window_end ORDER BY count DESC, word))::INT AS rank
  FROM ({SLIDING_WORD_COUNTS_SQL}) s) r
WHERE rank <= 10
"""
