"""Queries over the landed message log ``topic_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.operators import keyed, messages as msg
from tidewell.operators.words import message_words
from tidewell.sources.tables import read_table

#: Topic that carries comma-separated text lines.
LINES_TOPIC = "lines.raw"
#: Labels of the console replay.
REPLAY_GROUP_ID = "something"
REPLAY_CONSUMER_ID = "consumer"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The log without repeated deliveries."""
    return msg.dedup_messages(_log(spark, folder)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"
    )


MESSAGE_DEDUP_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, "timestamp", timestamp_type FROM topic_messages
"""


def message_text_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and payloads as UTF-8 text, every delivered row."""
    return msg.decode_messages(_log(spark, folder))


MESSAGE_TEXT_DECODE_SQL = """
SELECT topic, partition, "offset", utf8_replace(key) AS key_text, utf8_replace(value) AS value_text
FROM topic_messages
"""


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list: payloads that are not valid UTF-8."""
    return msg.undecodable(_log(spark, folder))


UNDECODABLE_MESSAGES_SQL = """
SELECT DISTINCT topic, partition, "offset", value, octet_length(value)::INT AS value_bytes
FROM topic_messages WHERE value IS NOT NULL AND NOT utf8_valid(value)
"""


def message_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of each lines-topic message, with its 0-based position."""
    lines = _log(spark, folder).where(F.col("topic") == LINES_TOPIC)
    lines = msg.dedup_messages(lines.select("topic", "partition", "offset", "value"))
    return message_words(lines, ["topic", "partition", "offset"], with_pos=True).select(
        "topic", "partition", "offset", "pos", "word"
    )


#: Words of a decoded payload ``t`` with JVM split rules, as a DuckDB list expression.
WORDS_EXPR = (
    "CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN [''] WHEN rtrim(t, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(t, ','), ',') END"
)

MESSAGE_TOKENS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", utf8_replace(value) AS t
           FROM topic_messages WHERE topic = 'lines.raw'),
     w AS (SELECT topic, partition, "offset", {WORDS_EXPR} AS ws FROM m)
SELECT topic, partition, "offset", (generate_subscripts(ws, 1) - 1)::INT AS pos, unnest(ws) AS word FROM w
"""


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages created over a minute before the newest earlier message of their partition."""
    return msg.late_messages(_log(spark, folder), 60_000_000)


LATE_MESSAGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", "timestamp", epoch_us("timestamp") AS us FROM topic_messages),
     m AS (SELECT *, max(us) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM d)
SELECT topic, partition, "offset", "timestamp", (mx - us)::BIGINT AS lateness_us FROM m WHERE mx - us > 60000000
"""


def message_key_skew_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, its most frequent key and that key's share of the topic's messages."""
    return msg.key_skew_by_topic(_log(spark, folder))


MESSAGE_KEY_SKEW_BY_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_messages),
     k AS (SELECT topic, key, count(*) AS n FROM d GROUP BY topic, key),
     t AS (SELECT topic, sum(n) AS total FROM k GROUP BY topic),
     r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key) AS rn FROM k WHERE key IS NOT NULL)
SELECT r.topic, r.key, r.n::BIGINT AS messages, (r.n / t.total)::DOUBLE AS share
FROM r JOIN t USING (topic) WHERE rn = 1
"""


def exact_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent keys over every delivered row."""
    return keyed.hot_keys(_log(spark, folder).select("key"), "key", k=3, count_name="rows")


EXACT_HOT_KEYS_SQL = """
SELECT (row_number() OVER (ORDER BY rows DESC, key))::INT AS rank, key, rows FROM (
  SELECT key, count(*)::BIGINT AS rows FROM topic_messages WHERE key IS NOT NULL GROUP BY key) c
ORDER BY rows DESC, key LIMIT 3
"""


def topic_partition_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Topics with their partitions, message counts and offset ranges."""
    return msg.partition_listing(_log(spark, folder))


TOPIC_PARTITION_LISTING_SQL = """
SELECT topic, partition, count(DISTINCT "offset")::BIGINT AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset
FROM topic_messages GROUP BY topic, partition
"""


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated offsets per topic partition."""
    return msg.offset_gaps(_log(spark, folder))


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition, (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS duplicated
FROM topic_messages GROUP BY topic, partition
"""


def approx_value_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 payload size per topic."""
    return msg.value_size_quantiles(_log(spark, folder))


def topic_replay_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the console replay: the whole lines topic, one labelled line per message."""
    lines = msg.dedup_messages(_log(spark, folder).where(F.col("topic") == LINES_TOPIC))
    return msg.render_console_lines(lines, REPLAY_GROUP_ID, REPLAY_CONSUMER_ID)


TOPIC_REPLAY_BATCH_SQL = TOPIC_REPLAY_CONSOLE_SQL = """
SELECT DISTINCT topic, partition, "offset",
  'Topic:' || topic || ', GroupID:something, Consumer ID:consumer, PartitionID:' || partition::VARCHAR ||
  ', Offset:' || "offset"::VARCHAR || ', Message Payload: ' || coalesce(utf8_replace(value), 'null') AS line
FROM topic_messages WHERE topic = 'lines.raw'
"""
