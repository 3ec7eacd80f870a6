"""Operators over message frames (``topic, partition, offset, key, value, timestamp, ...``).

A repeated delivery is an identical row with the same ``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewell.functions.text import decode_utf8, format_message_line, is_valid_utf8
from tidewell.functions.timeutil import utc_trunc
from tidewell.operators.ranking import prefix_max_before
from tidewell.sources.topics import MESSAGE_ID


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; repeated deliveries are dropped.

    A repeated delivery is an identical row, so whole-row ``distinct`` gives the same rows as
    de-duplicating on the id columns, and it plans as a hash aggregation (keeping the first
    of several binary or string columns would need a sort-based one).  Project before
    calling, keeping the id columns, so the shuffle carries only the needed columns.
    """
    missing = [c for c in MESSAGE_ID if c not in messages.columns]
    if missing:
        raise ValueError(f"message id columns missing: {missing}")
    return messages.distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Keys and payloads as UTF-8 text (malformed bytes become U+FFFD; NULL stays NULL)."""
    return messages.select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages whose payload is present but not valid UTF-8, with its byte length."""
    bad = messages.where(F.col("value").isNotNull() & ~is_valid_utf8("value"))
    return dedup_messages(bad.select(*MESSAGE_ID, "value")).select(
        *MESSAGE_ID, "value", F.octet_length("value").alias("value_bytes")
    )


def late_messages(messages: DataFrame, tolerance_us: int = 60_000_000) -> DataFrame:
    """Messages created more than ``tolerance_us`` before the newest earlier message of
    their partition: ``topic, partition, offset, timestamp, lateness_us``.

    "Earlier" means a smaller offset; repeated deliveries share an offset and never count
    against each other.  The running maximum is computed blockwise (see
    :func:`prefix_max_before`), so a busy partition is not scanned by one task.
    """
    slim = messages.select(*MESSAGE_ID, "timestamp", F.unix_micros("timestamp").alias("_us"))
    with_max = prefix_max_before(slim, ["topic", "partition"], "offset", "_us", "_max_before")
    late = with_max.where(F.col("_max_before") - F.col("_us") > tolerance_us)
    return dedup_messages(
        late.select(*MESSAGE_ID, "timestamp", (F.col("_max_before") - F.col("_us")).alias("lateness_us"))
    )


def key_skew_by_topic(messages: DataFrame) -> DataFrame:
    """Per topic, the most frequent non-NULL key (ties: smallest key in byte order), its
    message count and its share of all the topic's messages."""
    per_key = dedup_messages(messages.select(*MESSAGE_ID, "key")).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.expr(
        "min_by(named_struct('key', key, 'n', n), named_struct('neg', -n, 'key', key)) FILTER (WHERE key IS NOT NULL)"
    )
    per_topic = per_key.groupBy("topic").agg(best.alias("best"), F.sum("n").alias("total"))
    return per_topic.where(F.col("best").isNotNull()).select(
        "topic",
        F.col("best.key").alias("key"),
        F.col("best.n").alias("messages"),
        (F.col("best.n") / F.col("total")).cast("double").alias("share"),
    )


def partition_listing(messages: DataFrame) -> DataFrame:
    """Per topic and partition with messages: distinct offsets, first and last offset."""
    return messages.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic and partition: offsets missing between first and last, and repeated rows."""
    return messages.groupBy("topic", "partition").agg(
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing"),
        (F.count(F.lit(1)) - F.count_distinct("offset")).alias("duplicated"),
    )


def value_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of payload byte length per topic.

    ``percentile_approx`` merges mergeable quantile summaries, so it aggregates partially in
    every task; rank error is at most ``n / accuracy``.
    """
    sizes = dedup_messages(messages.select(*MESSAGE_ID, F.octet_length("value").alias("size"))).where("size IS NOT NULL")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("topic").agg(q.alias("q")).select(
        "topic",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def render_console_lines(messages: DataFrame, group_id: str, consumer_id: str) -> DataFrame:
    """Each message as one labelled line, the payload decoded (``null`` when absent)."""
    return messages.select(
        *MESSAGE_ID,
        format_message_line("topic", group_id, consumer_id, "partition", "offset", decode_utf8("value")).alias("line"),
    )


def throughput(messages: DataFrame) -> DataFrame:
    """Rows, payload bytes and tombstones per topic and UTC minute."""
    return messages.groupBy("topic", utc_trunc("timestamp", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )
