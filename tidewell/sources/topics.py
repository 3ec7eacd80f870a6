"""Message-log sources and sinks.

A message frame has the columns of a Kafka record:
``topic, partition, offset, key (binary), value (binary), timestamp, timestamp_type``.
The same transforms run over a live Kafka subscription or over landed Parquet files of
message frames, which is how logs are replayed offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "timestamp timestamp, timestamp_type int"
)

#: Columns that identify one message in the log; repeated deliveries share them.
MESSAGE_ID = ["topic", "partition", "offset"]


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed message files as a stream; every existing file counts as the earliest offset.

    ``path`` is a folder of Parquet files or a pattern; a checkpoint remembers which files were
    read, so a restart only reads new files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to a comma-separated topic list on Kafka (needs the Kafka connector jar)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", "key", "value", "timestamp", F.col("timestampType").alias("timestamp_type")
    )


def subscribe(messages: DataFrame, topics: str | list[str]) -> DataFrame:
    """Keep the messages of the listed topics (a comma-separated string or a list); exact match."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return messages.where(F.col("topic").isin(names))
