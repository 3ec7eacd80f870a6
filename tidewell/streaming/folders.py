"""Streaming jobs over watched folders: publishing file lines to a topic, and ingesting
people files into a typed table."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.text import decode_utf8, encode_utf8
from tidewell.operators import people as pp, words as wd
from tidewell.sources.files import whole_file_stream
from tidewell.sources.growing import growing_file_lines
from tidewell.streaming.runner import BatchFolders, MultiBatchFolders, run_available_now, start_stream

PUBLISHER_KEY = b"11"


def start_publisher(
    spark: SparkSession,
    root: str,
    checkpoint: str,
    *,
    sink: str | None = None,
    kafka_servers: str | None = None,
    topic: str = "lines.in",
    folders_glob: str = "inbox/*",
    name_contains: str = "test",
    key: bytes = PUBLISHER_KEY,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Publish every line of each new matching file as one message ``(topic, key, value)``.

    Watched folders are ``root/folders_glob``; files directly inside them whose name
    contains ``name_contains`` (and does not start with ``_`` or ``.``) are read once each
    (the checkpoint remembers them across restarts), oldest first.  Each file is read whole
    and cut at ``\n`` (CRLF files lose the ``\r``), so a ``\r`` inside a line stays text.
    Messages go to Kafka when ``kafka_servers`` is given, otherwise to Parquet message files
    in ``sink``.  With ``every`` the folders are looked through at that interval until the query is
    stopped, without it once.  A read or send error fails the run.
    """
    files = whole_file_stream(spark, root, f"{folders_glob}/*{name_contains}*", max_files_per_trigger, archive_dir)
    depth = len(folders_glob.strip("/").split("/")) + 1
    direct = files.where(F.size(F.split("path", "/")) == depth)
    lines = file_lines(direct)
    messages = lines.select(F.lit(topic).alias("topic"), F.lit(key).alias("key"), encode_utf8("line").alias("value"))
    if kafka_servers:
        options = {"kafka.bootstrap.servers": kafka_servers}
        return start_stream(messages, checkpoint, fmt="kafka", options=options, every=every)
    if sink is None:
        raise ValueError("give a Kafka bootstrap address or a sink folder")
    return start_stream(messages, checkpoint, sink=sink, every=every)


def publish_folder(spark: SparkSession, root: str, checkpoint: str, *, sink: str, **settings) -> DataFrame:
    """Run :func:`start_publisher` over the files that are there; returns all messages of ``sink``."""
    start_publisher(spark, root, checkpoint, sink=sink, **settings).awaitTermination()
    return spark.read.schema(MESSAGE_LINES).parquet(sink)


def start_following(
    spark: SparkSession,
    root: str,
    checkpoint: str,
    *,
    sink: str | None = None,
    kafka_servers: str | None = None,
    topic: str = "lines.in",
    folders_glob: str = "inbox/*",
    name_contains: str = "test",
    key: bytes = PUBLISHER_KEY,
    every: str | None = "1 second",
    **settings,
) -> StreamingQuery:
    """Publish every finished line of matching files that keep growing, each line once.

    Unlike :func:`start_publisher`, which sends a file once as it stands, this goes on in each file
    where it was left, also after a restart with the same ``checkpoint``; large files are read by
    several tasks.  Each message carries the file and the line's first byte: as columns ``path`` and
    ``byte_start`` in ``sink``, as headers of these names in Kafka.  ``settings`` go to
    :func:`tidewell.sources.growing.growing_file_lines`.
    """
    lines = growing_file_lines(spark, root, f"{checkpoint}-positions", folders_glob, name_contains, **settings)
    message = [F.lit(topic).alias("topic"), F.lit(key).alias("key"), F.col("line").alias("value")]
    if kafka_servers:
        place = [F.struct(F.lit(c).alias("key"), encode_utf8(F.col(c).cast("string")).alias("value")) for c in ("path", "byte_start")]
        options = {"kafka.bootstrap.servers": kafka_servers}
        return start_stream(lines.select(*message, F.array(*place).alias("headers")), checkpoint, fmt="kafka", options=options, every=every)
    if sink is None:
        raise ValueError("give a Kafka bootstrap address or a sink folder")
    return start_stream(lines.select(*message, "path", "byte_start"), checkpoint, sink=sink, every=every)


def followed_lines(spark: SparkSession, sink: str) -> DataFrame:
    """``path, byte_start, line`` of all messages that :func:`start_following` wrote to ``sink``."""
    messages = spark.read.schema(f"{MESSAGE_LINES}, path string, byte_start bigint").parquet(sink)
    return messages.select("path", "byte_start", decode_utf8("value").alias("line"))


MESSAGE_LINES = "topic string, key binary, value binary"
#: Seconds that the counts written with each batch cover.
RECENT_SECONDS = 20


@dataclasses.dataclass(frozen=True)
class FolderWordTotals:
    """A publisher of folder lines and a word count of what it publishes, both running until
    stopped.  Every batch writes the counts of its own lines with the time it began, and those of the
    last 20 seconds to ``<out>/recent``."""

    spark: SparkSession
    publisher: StreamingQuery
    counter: StreamingQuery
    counts: BatchFolders

    @classmethod
    def start(cls, spark: SparkSession, root: str, out: str, **settings) -> FolderWordTotals:
        """Look for new files below ``root`` every second and count words every 2 seconds.

        ``out`` holds the messages, the counts and the checkpoints; starting again with the same
        folders goes on where the last run was stopped.
        """
        messages = f"{out}/messages"
        publisher = start_publisher(spark, root, f"{out}/publisher", sink=messages, every="1 second", **settings)

        def count(batch: DataFrame) -> DataFrame:
            words = wd.message_words(batch.withColumn("at", F.current_timestamp()), ["at"])
            return words.groupBy("at", "word").agg(F.count(F.lit(1)).alias("count"))

        counts = BatchFolders(f"{out}/counts", count)
        counts.prepare(spark, "at timestamp, word string, count bigint")
        recent = BatchFolders(f"{out}/recent", lambda batch: _recent(counts.read(spark), RECENT_SECONDS))

        def write(batch: DataFrame, batch_id: int) -> None:
            counts(batch, batch_id)
            recent(batch, batch_id)

        # The folder itself, not its files: so the publisher's log hides what unfinished batches left.
        stream = spark.readStream.schema(MESSAGE_LINES).parquet(messages)
        counter = start_stream(stream, f"{out}/counter", foreach_batch=write, every="2 seconds")
        return cls(spark, publisher, counter, counts)

    def totals(self) -> DataFrame:
        """``word, count`` over everything published so far."""
        counts = self.counts.read(self.spark)
        return counts.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))

    def recent(self, seconds: int = 20) -> DataFrame:
        """``word, count`` over the lines counted in the last ``seconds``."""
        return _recent(self.counts.read(self.spark), seconds)

    def finish(self) -> None:
        """Publish and count the files that are there now, then stop."""
        self.publisher.processAllAvailable()
        self.counter.processAllAvailable()
        self.stop()

    def stop(self) -> None:
        self.publisher.stop()
        self.counter.stop()


def _recent(counts: DataFrame, seconds: int) -> DataFrame:
    """``word, count`` over the counts of the last ``seconds``."""
    recent = counts.where(F.col("at") > F.current_timestamp() - F.make_dt_interval(secs=F.lit(seconds)))
    return recent.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def file_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, line`` from whole files ``path, content``.

    Lines end at ``\n``; in a file whose every line ending is ``\r\n`` the ``\r`` is part of
    the ending and removed, while in other files a ``\r`` is text and kept.  A final line
    ending adds no empty line.
    """
    content = F.col("content")
    crlf = F.size(F.split(content, "\r\n", -1)) == F.size(F.split(content, "\n", -1))
    pieces = F.when(crlf, F.split(content, "\r\n", -1)).otherwise(F.split(content, "\n", -1))
    pieces = F.when(content.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("path", F.posexplode(pieces).alias("i", "line")).select(
        "path", (F.col("i") + 1).cast("int").alias("line_no"), "line"
    )


def typed_people_lines(lines: DataFrame) -> DataFrame:
    """People file lines (JSON by ``.json`` suffix, CSV with a header by ``.csv``) bound to Person:
    ``path, line_no, name, age`` and, for a rejected line, ``line`` and ``reason``."""
    checked = pp.check_json_lines(lines.where(F.col("path").endswith(".json")), keep=["path", "line_no", "line"])
    reason = F.lit("not a Person JSON record").alias("reason")
    json_people = checked.select("path", "line_no", "name", "age", "line", "status", reason)
    csv_lines = lines.where(F.col("path").endswith(".csv"))
    records = pp.typed_csv(pp.parse_csv_files(csv_lines, pp.csv_header_width(csv_lines), keep=["line"]), keep=["line"])
    reason = F.lit("age is not a 64-bit integer").alias("reason")
    csv_people = records.select("path", "line_no", "name", "age", "line", "status", reason)
    bad = F.col("status") == "bad"
    return json_people.unionByName(csv_people).select(
        "path", "line_no", "name", "age", F.when(bad, F.col("line")).alias("line"), F.when(bad, F.col("reason")).alias("reason")
    )


def ingest_people(
    spark: SparkSession,
    root: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_glob: str = "people/*",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest new people files (CSV and JSON) into a typed table, rejected lines into a
    quarantine table; each file is processed once, also across restarts."""
    files = whole_file_stream(spark, root, files_glob, max_files_per_trigger)

    good = BatchFolders(table, lambda b: b.where("reason IS NULL").select("path", "line_no", "name", "age"))
    bad = BatchFolders(quarantine, lambda b: b.where("reason IS NOT NULL").select("path", "line_no", "line", "reason"))
    both = MultiBatchFolders([good, bad])

    def land(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch).persist()
        try:
            both(typed_people_lines(lines), batch_id)
        finally:
            lines.unpersist()

    good.prepare(spark, "path string, line_no int, name string, age bigint")
    bad.prepare(spark, "path string, line_no int, line string, reason string")
    run_available_now(files, checkpoint, foreach_batch=land)
    return good.read(spark).select("path", "line_no", "name", "age")
