"""Streaming jobs.  Each takes a streaming DataFrame of message frames (or of files) and
folders for its outputs and checkpoint, processes what is available, and returns the
job's result read back from its sink.

Windowed counts are kept as per-batch partial counts (see ``BatchFolders``) and summed when
read: every delivered row is counted exactly once, however late it arrives (the watermarked count
drops what comes too late), and those streams hold no window state.  Jobs that drop repeated deliveries keep the ids already processed in
a Parquet ledger partitioned by day (see ``DeliveryLedger``) instead of streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.text import decode_utf8
from tidewell.functions.timeutil import utc_date
from tidewell.operators import messages as msg, people as pp, words as wd
from tidewell.operators.ranking import top_k_per_group
from tidewell.sources.topics import MESSAGE_ID, subscribe
from tidewell.streaming.runner import (
    BatchFolders,
    DeliveryLedger,
    MultiBatchFolders,
    run_available_now,
    start_stream,
)

PANE_SCHEMA = "pane bigint, word string, count bigint"
#: Pane counts that one task sorts in memory.
PANES_A_TASK = 250_000


def _words(batch: DataFrame, topic: str) -> DataFrame:
    return wd.message_words(batch.where(F.col("topic") == topic), ["timestamp"])


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint"


def start_sliding_word_count(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    topic: str = "lines.raw",
    width: str = "20 seconds",
    slide: str = "2 seconds",
    preview: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Count each word of ``topic`` over ``width`` windows sliding by ``slide`` (event time).

    Each batch writes the window counts of its own rows to ``<out>/windows`` and shows the first
    ``preview``; :func:`read_sliding_word_count` adds them up.  Rows are counted once for each
    ``slide`` and those counts are spread over the ``width / slide`` windows that cover them, which
    is cheaper than spreading every row.  With ``every`` the job runs until it is stopped.
    """
    def windows(batch: DataFrame) -> DataFrame:
        return wd.windows_from_panes(wd.pane_counts(_words(batch, topic), "timestamp", slide), width, slide)

    sink = BatchFolders(f"{out}/windows", windows)
    sink.prepare(stream.sparkSession, WINDOW_SCHEMA)

    def write_and_show(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        if preview:
            print(f"batch {batch_id}: first {preview} window counts")
            batch.sparkSession.read.parquet(f"{sink.path}/batch_id={batch_id}").show(preview, truncate=False)

    return start_stream(stream, checkpoint, foreach_batch=write_and_show, every=every)


def read_sliding_word_count(spark: SparkSession, out: str) -> DataFrame:
    """The window counts so far: ``window_start, window_end, word, count``.

    A batch holds each count once, so there is nothing to add up within a task before the shuffle,
    and nothing at all while one batch holds everything.
    """
    counts = BatchFolders(f"{out}/windows", lambda b: b).read(spark)
    if counts.select("batch_id").distinct().count() < 2:
        return counts.drop("batch_id")
    return counts.repartition("window_end", "word").groupBy("window_start", "window_end", "word").agg(F.sum("count").cast("bigint").alias("count"))


def sliding_word_count(stream: DataFrame, out: str, checkpoint: str, topic: str = "lines.raw", **settings) -> DataFrame:
    """Run :func:`start_sliding_word_count` over what is there and return its window counts."""
    start_sliding_word_count(stream, out, checkpoint, topic, **settings).awaitTermination()
    return read_sliding_word_count(stream.sparkSession, out)


def sliding_word_count_incremental(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    topic: str = "lines.raw",
    width: str = "20 seconds",
    slide: str = "2 seconds",
) -> DataFrame:
    """The same sliding count kept as per-batch *pane* counts (one ``slide``-wide pane each).

    Moving a window adds the entering pane and subtracts the leaving one; panes are counted once per
    batch instead of expanding every row into all of its windows.  Zero counts never appear.
    """
    sink = BatchFolders(f"{out}/panes", lambda b: wd.pane_counts(_words(b, topic), "timestamp", slide))
    sink.prepare(stream.sparkSession, PANE_SCHEMA)
    run_available_now(stream, checkpoint, foreach_batch=sink)
    return wd.windows_from_panes(sink.read(stream.sparkSession), width, slide)


def tumbling_word_count(
    stream: DataFrame, out: str, checkpoint: str, topic: str = "lines.raw", width: str = "2 seconds"
) -> DataFrame:
    """Word counts per consecutive ``width`` window of event time, kept as per-batch partials."""
    sink = BatchFolders(f"{out}/partials", lambda b: wd.tumbling_counts(_words(b, topic), "timestamp", width))
    sink.prepare(stream.sparkSession, WINDOW_SCHEMA)
    run_available_now(stream, checkpoint, foreach_batch=sink)
    return sink.read(stream.sparkSession).groupBy("window_start", "window_end", "word").agg(
        F.sum("count").cast("bigint").alias("count")
    )


def late_tolerant_word_count(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    topic: str = "lines.raw",
    width: str = "20 seconds",
    slide: str = "2 seconds",
    delay: str = "10 minutes",
) -> DataFrame:
    """Sliding word count on event time with a watermark ``delay`` behind the newest event.

    Each batch writes the counts of its ``slide``-wide panes to ``<out>/panes``, without words whose
    pane the watermark had passed before the batch, and to ``<out>/closed`` how many panes it has passed
    since.  So nothing is held, or written again, as state while panes are open.  A window is reported
    once it ends at or before the watermark.
    """
    spark, step_us = stream.sparkSession, wd.interval_seconds(slide) * 1_000_000
    passed = F.floor((F.unix_micros(F.max("timestamp")) - wd.interval_seconds(delay) * 1_000_000) / F.lit(step_us))
    marks = BatchFolders(f"{out}/closed", lambda words: words.agg(passed.cast("long").alias("closed")))
    panes = BatchFolders(f"{out}/panes", lambda counts: counts)
    marks.prepare(spark, "closed bigint")
    panes.prepare(spark, PANE_SCHEMA)

    def count_in_time(batch: DataFrame, batch_id: int) -> None:
        words = _words(batch, topic).where(F.col("timestamp").isNotNull())
        closed = marks.read(spark).where(F.col("batch_id") < batch_id).agg(F.max("closed")).first()[0]
        counts = wd.pane_counts(words, "timestamp", slide)
        panes(counts if closed is None else counts.where(F.col("pane") >= closed), batch_id)
        marks(words, batch_id)

    run_available_now(stream, checkpoint, foreach_batch=count_in_time)
    closed = marks.read(spark).agg(F.max("closed").alias("closed")).first()[0]
    counts = panes.read(spark)
    windows = wd.windows_from_panes(counts, width, slide, parts=1 + counts.count() // PANES_A_TASK)
    return windows.where(F.unix_micros("window_end") <= F.lit(closed).cast("long") * step_us)


def hot_keys_per_window(stream: DataFrame, out: str, checkpoint: str, width: str = "1 minute", k: int = 3) -> DataFrame:
    """Per ``width`` window of the stream, the ``k`` busiest non-NULL message keys."""

    def per_batch(batch: DataFrame) -> DataFrame:
        keyed = batch.where(F.col("key").isNotNull())
        return keyed.groupBy(F.window("timestamp", width)["start"].alias("window_start"), "key").agg(
            F.count(F.lit(1)).alias("rows")
        )

    sink = BatchFolders(f"{out}/partials", per_batch)
    sink.prepare(stream.sparkSession, "window_start timestamp, key binary, rows bigint")
    run_available_now(stream, checkpoint, foreach_batch=sink)
    totals = sink.read(stream.sparkSession).groupBy("window_start", "key").agg(F.sum("rows").cast("bigint").alias("rows"))
    ranked = top_k_per_group(totals, ["window_start"], [F.col("rows").desc(), F.col("key").asc()], k)
    return ranked.select("window_start", "rank", "key", "rows")


def topic_throughput(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Messages, payload bytes and tombstones per topic and minute over the stream."""
    sink = BatchFolders(f"{out}/partials", msg.throughput)
    sink.prepare(stream.sparkSession, "topic string, minute timestamp, messages bigint, bytes bigint, tombstones bigint")
    run_available_now(stream, checkpoint, foreach_batch=sink)
    return sink.read(stream.sparkSession).groupBy("topic", "minute").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "bytes", "tombstones")]
    )


def subscribe_decoded(stream: DataFrame, out: str, checkpoint: str, topics: str) -> DataFrame:
    """Deliver the messages of a comma-separated topic list with text keys and values."""
    picked = subscribe(stream, topics).select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "timestamp",
    )
    run_available_now(picked, checkpoint, sink=f"{out}/messages")
    return stream.sparkSession.read.parquet(f"{out}/messages")


def copy_exactly_once(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Copy message frames to a Parquet sink; reruns on the same checkpoint continue after
    the last committed batch and the sink's commit log hides files of unfinished batches."""
    frames = stream.select("topic", "partition", "offset", "key", "value", "timestamp")
    run_available_now(frames, checkpoint, sink=sink)
    return stream.sparkSession.read.parquet(sink)


def archive_messages(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Land messages once per log position in ``table``, partitioned by UTC day.

    The table is its own :class:`DeliveryLedger`: each batch keeps the rows whose ids it does
    not hold yet (reading only the batch's days and offset ranges) and writes them to
    ``day=<d>/batch_id=<n>``.  Restarts neither lose nor repeat rows, and the stream keeps no
    state.
    """
    spark = stream.sparkSession
    columns = [*MESSAGE_ID, "key", "value", "timestamp"]
    ledger = DeliveryLedger(table, MESSAGE_ID, "topic string, partition int, offset bigint")
    ledger.prepare(spark)

    def land(batch: DataFrame, batch_id: int) -> None:
        ledger.first_deliveries(
            batch.select(*columns), batch_id, utc_date("timestamp"), consume=lambda new: ledger.write(new, batch_id)
        )

    run_available_now(stream, checkpoint, foreach_batch=land)
    archived = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    return spark.read.schema(f"{archived}, day date, batch_id bigint").parquet(table).drop("batch_id")


def console_replay(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    topic: str,
    group_id: str,
    consumer_id: str,
    preview: int = 20,
) -> DataFrame:
    """Replay ``topic`` as labelled console lines, one per log position.

    Without a saved position (a new checkpoint) the replay starts at the earliest offset; a
    rerun on the same checkpoint continues after the last committed batch.  Repeated
    deliveries are dropped with a :class:`DeliveryLedger`; every batch's lines are stored
    and its first ``preview`` lines printed.
    """
    spark = stream.sparkSession
    ledger = DeliveryLedger(f"{out}/ledger", MESSAGE_ID, "topic string, partition int, offset bigint")
    lines = BatchFolders(f"{out}/lines", lambda b: msg.render_console_lines(b, group_id, consumer_id), preview)
    ledger.prepare(spark)
    lines.prepare(spark, "topic string, partition int, offset bigint, line string")

    def replay(batch: DataFrame, batch_id: int) -> None:
        picked = batch.where(F.col("topic") == topic).select(*MESSAGE_ID, "value", "timestamp")
        new = ledger.first_deliveries(picked, batch_id, utc_date("timestamp"))
        try:
            lines(new, batch_id)
        finally:
            new.unpersist()

    run_available_now(stream, checkpoint, foreach_batch=replay)
    return lines.read(spark).select(*MESSAGE_ID, "line")


def people_topic_name_stats(stream: DataFrame, out: str, checkpoint: str, topic: str = "people.json") -> DataFrame:
    """Bind person records of ``topic`` to Person and keep per-name counts.

    Repeated deliveries are dropped with a :class:`DeliveryLedger`; each batch writes its
    rejected messages (with topic, partition and offset) to ``<out>/rejected`` and its
    per-name partial counts to ``<out>/partials``.  Returns ``name, length, count``.
    """
    spark = stream.sparkSession
    ledger = DeliveryLedger(f"{out}/ledger", MESSAGE_ID, "topic string, partition int, offset bigint")
    accepted = BatchFolders(
        f"{out}/partials",
        lambda b: b.where(F.col("c.status") == "ok").groupBy(F.col("c.name").alias("name")).agg(
            F.count(F.lit(1)).alias("count")
        ),
    )
    rejected = BatchFolders(f"{out}/rejected", lambda b: b.where(F.col("c.status") == "bad").select(*MESSAGE_ID))
    ledger.prepare(spark)
    accepted.prepare(spark, "name string, count bigint")
    rejected.prepare(spark, "topic string, partition int, offset bigint")

    def bind(batch: DataFrame, batch_id: int) -> None:
        picked = batch.where(F.col("topic") == topic).select(*MESSAGE_ID, "value", "timestamp")
        new = ledger.first_deliveries(picked, batch_id, utc_date("timestamp"))
        try:
            records = (
                new.select(*MESSAGE_ID, decode_utf8("value").alias("text"))
                .where(F.col("text").isNotNull() & ~pp.is_blank(F.col("text")))
                .select(*MESSAGE_ID, pp.check_person_json(F.col("text")).alias("c"))
            )
            MultiBatchFolders([accepted, rejected])(records, batch_id)
        finally:
            new.unpersist()

    run_available_now(stream, checkpoint, foreach_batch=bind)
    totals = accepted.read(spark).groupBy("name").agg(F.sum("count").cast("bigint").alias("count"))
    return pp.name_stats_from_counts(totals)


def start_page_view_load(
    stream: DataFrame, sites: DataFrame, out: str, checkpoint: str, topic: str = "pv.csv", every: str | None = None
) -> StreamingQuery:
    """Load page-view messages into ``<out>/views`` and set those that don't parse aside in
    ``<out>/rejected``.

    A message holds ``site id,visitor id,url,epoch milliseconds``.  Each position of the log counts
    once, also across restarts.  With ``every`` the job runs until it is stopped.
    """
    spark = stream.sparkSession
    names = sites.select("site_id", F.col("name").alias("site_name"))
    ledger = DeliveryLedger(f"{out}/ledger", MESSAGE_ID, "topic string, partition int, offset bigint")
    views = BatchFolders(f"{out}/views", lambda b: b.where("url IS NOT NULL").drop("value").join(names, "site_id", "left"))
    rejected = BatchFolders(f"{out}/rejected", lambda b: b.where("url IS NULL").select("partition", "offset", "value"))
    ledger.prepare(spark)
    views.prepare(
        spark,
        "site_id bigint, partition int, offset bigint, visitor_id string, url string, server_time timestamp, site_name string",
    )
    rejected.prepare(spark, "partition int, offset bigint, value binary")
    fields = F.split(decode_utf8("value"), ",", -1)
    valid = (F.size(fields) == 4) & F.get(fields, 0).rlike(r"\A[0-9]{1,18}\z") & F.get(fields, 3).rlike(r"\A[0-9]{1,13}\z")

    def field(i: int) -> Column:
        return F.when(valid, F.get(fields, i))

    def load(batch: DataFrame, batch_id: int) -> None:
        picked = batch.where(F.col("topic") == topic).select(*MESSAGE_ID, "value", "timestamp")
        new = ledger.first_deliveries(picked, batch_id, utc_date("timestamp"))
        rows = new.select(
            field(0).cast("long").alias("site_id"),
            "partition",
            "offset",
            field(1).alias("visitor_id"),
            field(2).alias("url"),
            F.timestamp_millis(field(3).cast("long")).alias("server_time"),
            "value",
        )
        MultiBatchFolders([views, rejected])(rows, batch_id)

    return start_stream(stream, checkpoint, foreach_batch=load, every=every)


def read_page_views(spark: SparkSession, out: str) -> DataFrame:
    """The page views loaded so far."""
    day = F.date_format(utc_date("server_time"), "yyyy-MM-dd").alias("dt")
    views = BatchFolders(f"{out}/views", lambda b: b).read(spark)
    return views.select("partition", "offset", "site_id", "site_name", "visitor_id", "url", "server_time", day)


def start_cell_writes(
    stream: DataFrame, out: str, checkpoint: str, family: str = "c1", every: str | None = None
) -> StreamingQuery:
    """Write each keyed message to the cell named by its key and topic, in ``<out>/cells``.

    Every batch adds its newest message per cell; :func:`read_written_cells` picks the newest of
    all.  So neither the order of arrival nor repeated deliveries matter, and a deletion (a NULL
    value) is remembered against messages that come late.
    """
    newest = F.max_by(F.struct("value"), F.struct("timestamp", "partition", "offset"))

    def cells(batch: DataFrame) -> DataFrame:
        keyed = batch.where(F.octet_length("key") > 0)
        places = F.max(F.struct("timestamp", "partition", "offset")).alias("written")
        found = keyed.groupBy(F.col("key").alias("row_key"), F.col("topic").alias("qualifier")).agg(places, newest.alias("cell"))
        return found.select("row_key", F.lit(family).alias("family"), "qualifier", "written", F.col("cell.value").alias("value"))

    sink = BatchFolders(f"{out}/cells", cells, find_by="row_key")
    written = "struct<timestamp:timestamp,partition:int,offset:bigint>"
    sink.prepare(stream.sparkSession, f"row_key binary, family string, qualifier string, written {written}, value binary")
    return start_stream(stream, checkpoint, foreach_batch=sink, every=every)


def read_written_cells(spark: SparkSession, out: str, row_keys: list[bytes] | None = None) -> DataFrame:
    """The cells as they are now: ``row_key, family, qualifier, version, value``.

    With a few ``row_keys`` only their cells are read; Bloom filters tell which parts of which
    batches hold them.
    """
    writes = BatchFolders(f"{out}/cells", lambda b: b).read(spark)
    if row_keys is not None:
        writes = writes.where(F.col("row_key").isin(row_keys))
    newest = F.max_by(F.struct("value"), "written").alias("cell")
    cells = writes.groupBy("row_key", "family", "qualifier").agg(F.max("written.timestamp").alias("at"), newest)
    version = F.floor(F.unix_micros("at") / 1000).cast("long").alias("version")
    value = F.col("cell.value").alias("value")
    return cells.where("cell.value IS NOT NULL").select("row_key", "family", "qualifier", version, value)


PROGRESS = "topic string, partition int, rows bigint, position bigint, newest timestamp"


def log_progress(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write how far the stream has read each topic partition, this batch included, to
    ``<path>/batch_id=<n>``.

    Partitions without new rows are carried on with ``rows`` 0, so a batch needs the one before it
    alone.  A batch that is done again overwrites its folder.
    """
    spark = batch.sparkSession
    read = batch.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"), (F.max("offset") + 1).alias("position"), F.max("timestamp").alias("newest")
    )
    if batch_id > 0:
        before = spark.read.schema(PROGRESS).parquet(f"{path}/batch_id={batch_id - 1}").withColumn("rows", F.lit(0).cast("bigint"))
        latest = F.sum("rows").alias("rows"), F.max("position").alias("position"), F.max("newest").alias("newest")
        read = read.unionByName(before).groupBy("topic", "partition").agg(*latest)
    read.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_logged_copy(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Copy message frames to ``<out>/copy`` and log the positions reached to ``<out>/progress``."""
    copy = BatchFolders(f"{out}/copy", lambda b: b.select("topic", "partition", "offset", "key", "value", "timestamp"))

    def land(batch: DataFrame, batch_id: int) -> None:
        copy(batch, batch_id)
        log_progress(batch, batch_id, f"{out}/progress")

    return start_stream(stream, checkpoint, foreach_batch=land, every=every)


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    """A row for each batch and each topic partition that it read rows of."""
    logged = spark.read.schema(f"{PROGRESS}, batch_id bigint").parquet(f"{out}/progress").where("rows > 0")
    return logged.select("batch_id", "topic", "partition", "rows", "position", "newest")


#: Keys that an hour's summary keeps apart; counts of a day are off by less than 0.05% of its rows.
SUMMARY_KEYS = 8192
SUMMARY_HOURS = 24


def start_key_summaries(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep a mergeable summary of the most frequent message keys of every hour in ``<out>/hours``.

    Each batch adds summaries for the hours of its rows, so late rows count where they belong.
    """
    summary = F.expr(f"approx_top_k_accumulate(hex(key), {SUMMARY_KEYS})").alias("summary")

    def summarise(batch: DataFrame) -> DataFrame:
        hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
        return batch.where("key is not null").groupBy(hour).agg(summary, F.count(F.lit(1)).alias("n"))

    return start_stream(stream, checkpoint, foreach_batch=BatchFolders(f"{out}/hours", summarise), every=every)


def read_hot_keys(spark: SparkSession, out: str, share: float = 0.01) -> DataFrame:
    """Keys with ``share`` of the keyed rows of the 24 hours to the end of each hour that has any:
    ``period_end, key, est_count``.  Only the summaries are read."""
    hours = spark.read.parquet(f"{out}/hours")
    ends = hours.select(F.col("hour").alias("last")).distinct()
    placed = hours.select("summary", "n", F.explode(F.sequence("hour", F.col("hour") + SUMMARY_HOURS - 1)).alias("last")).join(ends, "last")
    whole = F.expr(f"approx_top_k_combine(summary, {SUMMARY_KEYS})").alias("summary")
    days = placed.groupBy("last").agg(whole, F.sum("n").alias("n"))
    top = F.explode(F.expr(f"approx_top_k_estimate(summary, {int(2 / share)})")).alias("top")
    found = days.select(F.timestamp_seconds((F.col("last") + 1) * 3600).alias("period_end"), "n", top)
    found = found.where(F.col("top.count") >= share * F.col("n"))
    return found.select("period_end", F.unhex("top.item").alias("key"), F.col("top.count").cast("bigint").alias("est_count"))


AGES = "name string, age bigint, timestamp timestamp, partition int, offset bigint"


def start_age_history(
    stream: DataFrame, out: str, checkpoint: str, topic: str = "people.json", every: str | None = None
) -> StreamingQuery:
    """Keep ``<out>/history`` up to date: which age was on record for each name, from when to when.

    Each batch stores its records and writes the periods of the names in it anew, from all their
    records; so a late record corrects what was written before.
    """
    spark = stream.sparkSession
    last = F.max(F.struct("partition", "offset", "age")).alias("last")

    def newest(records: DataFrame) -> DataFrame:
        """Of a name's records with one timestamp, the last in the log."""
        kept = records.groupBy("name", "timestamp").agg(last)
        return kept.select("name", "last.age", "timestamp", "last.partition", "last.offset")

    def parse(batch: DataFrame) -> DataFrame:
        messages = batch.where(F.col("topic") == topic).select("partition", "offset", "timestamp", decode_utf8("value").alias("text"))
        checked = messages.where("text is not null").withColumn("c", pp.check_person_json(F.col("text")))
        good = checked.where("c.status = 'ok' and c.name is not null")
        return newest(good.select("c.name", "c.age", "timestamp", "partition", "offset"))

    records = BatchFolders(f"{out}/records", parse)
    records.prepare(spark, AGES)

    def update(batch: DataFrame, batch_id: int) -> None:
        records(batch, batch_id)
        names = spark.read.schema(AGES).parquet(f"{records.path}/batch_id={batch_id}").select("name").distinct()
        known = newest(records.read(spark).where(F.col("batch_id") <= batch_id).join(names, "name", "left_semi"))
        by_time = Window.partitionBy("name").orderBy("timestamp")
        before = known.withColumn("before", F.lag(F.struct("age")).over(by_time))
        starts = before.where("before is null or not (before.age <=> age)")
        periods = starts.select("name", "age", F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(by_time).alias("valid_to"))
        periods.write.mode("overwrite").parquet(f"{out}/history/batch_id={batch_id}")

    return start_stream(stream, checkpoint, foreach_batch=update, every=every)


def read_age_history(spark: SparkSession, out: str) -> DataFrame:
    """The periods so far: ``name, age, valid_from, valid_to``.  A name's latest batch has them all."""
    written = spark.read.parquet(f"{out}/history")
    latest = written.groupBy("name").agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, ["name", "batch_id"]).select("name", "age", "valid_from", "valid_to")
