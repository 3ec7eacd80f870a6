"""Jobs that keep summaries, positions and histories beside a message stream."""

import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir

from tidewell.operators import words
from tidewell.plans import streams
from tidewell.session import new_scratch
from tidewell.sources.topics import message_stream
from tidewell.streaming import folders, jobs, sliding_state
from tidewell.streaming.runner import BatchFolders

FOLDERS = ["sf0.01", "odd"]


def log_of(spark, folder):
    return spark.read.parquet(data_dir(f"{folder}/topic_messages.parquet"))


@pytest.fixture(scope="module")
def parts(spark):
    """The message log in four files, in no particular order."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    log_of(spark, "odd").repartition(4, "offset").write.parquet(path)
    return path


def runs(spark, parts, start):
    """Run a job over two files, then over the rest, one file a batch."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for pattern in ("part-0000[01]*", "part-*"):
        start(message_stream(spark, f"{parts}/{pattern}", max_files_per_trigger=1), out, f"{out}/checkpoint").awaitTermination()
    return out


def test_progress_over_batches_and_restarts(spark, parts):
    out = runs(spark, parts, jobs.start_logged_copy)
    logged = defaultdict(list)
    for row in sorted(jobs.read_progress(spark, out).collect()):
        logged[row.topic, row.partition].append(row)
    ends = log_of(spark, "odd").groupBy("topic", "partition").agg(F.count(F.lit(1)), F.max("offset") + 1, F.max("timestamp"))
    assert len({row.batch_id for rows in logged.values() for row in rows}) == 4
    for topic, partition, *end in ends.collect():
        rows = logged.pop((topic, partition))
        assert [sum(r.rows for r in rows), rows[-1].position, rows[-1].newest] == end
        assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert not logged


def rows_scanned(found):
    """Rows that the scans of an executed frame handed on, after skipping row groups."""
    found.collect()
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookups_skip_batches_without_the_key(spark):
    """Every batch holds keys from the whole range, so their least and greatest tell nothing."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = folders.BatchFolders(f"{out}/cells", lambda batch: batch, find_by="row_key")
    keys = spark.range(8000).select("id", F.unhex(F.md5(F.col("id").cast("string"))).alias("row_key"))
    for batch_id in range(4):
        sink(keys.where(F.col("id") % 4 == batch_id).coalesce(1), batch_id)
    wanted = [bytes(row.row_key) for row in keys.where("id in (5, 9)").collect()]
    found = spark.read.parquet(sink.path).where(F.col("row_key").isin(wanted))
    assert sorted(row.id for row in found.collect()) == [5, 9]
    assert rows_scanned(found) == 2000
    spark.conf.set("parquet.filter.bloom.enabled", "false")
    try:
        assert rows_scanned(spark.read.parquet(sink.path).where(F.col("row_key").isin(wanted))) == 8000
    finally:
        spark.conf.unset("parquet.filter.bloom.enabled")


def test_lookup_finds_what_the_whole_table_holds(spark, parts):
    out = runs(spark, parts, jobs.start_cell_writes)
    cells = sorted(map(tuple, jobs.read_written_cells(spark, out).collect()))
    for keys in ([], [cells[0][0]], [cells[0][0], cells[-1][0], b"no such key"]):
        found = jobs.read_written_cells(spark, out, [bytes(key) for key in keys]).collect()
        assert sorted(map(tuple, found)) == [cell for cell in cells if cell[0] in keys]


def hot_keys_agree(messages, found):
    hours = defaultdict(Counter)
    for key, time in messages.where("key is not null").select("key", F.unix_seconds("timestamp")).collect():
        hours[time // 3600][bytes(key)] += 1
    reported = defaultdict(dict)
    for row in found.select(F.unix_seconds("period_end"), "key", "est_count").collect():
        reported[row[0] // 3600 - 1][bytes(row.key)] = row.est_count
    assert reported.keys() <= hours.keys()
    for hour in hours:
        true = sum((hours[h] for h in range(hour - 23, hour + 1) if h in hours), Counter())
        total = true.total()
        assert {k for k, n in true.items() if n >= 0.011 * total} <= reported[hour].keys()
        assert all(true[k] >= 0.009 * total and abs(true[k] - n) <= 0.001 * total for k, n in reported[hour].items())


def test_hot_keys_from_summaries(spark, parts):
    hot_keys_agree(log_of(spark, "sf0.01"), streams.trailing_day_hot_keys(spark, data_dir("sf0.01")))
    hot_keys_agree(log_of(spark, "odd"), jobs.read_hot_keys(spark, runs(spark, parts, jobs.start_key_summaries)))


def test_late_records_correct_the_history(spark, parts):
    found = jobs.read_age_history(spark, runs(spark, parts, jobs.start_age_history))
    at_once = streams.people_age_history(spark, data_dir("odd"))
    assert found.count() > 0 and found.exceptAll(at_once).count() == 0 and at_once.exceptAll(found).count() == 0


def test_leftovers_of_unfinished_batches_are_not_counted(spark):
    import glob
    import os
    import shutil

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/in/inbox/2026-03-02")
    assert folders.publish_folder(spark, f"{base}/in", f"{base}/empty/checkpoint", sink=f"{base}/empty/messages").count() == 0
    with open(f"{base}/in/inbox/2026-03-02/1_test", "w") as out:
        out.write("a,b\na\n")
    live = folders.FolderWordTotals.start(spark, f"{base}/in", f"{base}/live")
    live.finish()
    written = [path for path in glob.glob(f"{base}/live/messages/part-*") if os.path.getsize(path)]
    shutil.copy(written[0], f"{base}/live/messages/part-left-over.parquet")
    again = folders.FolderWordTotals.start(spark, f"{base}/in", f"{base}/live")
    again.finish()
    assert {r.word: r["count"] for r in again.totals().collect()} == {"a": 2, "b": 1}
    recent = spark.read.parquet(f"{base}/live/recent").where("batch_id = 0")
    assert {r.word: r["count"] for r in recent.collect()} == {"a": 2, "b": 1}


def test_running_totals_write_each_closed_window_once(spark):
    """Made-up lines over an hour in four batches with a restart; the last one is days later, so that
    every other window closes."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [(60 * k + s, "a,b,a" if s % 3 else f"a,w{k}") for k in range(60) for s in (0, 1, 7, 19, 20, 41)]
    batches = [lines[:100], lines[100:250], [*lines[250:], (3, "too late")], [(900_000, "end")]]
    schema = spark.read.parquet(data_dir("odd/topic_messages.parquet")).schema
    for n, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, "s long, line string").select(
            F.lit("lines.raw").alias("topic"), F.lit(0).alias("partition"), F.col("s").alias("offset"),
            F.lit(None).cast("binary").alias("key"), F.col("line").cast("binary").alias("value"),
            F.timestamp_seconds(F.col("s") + 1_700_000_000).alias("timestamp"), F.lit(0).alias("timestamp_type"),
        )
        rows.select(schema.names).coalesce(1).write.parquet(f"{base}/log/batch={n}")
        if n in (1, 3):
            query = sliding_state.start_closed_window_counts(
                message_stream(spark, f"{base}/log/batch=*", max_files_per_trigger=1), f"{base}/out", f"{base}/checkpoint", delay="1 minute"
            )
            query.awaitTermination()
    expected = Counter()
    for second, line in lines:
        first_end = second // 2 * 2 + 2
        expected.update((end, word) for end in range(first_end, first_end + 20, 2) for word in line.split(","))
    found = spark.read.parquet(f"{base}/out").select((F.unix_seconds("window_end") - 1_700_000_000).alias("end"), "word", "count")
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.end, r.word): r["count"] for r in rows} == expected
    held = spark.read.format("statestore").option("stateVarName", "word").load(f"{base}/checkpoint")
    assert [row.key.word for row in held.select("key").collect()] == ["end"]


class OneWord:
    """The state and timers of one word, held in memory."""

    def __init__(self):
        self.held, self.watermark = None, 0
        self.get, self.getCurrentWatermarkInMs = lambda: self.held, lambda: self.watermark

    def getValueState(self, name, schema):
        return self

    def registerTimer(self, at):
        pass

    def update(self, held):
        self.held = held

    def clear(self):
        self.held = None


def test_a_lasting_total_is_handed_over_once():
    """A word of a long log costs a row for each change of its total, not one for each window."""
    word = OneWord()
    totals = sliding_state.RunningTotal(20_000, 2_000)
    totals.init(word)
    panes = pd.DataFrame({"pane_end_ms": range(2_000, 2_002_000, 2_000), "count": 3})
    list(totals.handleInputRows(("a",), iter([panes]), word))
    found = []
    for word.watermark in (1_000_001, 3_000_000):
        found += [frame for frame in totals.handleExpiredTimer(("a",), word, None)]
    assert word.held is None
    windows = {}
    for first, last, _, count in pd.concat(found).itertuples(index=False):
        for end in range(first, last + 1, 2_000):
            assert end not in windows
            windows[end] = count
    assert windows == {2_000 * i: 3 * min(i, 10, 1010 - i) for i in range(1, 1010)}
    steady = sliding_state.RunningTotal(20_000, 2_000)
    steady.init(word)
    word.watermark = 0
    list(steady.handleInputRows(("a",), iter([panes[:1]]), word))
    word.watermark = 100_000
    assert sum(map(len, steady.handleExpiredTimer(("a",), word, None))) == 1


def test_windows_shuffle_panes_only(spark, capsys):
    """Window counts are ten times as many as pane counts, so they are neither shuffled nor hashed."""
    panes = [(pane, word, 1 + pane % 3) for pane in (-3, 0, 985, 995, 999, 999, 1000, 1009, 1999) for word in "ab"]
    windows = words.windows_from_panes(spark.createDataFrame(panes, "pane long, word string, count long"))
    capsys.readouterr()
    windows.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
    expected = Counter()
    for pane, word, count in panes:
        for end in range(pane + 1, pane + 11):
            expected[end * 2, word] += count
    found = [(int(row.window_end.timestamp()), row.word, row["count"]) for row in windows.collect()]
    assert sorted(found) == sorted((*key, count) for key, count in expected.items())


def test_counts_of_one_batch_are_read_as_they_are(spark, capsys):
    base = new_scratch(spark, "one_batch")
    sink = BatchFolders(f"{base}/windows", lambda b: b)
    sink.prepare(spark, jobs.WINDOW_SCHEMA)
    counts = spark.sql("SELECT timestamp_seconds(0) window_start, timestamp_seconds(20) window_end, 'a' word, 2L count")
    sink(counts, 0)
    once = jobs.read_sliding_word_count(spark, base)
    assert [row["count"] for row in once.collect()] == [2]
    capsys.readouterr()
    once.explain()
    assert "Aggregate" not in capsys.readouterr().out
    sink(counts, 1)
    assert [tuple(row)[2:] for row in jobs.read_sliding_word_count(spark, base).collect()] == [("a", 4)]
