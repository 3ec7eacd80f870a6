"""Results that must not depend on how tables are stored, batches are cut or keys are spread.

All rows are made up for the tests.
"""

import contextlib
import datetime as dt
import io
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir
from tidewell.operators import cells as cl, folds, keyed
from tidewell.plans import cells, page_views, streams
from tidewell.sources.files import text_dir_scan
from tidewell.sources.topics import MESSAGE_SCHEMA, message_stream
from tidewell.streaming import folders, jobs

STREAMS = [
    streams.sliding_word_count_job,
    streams.sliding_word_count_incremental,
    streams.late_tolerant_word_count,
    streams.streaming_hot_message_keys,
    streams.topic_throughput,
    streams.topic_subscribe_filter,
    streams.topic_resume_exactly_once,
    streams.topic_archive,
    streams.topic_replay_console,
    streams.people_topic_name_stats,
    streams.page_view_topic_load,
    streams.topic_to_cell_table,
]


def run_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def log_as_folder(spark):
    """The small message log saved as Spark saves a table: a folder of part files."""
    base = run_folder()
    log = spark.read.parquet(data_dir("odd/topic_messages.parquet"))
    log.repartition(3).write.parquet(f"{base}/topic_messages.parquet")
    spark.read.parquet(data_dir("odd/site_catalog.parquet")).write.parquet(f"{base}/site_catalog.parquet")
    return base


@pytest.mark.parametrize("query", STREAMS, ids=lambda q: q.__name__)
def test_streams_read_tables_stored_as_folders(spark, log_as_folder, query):
    one, many = rows_of_spark(query(spark, data_dir("odd"))), rows_of_spark(query(spark, log_as_folder))
    assert one and diff(one, many) == ""


@pytest.mark.parametrize("rows_per_batch", ["1", "2", "10000"])
def test_scans_whatever_the_size_of_batches(spark, rows_per_batch):
    rows = [(b"k%d" % k, "c1", "c11", v, b"v%d" % v) for k in range(6) for v in (1, 2, 3)]
    table = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, version long, value binary")
    scans = [(1, b"k0", b"k9", "c1", "c11"), (2, b"k1", b"k3", "c1", "c11"), (3, b"k5", b"k2", "c1", "c11"), (4, b"k2", b"k3", "c1", "x")]
    scans = spark.createDataFrame(scans, "request_id long, row_key binary, stop_key binary, family string, qualifier string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        found = [sorted((r.request_id, bytes(r.row_key), r.value) for r in cl.scan_cells(table, scans, n).collect()) for n in (1, 4)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found[0] == found[1] == [(1, b"k%d" % k, "v3") for k in range(6)] + [(2, b"k1", "v3"), (2, b"k2", "v3")]


def test_people_files_once_with_their_names_and_rejects(spark):
    base = run_folder()
    os.makedirs(f"{base}/in/people")

    def land(name, text):
        with open(f"{base}/in/people/{name}", "w", newline="") as out:
            out.write(text)

    def ingest():
        out = folders.ingest_people(spark, f"{base}/in", f"{base}/good", f"{base}/bad", f"{base}/checkpoint")
        bad = spark.read.parquet(f"{base}/bad").select("path", "line_no", "line")
        return sorted(map(tuple, out.collect()), key=repr), sorted(map(tuple, bad.collect()))

    land("a b+c%20.json", '{"name":"x","age":1}\r\n{"name":"y"} z\r\n')
    land("d.csv", "age,name\n7,\"o\ro\"\nn/a,p\n")
    first = [("people/a b+c%20.json", 1, "x", 1), ("people/d.csv", 2, "o\ro", 7)]
    rejected = [("people/a b+c%20.json", 2, '{"name":"y"} z'), ("people/d.csv", 3, "n/a,p")]
    assert ingest() == (first, rejected)
    land("e.json", '{"name":"w"}')
    assert ingest() == (sorted([*first, ("people/e.json", 1, "w", None)], key=repr), rejected)


def test_names_of_files_are_not_encoded(spark):
    base = run_folder()
    os.makedirs(f"{base}/in box/day")
    with open(f"{base}/in box/day/a test+1.txt", "w") as out:
        out.write("x\n")
    assert [r.path for r in text_dir_scan(spark, f"{base}/in box", "*", "test").collect()] == ["day/a test+1.txt"]


def test_long_lines_take_linear_time(spark):
    def seconds(commas, lines):
        texts = spark.createDataFrame([("a" + "," * commas,)], "s string")
        files = spark.createDataFrame([("f", "line\n" * lines)], "path string, content string")
        start = time.perf_counter()
        texts.select(F.size(folders.wd.split_tokens("s"))).collect()
        assert folders.file_lines(files).count() == lines
        return time.perf_counter() - start

    seconds(10, 10)
    assert seconds(400_000, 200_000) < 10


def message(offset, second, value=b"a", topic="lines.raw"):
    return (topic, 0, offset, b"k", value, dt.datetime.fromtimestamp(second, dt.timezone.utc), 0)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_every_closed_window_is_reported_and_late_rows_are_dropped(spark):
    base = run_folder()

    def counts():
        source = message_stream(spark, f"{base}/in/*", max_files_per_trigger=1)
        found = jobs.late_tolerant_word_count(source, f"{base}/out", f"{base}/checkpoint")
        return {(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.word): r["count"] for r in found.collect()}

    land(spark, f"{base}/in", "1", [message(1, 1000), message(2, 1001)])
    assert counts() == {}
    land(spark, f"{base}/in", "2", [message(3, 5000)])
    quiet = {(end, "a"): 2 for end in range(1002, 1022, 2)}
    assert counts() == quiet
    land(spark, f"{base}/in", "3", [message(4, 5001)])
    land(spark, f"{base}/in", "4", [message(5, 1003), message(6, 5002)])
    land(spark, f"{base}/in", "5", [message(7, 9000, b"b")])
    late = counts()
    assert {k: n for k, n in late.items() if k[0] < 2000} == quiet
    assert late[5010, "a"] == 3 and not any(word == "b" for _, word in late)


def test_open_panes_are_written_once_and_not_kept_as_state(spark):
    base = run_folder()
    rows = [message(i, 1000 + i // 2) for i in range(40)]
    land(spark, f"{base}/in", "1", [*rows, message(40, 9000)])
    found = jobs.late_tolerant_word_count(message_stream(spark, f"{base}/in/*"), f"{base}/out", f"{base}/checkpoint")
    assert sum(r["count"] for r in found.collect()) == 10 * len(rows)
    assert not os.path.exists(f"{base}/checkpoint/state")
    assert spark.read.parquet(f"{base}/out/panes").count() == 11


def test_jobs_run_until_they_are_stopped(spark):
    base = run_folder()
    day = f"{base}/in/inbox/2026-03-02"
    os.makedirs(day)

    def drop(name, text):
        with open(f"{base}/{name}", "w") as out:
            out.write(text)
        os.rename(f"{base}/{name}", f"{day}/{name}")

    def until(found, expected):
        for _ in range(60):
            if (got := {r.word: r["count"] for r in found().collect()}) == expected:
                return
            time.sleep(0.5)
        raise AssertionError(got)

    drop("1_test", "a,b\na\n")
    live = folders.FolderWordTotals.start(spark, f"{base}/in", f"{base}/live")
    until(live.totals, {"a": 2, "b": 1})
    drop("2_test", "b\n,\n\n")
    until(live.totals, {"a": 2, "b": 2, "": 1})
    until(lambda: live.recent(600), {"a": 2, "b": 2, "": 1})
    live.stop()
    drop("3_test", "c\n")
    again = folders.FolderWordTotals.start(spark, f"{base}/in", f"{base}/live")
    again.finish()
    assert {r.word: r["count"] for r in again.totals().collect()} == {"a": 2, "b": 2, "": 1, "c": 1}

    land(spark, f"{base}/log", "1", [message(1, 1000)])
    source = message_stream(spark, f"{base}/log/*")
    job = jobs.start_sliding_word_count(source, f"{base}/windows", f"{base}/checkpoint", every="1 second")
    for expected in (10, 30):
        for _ in range(60):
            if jobs.read_sliding_word_count(spark, f"{base}/windows").agg(F.sum("count")).first()[0] == expected:
                break
            time.sleep(0.5)
        else:
            raise AssertionError("window counts are missing")
        if expected == 10:
            land(spark, f"{base}/log", "2", [message(2, 1003, b"a,b")])
    job.stop()


def test_lengths_are_shuffled_not_values(spark):
    from tidewell.operators.messages import value_size_quantiles

    table = spark.read.parquet(data_dir("odd/wide_cells.parquet"))
    log = spark.read.parquet(data_dir("odd/topic_messages.parquet"))
    for found in (cl.row_width(table), cl.column_census(table), value_size_quantiles(log)):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            found.explain("formatted")
        shuffled = re.findall(r"\) Exchange\nInput[^:]*: \[(.*)\]", plan.getvalue())
        assert shuffled and not any("value#" in columns for columns in shuffled)


def test_positions_with_keys_far_apart(spark):
    rows = [(i * i * 1_000_003, i % 5) for i in range(2000)] + [(1 << 62, 9)]
    table = spark.createDataFrame(rows, "seq long, key int").repartition(4)
    slices = folds.slice_evenly(table, "seq", 4).groupBy("slice").count().collect()
    assert sorted(r["count"] for r in slices) == [500, 500, 500, 501]
    found = keyed.counts_in_order(table.select((F.col("seq") % 1009 * 100_003).alias("key")), "key").collect()
    assert [r.pos for r in sorted(found, key=lambda r: (-r.cnt, r.key))] == list(range(1, len(found) + 1))


def test_visits_end_after_thirty_minutes(spark):
    base = run_folder()

    def view(i, minute):
        return (i, 1, "v", dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute))

    minutes = [690, 720, 749, 779, 1410, 1440, 1469]
    rows = spark.createDataFrame([view(i, m) for i, m in enumerate(minutes)], "view_id long, site_id long, visitor_id string, server_time timestamp")
    rows.write.parquet(f"{base}/page_views.parquet")
    found = page_views.site_daily_visits(spark, base).collect()
    assert sorted((str(r.day), r.visits, r.bounces, r["views"]) for r in found) == [("2026-03-02", 4, 3, 5), ("2026-03-03", 1, 0, 2)]


def test_hash_partitions_are_those_of_the_rows(spark):
    table = spark.createDataFrame([(i % 7,) for i in range(70)], "key int").repartition(5)
    found = keyed.hash_partition_layout(table, "key", 2).collect()
    assert sorted(map(tuple, found)) == [(k, 10, 1) for k in range(7)]


def test_a_named_cell_table_is_loaded_once(spark):
    name, odd = "kept_cells", data_dir("odd")
    first = rows_of_spark(cells.cell_store_session(spark, odd, name))
    assert diff(first, rows_of_spark(cells.cell_store_session(spark, data_dir("sf0.01"), name))) == ""
