"""Restart behaviour of streaming jobs: runs that share a checkpoint, with new files landing
between runs, neither lose nor repeat rows.

The message frames and folder files are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidewell.sources.topics import MESSAGE_SCHEMA, message_stream
from tidewell.streaming import jobs
from tidewell.streaming.folders import publish_folder

UTC = dt.timezone.utc


def _land(spark, folder, name, rows):
    """Write one landed file of message frames (rows made up for the test)."""
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    tmp = f"{folder}/_tmp_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def _msg(topic, offset, value, second, key=b"k"):
    return (topic, 0, offset, key, value, dt.datetime.fromtimestamp(second, UTC), 0)


def test_copy_resumes_without_loss_or_repeats(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, sink, ckpt = f"{run}/src", f"{run}/sink", f"{run}/ckpt"
    os.makedirs(src)
    first = [_msg("lines.raw", i, b"a,b", i) for i in range(5)] + [_msg("lines.raw", 4, b"a,b", 4)]
    _land(spark, src, "f1", first)
    assert jobs.copy_exactly_once(message_stream(spark, src), sink, ckpt).count() == 6
    assert jobs.copy_exactly_once(message_stream(spark, src), sink, ckpt).count() == 6
    _land(spark, src, "f2", [_msg("lines.raw", i, None, i) for i in range(5, 8)])
    out = jobs.copy_exactly_once(message_stream(spark, src), sink, ckpt)
    assert out.count() == 9
    assert out.groupBy("offset").count().where("count > 1").collect()[0]["offset"] == 4


def test_archive_drops_repeats_across_runs(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table, ckpt = f"{run}/src", f"{run}/archive", f"{run}/ckpt"
    os.makedirs(src)
    _land(spark, src, "f1", [_msg("t", i, b"x", 86400 * i) for i in range(3)])
    jobs.archive_messages(message_stream(spark, src), table, ckpt)
    _land(spark, src, "f2", [_msg("t", i, b"x", 86400 * i) for i in range(2, 5)])
    out = jobs.archive_messages(message_stream(spark, src), table, ckpt)
    assert sorted(r.offset for r in out.collect()) == [0, 1, 2, 3, 4]
    assert out.select("day").distinct().count() == 5


def test_sliding_counts_are_the_same_split_over_batches(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/src"
    os.makedirs(src)
    rows = [_msg("lines.raw", i, b"a,b,,", 0.5 + 3 * i) for i in range(10)] + [_msg("other", 99, b"z", 1)]
    _land(spark, src, "f1", rows[:4])
    _land(spark, src, "f2", rows[4:])
    split = jobs.sliding_word_count_incremental(
        message_stream(spark, src, max_files_per_trigger=1), f"{run}/o1", f"{run}/c1"
    )
    whole = jobs.sliding_word_count(message_stream(spark, src), f"{run}/o2", f"{run}/c2", preview=0)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    assert whole.agg(F.sum("count")).first()[0] == 10 * 20
    late_rows = [_msg("lines.raw", 100, b"a", 0.5)]
    _land(spark, src, "f3", late_rows)
    again = jobs.sliding_word_count_incremental(message_stream(spark, src), f"{run}/o1", f"{run}/c1")
    assert again.agg(F.sum("count")).first()[0] == 10 * 21


def test_publisher_sends_each_file_once(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = f"{run}/watched"
    day = f"{root}/inbox/2026-03-02"
    os.makedirs(f"{day}/sub")
    with open(f"{day}/a_test.txt", "w", newline="") as fh:
        fh.write("x,y\r\n\r\nz\r\n")
    for name in ("other.txt", "TEST.txt", "_test.txt", ".test", "sub/test2.txt"):
        with open(f"{day}/{name}", "w") as fh:
            fh.write("no\n")
    out = publish_folder(spark, root, f"{run}/ckpt", sink=f"{run}/msgs")
    assert sorted(bytes(r.value) for r in out.collect()) == [b"", b"x,y", b"z"]
    with open(f"{day}/b_test.log", "w") as fh:
        fh.write("w\n")
    out = publish_folder(spark, root, f"{run}/ckpt", sink=f"{run}/msgs")
    assert sorted(bytes(r.value) for r in out.collect()) == [b"", b"w", b"x,y", b"z"]
    assert {bytes(r.key) for r in out.collect()} == {b"11"}


def test_streamed_tumbling_counts_equal_the_batch_counts(spark):
    from tidewell.operators import words as wd

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/src"
    os.makedirs(src)
    rows = [_msg("lines.raw", i, b"a,b,,a", 0.7 * i) for i in range(12)] + [_msg("lines.raw", 50, b"", 3.0)]
    _land(spark, src, "f1", rows[:6])
    _land(spark, src, "f2", rows[6:])
    streamed = jobs.tumbling_word_count(message_stream(spark, src, max_files_per_trigger=1), f"{run}/o", f"{run}/c")
    batch = wd.tumbling_counts(wd.message_words(spark.read.parquet(src), ["timestamp"]), "timestamp", "2 seconds")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert batch.agg(F.sum("count")).first()[0] == 12 * 4 + 1


def test_people_topic_counts_each_message_once_across_runs(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = f"{run}/src", f"{run}/out", f"{run}/ckpt"
    os.makedirs(src)
    first = [
        _msg("people.json", 1, b'{"name":"Ada","age":36}', 10),
        _msg("people.json", 2, b'{"name":"Ada"}', 20),
        _msg("people.json", 2, b'{"name":"Ada"}', 20),
        _msg("people.json", 3, b'{"name":"x","age":1.5}', 30),
        _msg("people.json", 4, b"   ", 40),
        _msg("lines.raw", 5, b"a,b", 50),
    ]
    _land(spark, src, "f1", first)
    got = jobs.people_topic_name_stats(message_stream(spark, src), out, ckpt)
    assert {(r.name, r.length, r["count"]) for r in got.collect()} == {("Ada", 3, 2)}
    _land(spark, src, "f2", [_msg("people.json", 1, b'{"name":"Ada","age":36}', 10), _msg("people.json", 6, b"{}", 60)])
    got = jobs.people_topic_name_stats(message_stream(spark, src), out, ckpt)
    assert {(r.name, r.length, r["count"]) for r in got.collect()} == {("Ada", 3, 2), (None, None, 1)}
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [r.offset for r in rejected] == [3]


def test_compacted_partials_give_the_same_counts(spark):
    from tidewell.operators import words as wd
    from tidewell.streaming.runner import BatchFolders

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/src"
    os.makedirs(src)
    rows = [_msg("lines.raw", i, b"a,b,a", 1.3 * i) for i in range(9)]
    _land(spark, src, "f1", rows[:3])
    _land(spark, src, "f2", rows[3:6])
    before = jobs.sliding_word_count_incremental(message_stream(spark, src, max_files_per_trigger=1), f"{run}/o", f"{run}/c")
    expected = sorted(tuple(r) for r in before.collect())
    panes = BatchFolders(f"{run}/o/panes", lambda b: b)
    assert panes.compact(spark, ["pane", "word"], ["count"]) == 1
    after = wd.windows_from_panes(panes.read(spark), "20 seconds", "2 seconds")
    assert sorted(tuple(r) for r in after.collect()) == expected
    _land(spark, src, "f3", rows[6:])
    again = jobs.sliding_word_count_incremental(message_stream(spark, src, max_files_per_trigger=1), f"{run}/o", f"{run}/c")
    assert again.agg(F.sum("count")).first()[0] == 9 * 3 * 10


def test_text_dir_stream_reads_each_new_matching_file_once(spark):
    from tidewell.sources.files import text_dir_stream
    from tidewell.streaming.runner import run_available_now

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = f"{run}/watched/inbox/2026-03-02"
    os.makedirs(f"{day}/sub")
    for name, text in (("a_test.txt", "x\ny\n"), ("other.txt", "no\n"), ("_test.txt", "no\n"), ("sub/test2.txt", "no\n")):
        with open(f"{day}/{name}", "w") as fh:
            fh.write(text)
    lines = text_dir_stream(spark, f"{run}/watched", "inbox/*", "test")
    run_available_now(lines, f"{run}/ckpt", sink=f"{run}/out")
    with open(f"{day}/b_test.txt", "w") as fh:
        fh.write("z\n")
    run_available_now(text_dir_stream(spark, f"{run}/watched", "inbox/*", "test"), f"{run}/ckpt", sink=f"{run}/out")
    got = sorted((r.path, r.line) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == [
        ("inbox/2026-03-02/a_test.txt", "x"), ("inbox/2026-03-02/a_test.txt", "y"), ("inbox/2026-03-02/b_test.txt", "z"),
    ]
