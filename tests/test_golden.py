"""Small hand-made cases with known answers, including odd rows (NULLs, empty strings,
repeated keys, characters above U+FFFF).

The people, messages and byte strings here are made up for the tests, including the malformed UTF-8 bytes, the broken
JSON lines and the people's names.
"""

import datetime as dt

from pyspark.sql import functions as F

from tidewell.functions.sampling import hash_fraction_keep
from tidewell.functions.text import decode_utf8, format_message_line, is_valid_utf8, split_tokens, utf16_length
from tidewell.operators import cells as cl, folds, keyed, words as wd

UTC = dt.timezone.utc


def test_split_tokens_follows_jvm_split(spark):
    cases = {
        "a,b,,": ["a", "b"],
        ",a": ["", "a"],
        "a,,b": ["a", "", "b"],
        "a, b": ["a", " b"],
        "": [""],
        ",,": [],
        "fai,\r": ["fai", "\r"],
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", split_tokens("s").alias("t")).collect()}
    assert got == cases


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("Ada",), ("张三",), ("a😀",), ("",), (None,)], "s string")
    got = {r.s: r.n for r in df.select("s", utf16_length("s").alias("n")).collect()}
    assert got == {"Ada": 3, "张三": 2, "a😀": 3, "": 0, None: None}


def test_utf8_decoding_replaces_malformed_bytes(spark):
    raw = [b"a\xff", b"ok\xc3\xa9", b"\xe2\x82", b"", None]
    df = spark.createDataFrame([(b,) for b in raw], "b binary")
    got = df.select(decode_utf8("b").alias("t"), is_valid_utf8("b").alias("v")).collect()
    assert [r.t for r in got] == [b.decode("utf-8", "replace") if b is not None else None for b in raw]
    assert [r.v for r in got] == [False, True, False, True, None]


def test_console_line_prints_null_payload(spark):
    df = spark.createDataFrame([("t", 1, 5, None)], "topic string, partition int, offset long, payload string")
    line = df.select(format_message_line("topic", "g", "c", "partition", "offset", "payload")).first()[0]
    assert line == "Topic:t, GroupID:g, Consumer ID:c, PartitionID:1, Offset:5, Message Payload: null"


def test_hash_sample_depends_only_on_the_id(spark):
    df = spark.range(2000).withColumnRenamed("id", "seq")
    a = {r.seq for r in df.where(hash_fraction_keep("seq", 0.1, 42)).collect()}
    b = {r.seq for r in df.repartition(7).where(hash_fraction_keep("seq", 0.1, 42)).collect()}
    assert a == b and 120 < len(a) < 280


SKEWED = [1, 2, 3, 4, 5, 6, 7, 8, 9, 1, 3, 5, 7, 9, 10, 34, 56, 78, 19, 20, 1, 3, 1, 5, 1, 7, 1, 8, 1, 9]


def test_hot_keys_of_the_skewed_list(spark):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(SKEWED)], "seq long, key int")
    top = keyed.hot_keys(df, "key", 3).collect()
    assert [(r["rank"], r.key, r.cnt) for r in top] == [(1, 1, 7), (2, 3, 3), (3, 5, 3)]
    ordered = keyed.counts_in_order(df, "key").orderBy("pos").collect()
    assert [r.pos for r in ordered] == list(range(1, 16))
    assert [r.key for r in ordered][:6] == [1, 3, 5, 7, 9, 8]


def test_value_lists_equal_value_sums(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (1, 5), (1, -2), (2, None), (3, 7)], "key int, value int")
    lists = {r.key: (r.vals, r.total) for r in keyed.sorted_values_by_key(df, "key", "value").collect()}
    assert lists == {1: ([-2, 5, 5], 8), 2: ([], 0), 3: ([7], 7)}
    sums = {r.key: (r.rows, r.non_null, r.total) for r in keyed.value_sums(df, "key", "value").collect()}
    assert sums == {1: (4, 3, 8), 2: (1, 0, None), 3: (1, 1, 7)}


def test_slices_are_contiguous_and_near_equal(spark):
    df = spark.createDataFrame([(s,) for s in [3, 10, 11, 40, 41]], "seq long")
    got = [r.slice for r in folds.slice_evenly(df, "seq", 4).orderBy("seq").collect()]
    assert got == [0, 1, 2, 3, 3]
    big = spark.range(0, 100_003, 1).withColumnRenamed("id", "seq")
    sizes = sorted(r["count"] for r in folds.slice_evenly(big, "seq", 4).groupBy("slice").count().collect())
    assert sizes[-1] - sizes[0] <= 1 and sum(sizes) == 100_003


def _sliced(spark):
    rows = [(0, 1, 3, 0), (1, 1, 2, 1), (2, 1, 4, 2), (3, 2, 3, 3), (4, 1, 5, 3), (5, 9, 250, 0), (6, 9, None, 1)]
    return spark.createDataFrame(rows, "ord long, key int, value int, slice int")


def test_seeded_folds_follow_the_slices(spark):
    df = _sliced(spark)
    concat = {r.key: r.folded for r in folds.seeded_concat(df, "key", "value", "ord", "slice").collect()}
    assert concat == {1: "1003100210041005", 2: "1003", 9: "100250"}
    one = {r.key: r.folded for r in folds.seeded_concat(df.withColumn("slice", F.lit(0)), "key", "value", "ord", "slice").collect()}
    assert one[1] == "1003245"
    capped = {r.key: r.folded for r in folds.capped_min_sum(df, "key", "value", "slice").collect()}
    assert capped == {1: 14, 2: 3, 9: 100}
    flat = {r.key: r.folded for r in folds.capped_min_sum(df.withColumn("slice", F.lit(0)), "key", "value", "slice").collect()}
    assert flat[1] == 2


def test_seeded_sum_adds_the_seed_per_non_empty_slice(spark):
    vals = [1, 2, 3, 4, 6]
    one = spark.createDataFrame([(v, 0) for v in vals], "value int, slice int")
    five = spark.createDataFrame([(v, i) for i, v in enumerate(vals)] + [(None, 9)], "value int, slice int")
    assert folds.seeded_sum(one, "value", "slice").first().total == 17
    assert folds.seeded_sum(five, "value", "slice").first().total == 21


def test_combine_concat_and_small_chunks(spark):
    df = spark.createDataFrame(
        [(0, "A", 1), (1, "A", 2), (2, "B", 1), (3, "B", None), (4, "B", -2), (5, "C", 7)], "ord long, key string, value int"
    )
    got = {r.key: r.combined for r in folds.combine_concat(df, "key", "value", "ord", chunk=2).collect()}
    assert got == {"A": "1_@2", "B": "1_@-2", "C": "7_"}


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_sliding_windows_of_the_timed_lines(spark):
    df = spark.createDataFrame([(_ts(0.5), "a,b,a"), (_ts(2.0), "b,c,"), (_ts(21.0), "a")], "ts timestamp, value string")
    words = wd.words_of(df, F.col("value"), ["ts"])
    counts = wd.sliding_counts(words, "ts").collect()
    assert len(counts) == 41 and sum(r["count"] for r in counts) == 60
    by_end = {}
    for r in counts:
        by_end.setdefault(int(r.window_end.replace(tzinfo=UTC).timestamp()), {})[r.word] = r["count"]
    assert by_end[2] == {"a": 2, "b": 1}
    assert by_end[4] == {"a": 2, "b": 2, "c": 1} == by_end[20]
    assert by_end[22] == {"a": 1, "b": 1, "c": 1}
    assert by_end[40] == {"a": 1}
    native = words.groupBy(F.window("ts", "20 seconds", "2 seconds"), "word").count().count()
    assert native == 41


CELLS = [
    (b"0001", "c11", 1, b"before"),
    (b"00010", "c11", 1, b"start"),
    (b"000105", "c12", 1, b"other"),
    (b"00010730257914.5", "c11", 1, b"old"),
    (b"00010730257914.5", "c11", 2, b"new"),
    (b"00010730257914.5", "c11", 2, b"new"),
    (b"00010730363610.4", "c11", 1, b"stop"),
    (b"00011", "c11", 1, b"after"),
    (b"id001", "c11", 1, b"v1"),
    (b"id001", "c11", 2, b"v2"),
    (b"\xffkey", "c11", 1, b"\xff"),
]


def _cells(spark):
    rows = [(k, "c1", q, v, val) for k, q, v, val in CELLS]
    return spark.createDataFrame(rows, "row_key binary, family string, qualifier string, version long, value binary")


def test_get_and_scan_see_the_newest_version(spark):
    cells = _cells(spark)
    gets = spark.createDataFrame(
        [(1, b"00010730257914.5", "c1", "c11"), (2, b"000105", "c1", "c11"), (3, b"nope", "c1", "c11"), (4, b"\xffkey", "c1", "c11")],
        "request_id long, row_key binary, family string, qualifier string",
    )
    got = {r.request_id: r.value for r in cl.get_cells(cells, gets).collect()}
    assert got == {1: "new", 2: None, 3: None, 4: "�"}
    scans = spark.createDataFrame(
        [(7, b"00010", b"00010730363610.4", "c1", "c11"), (8, b"1", b"0", "c1", "c11"), (9, b"0", b"\xff\xff", "C1", "c11")],
        "request_id long, row_key binary, stop_key binary, family string, qualifier string",
    )
    rows = sorted((r.request_id, bytes(r.row_key), r.value) for r in cl.scan_cells(cells, scans).collect())
    assert rows == [(7, b"00010", "start"), (7, b"00010730257914.5", "new")]


def test_delete_trims_then_removes_the_newest(spark):
    cells = _cells(spark)
    for m, expected in [(1, None), (2, "v1"), (None, "v1")]:
        targets = spark.createDataFrame([(b"id001", "c1", "c11", m), (b"missing", "c1", "c11", m)],
                                        "row_key binary, family string, qualifier string, max_versions int")
        new_cells, touched = cl.apply_deletes(cells, targets)
        report = {bytes(r.row_key): r.value_after for r in cl.deletion_report(targets, touched).collect()}
        assert report == {b"id001": expected, b"missing": None}
        assert new_cells.where(F.col("row_key") == F.lit(b"0001")).count() == 1


def test_version_trim_and_width(spark):
    rows = [(b"r", "c1", "q", v, b"x" * v) for v in (1, 2, 3, 4, 4)] + [(b"r", "c1", "p", 1, b"")]
    cells = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, version long, value binary")
    kept = sorted(r.version for r in cl.trim_versions(cells, 3).where(F.col("qualifier") == "q").collect())
    assert kept == [2, 3, 4]
    width = cl.row_width(cells).first()
    assert (width.columns, width.versions, width.value_bytes) == (2, 5, 10)


def test_visits_cross_midnight_and_split_at_thirty_minutes(spark):
    import tempfile

    from tidewell.plans.page_views import site_daily_visits

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2026, 3, 2, 23, 40, tzinfo=UTC)
    minutes = [0, 10, 25, 50, 79, 200, 229.99, 260]
    rows = [(i, 1, "v", t0 + dt.timedelta(minutes=m), "/", None, "view", None, "x") for i, m in enumerate(minutes)]
    rows.append((0, 1, "v", t0, "/", None, "view", None, "x"))  # the first view loaded twice
    schema = ("view_id long, site_id long, visitor_id string, server_time timestamp, url string, referrer string, "
              "action_type string, time_spent_ms long, dt string")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/page_views.parquet")
    got = sorted(tuple(r) for r in site_daily_visits(spark, folder).collect())
    assert got == [(1, dt.date(2026, 3, 2), 1, 0, 5), (1, dt.date(2026, 3, 3), 2, 1, 3)]


def test_range_join_with_many_small_buckets(spark):
    """Tiny key ranges, so that requests span several of them."""
    cells = _cells(spark)
    scans = spark.createDataFrame(
        [(7, b"00010", b"00010730363610.4", "c1", "c11"), (8, b"", b"\xff\xff", "c1", "c11"), (9, b"00011", b"00011", "c1", "c11")],
        "request_id long, row_key binary, stop_key binary, family string, qualifier string",
    )
    rows = sorted((r.request_id, bytes(r.row_key), r.value) for r in cl.scan_cells(cells, scans, ranges=6).collect())
    assert rows == [
        (7, b"00010", "start"), (7, b"00010730257914.5", "new"),
        (8, b"0001", "before"), (8, b"00010", "start"), (8, b"00010730257914.5", "new"),
        (8, b"00010730363610.4", "stop"), (8, b"00011", "after"), (8, b"id001", "v2"), (8, b"\xffkey", "�"),
    ]


def test_hash_partitions_keep_keys_together(spark):
    from tests.conftest import data_dir

    df = spark.read.parquet(f"{data_dir('sf0.01')}/keyed_ints.parquet")
    placed = keyed.hash_partition(df, ["key"], 2).select("key", F.spark_partition_id().alias("partition")).distinct()
    assert placed.count() == df.select("key").distinct().count()
    assert placed.select("partition").distinct().count() == 2
    layout = keyed.hash_partition_layout(df, "key", 2)
    assert layout.where("partitions <> 1").count() == 0
    assert layout.agg(F.sum("rows")).first()[0] == df.count()


def test_region_splits_match_a_sorted_cut(spark):
    keys = [bytes([b]) + s for b in (0x00, 0x30, 0x31, 0x7F, 0xFF) for s in (b"", b"a", b"ab", b"\xff")]
    rows = [(k, "c1", "q", 1, b"v") for k in keys] + [(keys[0], "c1", "q", 2, b"w")]
    cells = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, version long, value binary")
    got = [(r.region, bytes(r.start_key), r.stop_key and bytes(r.stop_key), r.row_keys)
           for r in cl.region_splits(cells, 4).orderBy("region").collect()]
    ordered = sorted(set(keys))
    n = len(ordered)
    cut = {}
    for i, k in enumerate(ordered):
        cut.setdefault(((i + 1) * 4 - 1) // n, []).append(k)
    want = [(r, ks[0], cut[r + 1][0] if r + 1 in cut else None, len(ks)) for r, ks in sorted(cut.items())]
    assert got == want


def test_whole_file_lines_keep_a_carriage_return_that_is_text(spark):
    from tidewell.streaming.folders import file_lines

    files = spark.createDataFrame(
        [("crlf.csv", "h\r\na,1\r\n\r\n"), ("lf.json", 'x\r\n{"a":1}\r\n'), ("mixed.txt", "a\rb\nc\r\n"), ("end.txt", "last")],
        "path string, content string",
    )
    got = sorted((r.path, r.line_no, r.line) for r in file_lines(files).collect())
    assert got == [
        ("crlf.csv", 1, "h"), ("crlf.csv", 2, "a,1"), ("crlf.csv", 3, ""),
        ("end.txt", 1, "last"),
        ("lf.json", 1, "x"), ("lf.json", 2, '{"a":1}'),
        ("mixed.txt", 1, "a\rb"), ("mixed.txt", 2, "c\r"),
    ]


def test_utc_helpers_ignore_the_session_time_zone(spark):
    from tidewell.functions.timeutil import utc_date, utc_trunc

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = dt.datetime(2026, 3, 2, 23, 59, 30, tzinfo=UTC)
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(
            utc_date("ts").alias("d"),
            F.unix_micros(utc_trunc("ts", "hour")).alias("h"),
            F.unix_micros(utc_trunc("ts", "minute")).alias("m"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2026, 3, 2)
    assert row.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=UTC).timestamp()) * 1_000_000
    assert row.m == int(dt.datetime(2026, 3, 2, 23, 59, tzinfo=UTC).timestamp()) * 1_000_000
