"""Sliding word counts held as one running total for each word.

When a window moves on, the pane that enters it is added to the total and the pane that leaves it is
subtracted.  A word whose total falls to zero is forgotten, so the state holds only the words of the
newest windows, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidewell.operators.words import interval_seconds, message_words
from tidewell.streaming.runner import start_stream

#: A count of the windows that end from ``first_ms`` to ``last_ms``.
CLOSED_SCHEMA = "first_ms long, last_ms long, word string, count long"

NEVER = 2**63 - 1

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RunningTotal(StatefulProcessor):
    """The count of one word in the newest closed window, and the panes in or after that window."""

    def __init__(self, width_ms: int, slide_ms: int):
        self.width, self.slide = width_ms, slide_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # ``due`` is when the next timer of the word ends.
        self.state = handle.getValueState("word", "window_end long, count long, due long, ends array<long>, counts array<long>")

    def _read(self) -> tuple[int, int, int, np.ndarray, np.ndarray]:
        at, total, due, ends, counts = self.state.get() or (0, 0, NEVER, [], [])
        return at, total, due, np.array(ends, "i8"), np.array(counts, "i8")

    def _keep(self, at: int, total: int, due: int, ends: np.ndarray, counts: np.ndarray) -> None:
        """Forget the word, or hold it until a window that it is in can close."""
        if not total and not len(ends):
            self.state.clear()
            return
        following = at + self.slide if total else int(ends.min())
        if following < due:
            self.handle.registerTimer(following)
        self.state.update((at, total, min(due, following), ends.tolist(), counts.tolist()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        at, total, due, ends, counts = self._read()
        watermark = timerValues.getCurrentWatermarkInMs()
        all_ends, all_counts = [ends], [counts]
        for frame in rows:
            new = frame["pane_end_ms"].to_numpy()
            open_ = new > watermark  # else windows that it belongs to may have been written
            all_ends.append(new[open_])
            all_counts.append(frame["count"].to_numpy()[open_])
        ends, place = np.unique(np.concatenate(all_ends), return_inverse=True)
        counts = np.zeros(len(ends), "i8")
        np.add.at(counts, place, np.concatenate(all_counts))
        self._keep(at, total, due, ends, counts)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at, total, _, ends, counts = self._read()
        newest = timerValues.getCurrentWatermarkInMs() // self.slide * self.slide
        coming = ends > at
        changed = np.concatenate([ends[coming], ends + self.width])
        order = np.argsort(changed, kind="stable")
        changed = changed[order]
        totals = total + np.cumsum(np.concatenate([counts[coming], -counts])[order])
        # Each total holds from its change until the next one.
        first, totals = np.append(at + self.slide, changed), np.append(total, totals)
        last = np.minimum(np.append(changed, NEVER) - self.slide, newest)
        closed = (totals > 0) & (first <= last)
        total = int(totals[np.searchsorted(changed, newest, side="right")])
        held = ends > newest - self.width
        self._keep(max(at, newest), total, NEVER, ends[held], counts[held])
        yield pd.DataFrame({"first_ms": first[closed], "last_ms": last[closed], "word": key[0], "count": totals[closed]})

    def close(self) -> None:
        pass


def _count_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["pane_end", "word"]).aggregate([([], "count_all")])
        yield from counts.rename_columns(["pane_end", "word", "count"]).to_batches()


def start_closed_window_counts(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    topic: str = "lines.raw",
    width: str = "20 seconds",
    slide: str = "2 seconds",
    delay: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Write each ``width`` window of the words of ``topic`` to the folder ``out`` once, when it closes.

    A window closes when the watermark, ``delay`` behind the end of the newest pane, reaches its end.
    Rows of panes that ended before the watermark are dropped.  ``width`` is a multiple of ``slide``.
    Each task counts its words before the shuffle, so a very common word costs a few rows for each.
    The query keeps its state in RocksDB, as processors with timers need.
    """
    step = interval_seconds(slide)
    words = message_words(stream.where((F.col("topic") == topic) & F.col("timestamp").isNotNull()), ["timestamp"])
    pane_end = F.timestamp_seconds((F.floor(F.unix_micros("timestamp") / (step * 1_000_000)) + 1) * step)
    counts = words.select(pane_end.alias("pane_end"), "word").mapInArrow(
        _count_in_task, "pane_end timestamp, word string, count long"
    )
    timed = counts.withWatermark("pane_end", delay).withColumn("pane_end_ms", F.unix_millis("pane_end"))
    closed = timed.groupBy("word").transformWithStateInPandas(
        RunningTotal(interval_seconds(width) * 1000, step * 1000), CLOSED_SCHEMA, "Append", "EventTime"
    )
    ends = F.explode(F.sequence("first_ms", "last_ms", F.lit(step * 1000))).alias("end_ms")
    closed = closed.select(ends, "word", "count")
    end = F.timestamp_millis("end_ms")
    start = end - F.expr(f"INTERVAL {interval_seconds(width)} SECONDS")
    windows = closed.select(start.alias("window_start"), end.alias("window_end"), "word", "count")

    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return start_stream(windows, checkpoint, sink=out, every=every)
    finally:
        conf.set(STATE_STORE, before)
