"""Word counting over text lines: tokens, per-period counts, sliding windows and top words.

Sliding windows are built from *panes*: counts per ``slide``-wide pane are computed once, and a
running total of each word then gives the windows.  The input is aggregated before it is multiplied,
unlike expanding every row into all its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewell.functions.text import decode_utf8, split_tokens
from tidewell.operators.ranking import top_k_per_group

#: Length of the stretches of time for which running totals are kept, in window widths.
STRETCH_WIDTHS = 100


def words_of(df: DataFrame, text: Column | str, keep: list[str], with_pos: bool = False) -> DataFrame:
    """One row per comma-separated word of ``text`` (see ``split_tokens``); NULL text gives none."""
    tokens = split_tokens(text)
    if with_pos:
        return df.select(*keep, F.posexplode(tokens).alias("pos", "word")).withColumn("pos", F.col("pos").cast("int"))
    return df.select(*keep, F.explode(tokens).alias("word"))


def message_words(messages: DataFrame, keep: list[str], with_pos: bool = False) -> DataFrame:
    """Words of message payloads decoded as UTF-8 (malformed bytes become U+FFFD)."""
    return words_of(messages, decode_utf8("value"), keep, with_pos)


def interval_seconds(interval: str) -> int:
    """Whole seconds of an interval written like ``"20 seconds"`` or ``"1 minute"``."""
    n, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(n) * scale


def pane_counts(words: DataFrame, time_col: str, slide: str = "2 seconds") -> DataFrame:
    """Word counts per ``slide``-wide pane aligned to the epoch: ``pane, word, count``.

    ``pane`` is the pane's index (start time divided by the pane width).
    """
    us = interval_seconds(slide) * 1_000_000
    pane = F.floor(F.unix_micros(time_col) / F.lit(us)).cast("long")
    return words.groupBy(pane.alias("pane"), "word").agg(F.count(F.lit(1)).alias("count"))


def windows_from_panes(
    panes: DataFrame, width: str = "20 seconds", slide: str = "2 seconds", count_col: str = "count", parts: int | None = None
) -> DataFrame:
    """Sliding-window counts ``window_start, window_end, word, count`` from pane counts.

    A pane's count is added to the window that it enters and subtracted from the first one that it has
    left.  So each word has one running total, which changes only there; windows in between repeat
    it, and those with a total of zero do not appear.  Pane counts of the same pane may repeat
    (partial counts of several batches); they are summed.

    Panes are shuffled, not the ``width / slide`` times as many window counts.  The totals of a word
    are taken over one stretch of time each, so that no task holds the whole history of a common
    word; panes beside a border count in both stretches.  ``parts`` tasks share them, if given: many
    enough keep the sort of each in memory, whatever the size of the shuffle.
    """
    step, covers = interval_seconds(slide), interval_seconds(width) // interval_seconds(slide)
    stretch = STRETCH_WIDTHS * covers
    first, last = F.floor((F.col("pane") + 1) / stretch), F.floor((F.col("pane") + covers) / stretch)
    near = panes.select("word", "pane", F.col(count_col).alias("n"), F.explode(F.sequence(first, last)).alias("stretch"))
    near = near.repartition(*([parts] if parts else []), "word", "stretch")
    enters = F.greatest(F.col("pane") + 1, F.col("stretch") * stretch)
    leaves = F.least(F.col("pane") + 1 + covers, (F.col("stretch") + 1) * stretch)
    both = F.array(F.struct(enters.alias("end"), F.col("n").alias("n")), F.struct(leaves.alias("end"), (-F.col("n")).alias("n")))
    changes = near.select("word", "stretch", F.explode(both).alias("change")).select("word", "stretch", "change.*")
    by_end = Window.partitionBy("word", "stretch").orderBy("end")
    totals = changes.select(
        "word", "end", F.lead("end").over(by_end).alias("until"), F.sum("n").over(by_end).cast("bigint").alias("count")
    ).where("count > 0 and until > end")  # of several changes at one end, the last leads on
    ends = totals.select("word", "count", F.explode(F.sequence("end", F.col("until") - 1)).alias("end"))
    end_ts = F.timestamp_seconds(F.col("end") * step)
    start_ts = (end_ts - F.expr(f"INTERVAL {interval_seconds(width)} SECONDS")).alias("window_start")
    return ends.select(start_ts, end_ts.alias("window_end"), "word", "count")


def sliding_counts(words: DataFrame, time_col: str, width: str = "20 seconds", slide: str = "2 seconds") -> DataFrame:
    """Count each word over windows ``[end - width, end)`` with ``end`` on multiples of ``slide``."""
    return windows_from_panes(pane_counts(words, time_col, slide), width, slide)


def tumbling_counts(words: DataFrame, time_col: str, width: str = "2 seconds") -> DataFrame:
    """Word counts per consecutive ``width`` window: ``window_start, window_end, word, count``."""
    counts = words.groupBy(F.window(time_col, width).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def counts_by(words: DataFrame, period: Column, name: str) -> DataFrame:
    """Word counts per period expression (a day, an hour, ...)."""
    return words.groupBy(period.alias(name), "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` most frequent words per group (count desc, then word in code-point order)."""
    return top_k_per_group(counts, group, [F.col("count").desc(), F.col("word").asc()], k)


def heavy_hitters(words: DataFrame, share: float = 0.01) -> DataFrame:
    """Words holding at least ``share`` of all words, with their counts.

    Counts are exact (a partial-aggregated ``groupBy``); the total is a scalar subquery over
    those counts, which reuses their shuffle instead of reading the words again.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share))


def distinct_words(words: DataFrame, period: Column, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per period (HyperLogLog++, relative standard deviation ``rsd``)."""
    return words.groupBy(period.alias(name)).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
