"""Queries over the watched folders' content ``drop_lines(path, file_mtime, crlf, line_no, line)``.

A file is picked up when it sits directly in a day folder (``inbox/DATE/NAME``), its name
contains ``test`` (case-sensitive) and does not start with ``_`` or ``.`` (hidden files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewell.functions.text import split_tokens
from tidewell.operators import words as wd
from tidewell.sources.tables import read_table

NAME_CONTAINS = "test"


def watched_file(path: Column, name_contains: str = NAME_CONTAINS) -> Column:
    """The publisher's file rule on a relative path column."""
    parts = F.split(path, "/")
    name = F.element_at(parts, -1)
    return (
        (F.size(parts) == 3)
        & name.contains(name_contains)
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def _drops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drop_lines")


def split_tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Each dropped line split into its comma-separated tokens."""
    return _drops(spark, folder).select("path", "line_no", split_tokens("line").alias("tokens"))


SPLIT_TOKENS_PER_LINE_SQL = """
SELECT path, line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ','), ',') END AS tokens
FROM drop_lines
"""

_WATCHED_SQL = (
    "len(string_split(path, '/')) = 3 AND contains(string_split(path, '/')[3], 'test') "
    "AND NOT starts_with(string_split(path, '/')[3], '_') AND NOT starts_with(string_split(path, '/')[3], '.')"
)


def dir_text_reader(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the watched files, blank lines kept."""
    return _drops(spark, folder).where(watched_file(F.col("path"))).select("path", "line_no", "line")


DIR_TEXT_READER_SQL = f"SELECT path, line_no, line FROM drop_lines WHERE {_WATCHED_SQL}"


def drop_file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines and characters (code points) per watched file."""
    return (
        _drops(spark, folder)
        .where(watched_file(F.col("path")))
        .groupBy("path", "file_mtime")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("line") == "").alias("blank_lines"),
            F.sum(F.char_length("line")).cast("bigint").alias("chars"),
        )
    )


DROP_FILE_LINE_COUNTS_SQL = f"""
SELECT path, file_mtime, count(*)::BIGINT AS lines, count(*) FILTER (WHERE line = '')::BIGINT AS blank_lines,
       sum(length(line))::BIGINT AS chars
FROM drop_lines WHERE {_WATCHED_SQL} GROUP BY path, file_mtime
"""


def dir_lines_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """20 s / 2 s sliding word counts of the watched files' lines, timed by file modification."""
    lines = _drops(spark, folder).where(watched_file(F.col("path")))
    words = wd.words_of(lines, F.col("line"), ["file_mtime"])
    return wd.sliding_counts(words, "file_mtime", "20 seconds", "2 seconds")


DIR_LINES_SLIDING_WORD_COUNT_SQL = f"""
WITH w AS (SELECT epoch_us(file_mtime) // 2000000 AS p,
                  unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(line, ','), ',') END) AS word
           FROM drop_lines WHERE {_WATCHED_SQL})
SELECT to_timestamp((p + i) * 2 - 20) AS window_start, to_timestamp((p + i) * 2) AS window_end, word,
       count(*)::BIGINT AS count
FROM w, range(1, 11) r(i) GROUP BY 1, 2, 3
"""


def drop_file_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Files with the same lines in the same order as another, and the earliest of those.

    A file is known by its number of lines and two order-dependent 64-bit checksums, which are put
    together from its lines in parallel, so that files of any length can be compared.
    """
    lines = _drops(spark, folder)
    sums = F.bit_xor(F.xxhash64("line_no", "line")), F.bit_xor(F.xxhash64("line", "line_no", F.lit(1)))
    content = [F.count(F.lit(1)).alias("lines"), sums[0].alias("sum1"), sums[1].alias("sum2")]
    files = lines.groupBy("path").agg(F.min("file_mtime").alias("mtime"), *content)
    same = ["lines", "sum1", "sum2"]
    originals = files.groupBy(*same).agg(F.min(F.struct("mtime", "path")).alias("first"), F.count(F.lit(1)).alias("files"))
    return files.join(originals.where("files > 1"), same).select("path", F.col("first.path").alias("original"), "lines")


DROP_FILE_COPIES_SQL = """
WITH f AS (SELECT path, min(file_mtime) AS t, count(*)::BIGINT AS lines, list(line ORDER BY line_no) AS content
           FROM drop_lines GROUP BY path),
     o AS (SELECT *, first_value(path) OVER (PARTITION BY content ORDER BY t, path) AS original,
                  count(*) OVER (PARTITION BY content) AS files FROM f)
SELECT path, original, lines FROM o WHERE files > 1
"""
