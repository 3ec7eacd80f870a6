"""Removal of lines that many sites share, such as menus, notices and slogans.

How many sites hold a line is told by a HyperLogLog sketch for each line, built inside every task
and merged by the aggregation, so that a line on millions of sites takes a few kilobytes.  Where
an estimate is too near the limit to trust, the sites are counted exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewell.llm.storage import stored

#: Sketches have 2^12 registers: a standard error of 1.6 %.  Within three of them, sites are counted.
LOG_REGISTERS, MARGIN = 12, 0.05


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each line of enough words: its document, place, site and a 128-bit key of its text."""
    lines = docs.select("doc_id", "version", "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line"))
    words = r"\S" + r"\s+\S+" * (min_words - 1) if min_words > 1 else r"\S"
    key = F.xxhash64("line").alias("key"), F.xxhash64(F.lit(0), "line").alias("key_2")
    return lines.where(F.col("line").rlike(words)).select("doc_id", "version", "place", "site", *key)


def _shared(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` sites, with the smallest doc_id that holds them."""
    sketches = lines.groupBy("key", "key_2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"),
        F.min("doc_id").alias("first"),
    )
    sketches = stored(sketches.where(F.col("sites") >= min_sites * (1 - MARGIN) - 1), "shared-lines")
    near = F.col("sites") <= min_sites * (1 + MARGIN) + 1
    counted = lines.join(sketches.where(near).select("key", "key_2"), ["key", "key_2"], "left_semi")
    counted = counted.groupBy("key", "key_2").agg(F.countDistinct("site").alias("sites"), F.min("doc_id").alias("first"))
    return sketches.where(~near).unionByName(counted.where(F.col("sites") >= min_sites)).drop("sites")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, places: pd.Series) -> pd.Series:
    def rest(text: str | None, dropped: list[int] | None) -> str | None:
        if text is None:
            return None
        gone = set(dropped)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series(map(rest, texts, places), dtype=object)


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int,
    min_words: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
    site: str = "source",
    count: str | None = None,
) -> DataFrame:
    """``docs`` with its columns, where lines found on ``min_sites`` sites are gone from ``text``.

    A shared line stays in the document with the smallest id that holds it, so no content is lost
    altogether.  Lines of fewer than ``min_words`` words stay.  Every row is returned, if with an
    empty text; a NULL text stays NULL, and a NULL site counts for none.  ``count`` names a column
    for how many lines a document lost.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(site).cast("string").alias("site"), F.col(text).alias("text"))
    lines = _lines(own.withColumn("version", F.xxhash64("text")), min_words)
    gone = lines.join(_shared(lines, min_sites), ["key", "key_2"]).where(~F.col("doc_id").eqNullSafe(F.col("first")))
    gone = stored(gone.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")), "removed-lines")
    rows = docs.select(F.struct("*").alias("row"))
    same = gone.doc_id.eqNullSafe(rows.row[doc_id]) & (gone.version == F.xxhash64(rows.row[text]))
    rows = rows.join(gone.select("doc_id", "version", "places"), same, "left").select("row", "places")
    touched = F.col("places").isNotNull()
    left = _without(F.when(touched, F.col("row")[text]), F.col("places"))
    whole = F.when(touched, left).otherwise(F.col("row")[text])
    columns = [whole.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != count]
    return rows.select(*columns, *([F.coalesce(F.size("places"), F.lit(0)).alias(count)] if count else []))
