"""Intermediate tables and binary files, written by Spark to storage that all executors share.

Spark's commit protocol keeps what failed, repeated or lost tasks have written out of sight, and
any file system that Spark writes to will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.session import new_scratch


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared scratch folder and read from there.

    What is read more than once is made only once, outlives its executors, and has a known size,
    by which joins with it are planned.
    """
    path = new_scratch(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def write_blobs(blobs: DataFrame, path: str, last: int) -> None:
    """Write the rows of ``blobs.blob``, each of which ends in the byte ``last``, to ``path``.

    The text writer puts the bytes of a string down as they are and then its line separator,
    which takes the place of the last byte.
    """
    body = F.expr("substring(blob, 1, octet_length(blob) - 1)").cast("string")
    (
        blobs.select(body.alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", chr(last))
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of the files below a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("path", "content")
