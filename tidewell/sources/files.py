"""File readers: CSV with a header, JSON lines, and text lines of watched folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, header: bool = True, **options: str) -> DataFrame:
    """CSV files with a header line; every column is text (no type inference pass)."""
    return spark.read.options(header=str(header).lower(), inferSchema="false", **options).csv(path)


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> tuple[DataFrame, StructType]:
    """JSON lines, with an explicit schema or an inferred one; returns the frame and its schema.

    Inference reads the input once more; pass ``schema`` to skip it on large inputs.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.json(path)
    return df, df.schema


def relative_path(file_uri: Column, root: str) -> Column:
    """The part of a file URI after the folder ``root``, as the file is named: percent-encoding is
    undone, and a plus sign is one.  ``root`` may have a scheme and host."""
    marker = re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    name = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.substr(name, F.instr(name, marker) + len(marker))


def text_dir_scan(
    spark: SparkSession, root: str, folders_glob: str, name_contains: str, recursive: bool = False
) -> DataFrame:
    """Lines of the files inside ``root/folders_glob`` whose name contains ``name_contains``.

    Returns ``path`` (relative to ``root``), ``file_mtime`` and ``line``.  Hidden files (names
    starting with ``_`` or ``.``) are skipped, as Spark does for every file source; without
    ``recursive`` only files directly inside a matched folder are read.
    """
    reader = spark.read.format("text").option("pathGlobFilter", f"*{name_contains}*")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(f"{root.rstrip('/')}/{folders_glob}")
    return _with_file_columns(df, root, folders_glob, recursive)


def _with_file_columns(df: DataFrame, root: str, folders_glob: str, recursive: bool) -> DataFrame:
    rel = relative_path(F.col("_metadata.file_path"), root)
    out = df.select(rel.alias("path"), F.col("_metadata.file_modification_time").alias("file_mtime"), F.col("value").alias("line"))
    if not recursive:
        depth = len(folders_glob.strip("/").split("/")) + 1
        out = out.where(F.size(F.split("path", "/")) == depth)
    return out


def text_dir_stream(
    spark: SparkSession,
    root: str,
    folders_glob: str,
    name_contains: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """:func:`text_dir_scan` as a stream: new files are picked up, oldest first, each once.

    With ``archive_dir`` each file is moved there once its batch has committed, so the
    watched folders only hold files not yet sent.
    """
    reader = (
        spark.readStream.format("text")
        .option("pathGlobFilter", f"*{name_contains}*")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    df = reader.load(f"{root.rstrip('/')}/{folders_glob}")
    return _with_file_columns(df, root, folders_glob, recursive=False)


def whole_file_stream(
    spark: SparkSession,
    root: str,
    files_glob: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Each new file as one row ``path, content`` (``path`` relative to ``root``).

    Reading a file whole keeps its line numbers and its header line together in one row,
    which line-split readers cannot promise.  Suits files that fit in a task's memory.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    df = reader.load(f"{root.rstrip('/')}/{files_glob}")
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("content"))
