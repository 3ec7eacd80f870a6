"""Catalog tables and session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_table(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    sort_by: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> bool:
    """Create managed table ``name`` from ``rows`` unless it exists; an existing table is
    left untouched even when ``rows`` differ.  Returns True when the table was created.

    With ``sort_by`` the rows are range-partitioned and sorted on those columns before the
    write, so the files hold contiguous, ordered key ranges and later range filters skip
    whole files and row groups.
    """
    if table_exists(spark, name):
        return False
    if sort_by:
        rows = rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    rows.write.mode("ignore").saveAsTable(name)
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
    return True


def save_table(df: DataFrame, name: str) -> None:
    """Save ``df`` as a new managed table; raises when a table of that name exists."""
    df.write.mode("errorifexists").saveAsTable(name)


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Save ``df`` as a new managed table in which equal values of ``key`` share one bucket, sorted.

    Aggregates by ``key`` and joins of tables with as many buckets need no shuffle, so the one made here
    serves every later query.  Each bucket is one file, read by one task: choose a key without a
    value that holds a large share of the rows.
    """
    rows = df.repartition(buckets, key)
    rows.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def sql_view(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name (replacing any view of
    that name, so the last registration wins) and run ``query``."""
    for view, frame in frames.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(query)
