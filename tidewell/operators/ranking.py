"""Global order statistics without a single-partition window.

An unpartitioned ``row_number()`` pulls every row into one task.  Here rows are first cut into
ranges of near-equal size that follow the sort order, the (small) table of range sizes gives each
range its starting offset, and rows are numbered inside their range in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewell.session import new_scratch


def global_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``, the 1-based position of each row in the total order ``order``, and ``_total``,
    the number of rows.

    Spark samples the sort keys for the bounds of the ranges, so they stay even however the keys
    are spread.  The ranges are written to the scratch folder once: their sizes and the numbering
    must see the same cut.
    """
    path = new_scratch(df.sparkSession, "positions")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.join(offsets, "_range")
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_range", "_offset")
    )


def prefix_max_before(
    df: DataFrame,
    group: list[str],
    order_col: str,
    value_col: str,
    name: str,
    block: int = 1 << 16,
) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over rows of the same group with a smaller ``order_col``.

    A running maximum per group is a prefix scan, and one hot group would otherwise be
    scanned by a single task.  Rows are cut into blocks of ``block`` consecutive order
    values: block maxima are aggregated in parallel, prefix-maxed over the small block
    table, and combined with a running maximum inside each block.  Rows that share an
    order value (repeated deliveries) never see each other.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", blk)
    per_block = d.groupBy(*group, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*group, "_blk", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    within = (
        Window.partitionBy(*group, "_blk")
        .orderBy(F.col(order_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        d.withColumn("_inblk", F.max(value_col).over(within))
        .join(carried, [*group, "_blk"], "left")
        .withColumn(name, F.greatest("_inblk", "_carry"))
        .drop("_blk", "_inblk", "_carry")
    )


def running(df: DataFrame, group: list[str], block: Column, order: list[str], value: Column, name: str, least: bool = False) -> DataFrame:
    """Add ``name``, the running sum (or, with ``least``, minimum) of ``value`` over a group's rows in
    ``order``, each row included.

    ``block`` cuts a group into parts that follow the order.  Parts are run through in parallel and
    start from the result of the parts before them, so a busy group is not one task's work.
    """
    total = F.min if least else F.sum
    rows = df.withColumn("_block", block).withColumn("_value", value)
    parts = rows.groupBy(*group, "_block").agg(total("_value").alias("_part"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, "_block", total("_part").over(before).alias("_before"))
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", total("_value").over(within)).join(parts, [*group, "_block"])
    both = F.least("_before", "_within") if least else F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return rows.withColumn(name, both).drop("_block", "_value", "_within", "_before")


def top_k_rows(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit(k)`` plans as a distributed top-k (``TakeOrderedAndProject``): each
    task keeps its own best ``k`` rows, so no full sort happens.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k.

    The ``row_number() <= k`` filter is planned with a group limit ahead of the shuffle,
    so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
