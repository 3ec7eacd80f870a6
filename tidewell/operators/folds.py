"""Order- and layout-dependent folds made reproducible.

The classic RDD folds (``combineByKey``, ``aggregateByKey`` with a non-identity seed,
``aggregate``) give results that depend on how the input is split into partitions.  Here
the split is data: a ``slice`` column, assigned by :func:`slice_evenly` from the row order,
so every fold has one defined answer however Spark lays the rows out.

String folds of a hot key run in two levels: values are concatenated per
``(key, chunk of the order column)`` in parallel, then the chunk strings are joined in
chunk order.  Concatenation is associative, so this equals the single-pass fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewell.operators.ranking import global_positions

#: Width (in order-column units) of the chunks a hot key's string fold is split into.
DEFAULT_CHUNK = 1 << 18


def slice_evenly(df: DataFrame, order_col: str, n: int, name: str = "slice") -> DataFrame:
    """Cut the rows, ordered by ``order_col``, into ``n`` contiguous near-equal slices.

    For zero-based rank ``i`` of ``N`` rows, ``slice = ((i + 1) * n - 1) div N``: the layout
    ``parallelize(seq, n)`` produces.  Sizes differ by at most one; 5 rows in 4 slices give
    0, 1, 2, 3, 3.
    """
    ranked = global_positions(df, [F.col(order_col)], "_pos")
    return ranked.withColumn(
        name, F.floor((F.col("_pos") * F.lit(n) - F.lit(1)) / F.col("_total")).cast("int")
    ).drop("_pos", "_total")


def ordered_concat(
    df: DataFrame,
    group: list[str],
    order_col: str,
    piece: Column,
    name: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Per group, the ``piece`` strings concatenated in ``order_col`` order (NULL pieces skipped).

    Runs in two levels (see module notes) so one group never has to be sorted by one task.
    """
    pieces = df.select(*group, F.col(order_col).alias("_ord"), piece.alias("_piece")).where(F.col("_piece").isNotNull())
    first = pieces.groupBy(*group, F.floor(F.col("_ord") / F.lit(chunk)).alias("_chunk")).agg(
        F.expr("listagg(_piece, '') WITHIN GROUP (ORDER BY _ord)").alias("_part")
    )
    return first.groupBy(*group).agg(F.expr("listagg(_part, '') WITHIN GROUP (ORDER BY _chunk)").alias(name))


def combine_concat(df: DataFrame, key: str, value: str, order_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``combineByKey(v => v + "_", (c, v) => c + "@" + v, _ + _)`` over one slice.

    Per key, non-NULL values in ``order_col`` order: ``v1_@v2@v3...`` (one value gives ``v1_``).
    Built as ``@v1@v2...`` and the leading ``@v1`` rewritten to ``v1_``.
    """
    at = ordered_concat(df, [key], order_col, F.concat(F.lit("@"), F.col(value).cast("string")), "_at", chunk)
    return at.select(key, F.regexp_replace("_at", r"^@(-?[0-9]+)", "$1_").alias("combined"))


def seeded_concat(
    df: DataFrame,
    key: str,
    value: str,
    order_col: str,
    slice_col: str,
    zero: str = "100",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``aggregateByKey(zero)(_ + _, _ + _)`` on strings with the slice layout as data.

    Per key and slice: ``zero`` followed by the slice's values in order; then the slice
    results joined in slice order.  Values 3,2,4,5 in slices 0..3 give ``1003100210041005``.
    """
    per_slice = ordered_concat(df, [key, slice_col], order_col, F.col(value).cast("string"), "_vals", chunk)
    parts = per_slice.select(key, slice_col, F.concat(F.lit(zero), "_vals").alias("_part"))
    return parts.groupBy(key).agg(
        F.expr(f"listagg(_part, '') WITHIN GROUP (ORDER BY {slice_col})").alias("folded")
    )


def capped_min_sum(df: DataFrame, key: str, value: str, slice_col: str, zero: int = 100) -> DataFrame:
    """``aggregateByKey(zero)(min, _ + _)``: per key, the sum over slices of ``least(zero, min)``."""
    per_slice = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, slice_col)
        .agg(F.least(F.lit(zero), F.min(value)).alias("_m"))
    )
    return per_slice.groupBy(key).agg(F.sum("_m").cast("bigint").alias("folded"))


def seeded_sum(df: DataFrame, value: str, slice_col: str, zero: int = 1) -> DataFrame:
    """``aggregate(zero)(_ + _, _ + _)``: the global sum plus ``zero`` once per non-empty slice."""
    per_slice = df.where(F.col(value).isNotNull()).groupBy(slice_col).agg(F.sum(value).alias("_s"))
    return per_slice.agg(
        (F.coalesce(F.sum("_s"), F.lit(0)) + F.lit(zero) * F.count(F.lit(1))).cast("bigint").alias("total")
    )
