"""Keyed aggregations over (key, value) rows: counts, sums, value lists, hot keys and layout.

All aggregations use Spark's partial (map-side) aggregation, so a key holding a large share
of the rows is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewell.functions.sampling import hash_fraction_keep
from tidewell.operators.ranking import global_positions, top_k_rows


def key_counts(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Rows per key (``reduceByKey`` over ones); NULL values still count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_sums(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: all rows, rows with a value, and the sum of the values (NULL when none)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("non_null"),
        F.sum(value).cast("bigint").alias("total"),
    )


def sorted_values_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: every non-NULL value in ascending order (repeats kept) and their total.

    The shuffle carries one ``(key, value, multiplicity)`` row per distinct pair rather than
    one row per input row, so a hot key costs as many rows as it has distinct values.  The
    list is expanded from the sorted multiplicities at the end.  Keys whose values are all
    NULL keep an empty list and a total of 0.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_m"))
    present = F.col(value).isNotNull()
    per_key = pairs.groupBy(key).agg(
        F.sort_array(
            F.collect_list(F.when(present, F.struct(F.col(value).alias("v"), F.col("_m").alias("m"))))
        ).alias("_vm"),
        F.sum(F.col(value).cast("bigint") * F.col("_m")).alias("total"),
    )
    return per_key.select(
        key,
        F.flatten(F.transform("_vm", lambda x: F.array_repeat(x["v"], x["m"].cast("int")))).alias("vals"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def hash_sample(df: DataFrame, id_col: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample keyed on a unique row id (see ``hash_fraction_keep``)."""
    return df.where(hash_fraction_keep(id_col, fraction, seed))


def bernoulli_sample(
    df: DataFrame, fraction: float = 0.1, seed: int | None = None, id_col: str | None = None
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement.

    With ``id_col`` the decision hashes the row id and is the same on every run and layout;
    without it Spark's ``sample`` is used, which changes with the seed and the partitioning.
    """
    if id_col is not None:
        return hash_sample(df, id_col, fraction, 42 if seed is None else seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def hot_keys(
    df: DataFrame,
    key: str,
    k: int = 3,
    count_name: str = "cnt",
    fraction: float | None = None,
    seed: int = 42,
    id_col: str | None = None,
) -> DataFrame:
    """The ``k`` most frequent non-NULL keys, ties broken by key ascending: ``rank, key, <count_name>``.

    With ``fraction`` the keys are counted in a hash sample on ``id_col`` first, which is how
    a skew probe keeps its cost small on a very large table.
    """
    if fraction is not None:
        if id_col is None:
            raise ValueError("a hash sample needs a unique id column")
        df = hash_sample(df, id_col, fraction, seed)
    counts = key_counts(df.where(F.col(key).isNotNull()), [key], count_name)
    top = top_k_rows(counts, [F.col(count_name).desc(), F.col(key).asc()], k)
    return top.select("rank", key, count_name)


def counts_in_order(df: DataFrame, key: str) -> DataFrame:
    """Key counts with ``pos``, the 1-based position in (count desc, key asc) order."""
    ranked = global_positions(key_counts(df, [key]), [F.col("cnt").desc(), F.col(key).asc()], "pos")
    return ranked.select(F.col("pos").cast("bigint"), key, "cnt")


def hash_partition(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Hash-partition into ``n`` partitions so that equal keys sit together."""
    return df.repartition(n, *keys)


def hash_partition_layout(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """Per key: its rows and how many of the ``n`` hash partitions hold them (1 when equal
    keys sit together).

    Rows are counted per task and key first; those counts are what is partitioned, so a small
    ``n`` moves no more than one row for each task and key.
    """
    per_task = df.groupBy(key, F.spark_partition_id().alias("_task")).agg(F.count(F.lit(1)).alias("rows"))
    placed = hash_partition(per_task, [key], n).withColumn("_partition", F.spark_partition_id())
    return placed.groupBy(key).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("_partition").cast("int").alias("partitions"),
    )
