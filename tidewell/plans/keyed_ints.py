"""Queries over the ordered integer list ``keyed_ints(seq, key, value)``.

They cover frequency counts, value sums and lists, the skew probe (hash sample, counts,
top keys), the hash layout check, and the slice-dependent folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.operators import folds, keyed
from tidewell.sources.tables import read_table

#: The skew probe's sample: 10% of rows, seeded with 42, hashed on the row position.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
#: Number of slices the list is cut into for the layout-dependent folds.
SLICES = 4


def _ints(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyed_ints")


def key_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key."""
    return keyed.key_counts(_ints(spark, folder), ["key"])


KEY_FREQUENCY_SQL = "SELECT key, count(*)::BIGINT AS cnt FROM keyed_ints GROUP BY key"


def keyed_value_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, non-NULL values and their sum per key."""
    return keyed.value_sums(_ints(spark, folder), "key", "value")


KEYED_VALUE_SUMS_SQL = """
SELECT key, count(*)::BIGINT AS rows, count(value)::BIGINT AS non_null, sum(value)::BIGINT AS total
FROM keyed_ints GROUP BY key
"""


def grouped_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted list of all non-NULL values of each key, and its total."""
    return keyed.sorted_values_by_key(_ints(spark, folder), "key", "value")


GROUPED_KEY_VALUES_SQL = """
SELECT key,
       coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), []::INT[]) AS vals,
       coalesce(sum(value), 0)::BIGINT AS total
FROM keyed_ints GROUP BY key
"""


def keyed_ints_hash_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 10% sample keyed on ``seq``."""
    return keyed.hash_sample(_ints(spark, folder), "seq", SAMPLE_FRACTION, SAMPLE_SEED).select("seq", "key", "value")


_SAMPLE_PREDICATE = "('0x' || substr(md5('42:' || seq::VARCHAR), 1, 8))::BIGINT < 429496729"

KEYED_INTS_HASH_SAMPLE_SQL = f"SELECT seq, key, value FROM keyed_ints WHERE {_SAMPLE_PREDICATE}"


def sampled_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key inside the reproducible sample."""
    sample = keyed.hash_sample(_ints(spark, folder), "seq", SAMPLE_FRACTION, SAMPLE_SEED)
    return keyed.key_counts(sample, ["key"], "sample_count")


SAMPLED_KEY_COUNTS_SQL = f"""
SELECT key, count(*)::BIGINT AS sample_count FROM keyed_ints WHERE {_SAMPLE_PREDICATE} GROUP BY key
"""


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent keys of the sample; prints the sampled counts and the keys."""
    ints = _ints(spark, folder)
    report = keyed.hot_keys(
        ints, "key", k=3, count_name="sample_count", fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED, id_col="seq"
    )
    sample = keyed.hash_sample(ints, "seq", SAMPLE_FRACTION, SAMPLE_SEED)
    print("sampled counts (first 20 keys by count):")
    keyed.key_counts(sample, ["key"], "sample_count").orderBy(F.desc("sample_count"), "key").show(20)
    print("skewed keys:")
    report.show()
    return report


HOT_KEY_REPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY sample_count DESC, key))::INT AS rank, key, sample_count
FROM ({SAMPLED_KEY_COUNTS_SQL}) c
ORDER BY sample_count DESC, key LIMIT 3
"""


def top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three keys with the most rows, counted over the whole list."""
    return keyed.hot_keys(_ints(spark, folder), "key", k=3, count_name="cnt")


TOP_KEYS_SQL = """
SELECT (row_number() OVER (ORDER BY cnt DESC, key))::INT AS rank, key, cnt
FROM (SELECT key, count(*)::BIGINT AS cnt FROM keyed_ints GROUP BY key) c
ORDER BY cnt DESC, key LIMIT 3
"""


def key_counts_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Key counts with their position in (count desc, key asc) order."""
    return keyed.counts_in_order(_ints(spark, folder), "key")


KEY_COUNTS_SORTED_SQL = """
SELECT (row_number() OVER (ORDER BY cnt DESC, key))::BIGINT AS pos, key, cnt
FROM (SELECT key, count(*)::BIGINT AS cnt FROM keyed_ints GROUP BY key) c
"""


def hash_partition_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Hash partitioning into two partitions keeps each key in one partition."""
    return keyed.hash_partition_layout(_ints(spark, folder), "key", 2)


HASH_PARTITION_LAYOUT_SQL = "SELECT key, count(*)::BIGINT AS rows, 1::INT AS partitions FROM keyed_ints GROUP BY key"


def combine_concat_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, ``v1_@v2@...`` over the values in list order."""
    return folds.combine_concat(_ints(spark, folder), "key", "value", "seq")


COMBINE_CONCAT_BY_KEY_SQL = """
SELECT key,
       regexp_replace(string_agg('@' || value::VARCHAR, '' ORDER BY seq), '^@(-?[0-9]+)', '\\1_') AS combined
FROM keyed_ints WHERE value IS NOT NULL GROUP BY key
"""


def _sliced(spark: SparkSession, folder: str) -> DataFrame:
    return folds.slice_evenly(_ints(spark, folder), "seq", SLICES)


def slice_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Four contiguous near-equal slices of the list in ``seq`` order."""
    return _sliced(spark, folder).select("seq", "slice")


_SLICES_SQL = """
SELECT *, (((row_number() OVER (ORDER BY seq)) * 4 - 1) // (count(*) OVER ()))::INT AS slice FROM keyed_ints
"""

SLICE_ASSIGNMENT_SQL = f"SELECT seq, slice FROM ({_SLICES_SQL}) s"


def seeded_concat_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and slice, ``'100'`` followed by the values; slice results joined in slice order."""
    return folds.seeded_concat(_sliced(spark, folder), "key", "value", "seq", "slice", "100")


SEEDED_CONCAT_BY_KEY_SQL = f"""
SELECT key, string_agg(part, '' ORDER BY slice) AS folded FROM (
  SELECT key, slice, '100' || string_agg(value::VARCHAR, '' ORDER BY seq) AS part
  FROM ({_SLICES_SQL}) s WHERE value IS NOT NULL GROUP BY key, slice) p
GROUP BY key
"""


def capped_min_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the sum over slices of the slice minimum capped at 100."""
    return folds.capped_min_sum(_sliced(spark, folder), "key", "value", "slice", 100)


CAPPED_MIN_SUM_BY_KEY_SQL = f"""
SELECT key, sum(m)::BIGINT AS folded FROM (
  SELECT key, slice, least(100, min(value)) AS m
  FROM ({_SLICES_SQL}) s WHERE value IS NOT NULL GROUP BY key, slice) p
GROUP BY key
"""


def seeded_global_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all values plus the seed 1 once per non-empty slice."""
    return folds.seeded_sum(_sliced(spark, folder), "value", "slice", 1)


SEEDED_GLOBAL_SUM_SQL = f"""
SELECT (coalesce(sum(s), 0) + count(*))::BIGINT AS total FROM (
  SELECT slice, sum(value) AS s FROM ({_SLICES_SQL}) x WHERE value IS NOT NULL GROUP BY slice) p
"""
