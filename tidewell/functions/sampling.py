"""Reproducible sampling predicates."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F


def hash_fraction_keep(id_col: Column | str, fraction: float, seed: int | str) -> Column:
    """Bernoulli keep-predicate that depends only on the row id, never on partitioning.

    A row is kept when the first 8 hex digits of ``md5('<seed>:<id>')``, read as an unsigned
    32-bit integer, are below ``floor(fraction * 2**32)``.  Hash a unique row id, not a
    grouping key, or whole groups drop in or out together.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(int(math.floor(fraction * 2**32)))
