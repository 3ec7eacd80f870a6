"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a dimension table to a fact table.

    Adaptive execution measures the dimension and broadcasts it only where it is small.
    """
    return facts.join(dim, on, how)
