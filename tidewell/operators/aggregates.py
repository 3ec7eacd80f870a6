"""Aggregates of one's own, defined by the steps they go through and usable in SQL.

Spark cannot pre-aggregate a Python aggregate.  So each one is registered as two functions:
``<name>_part`` turns some rows of a group into a state, and ``<name>`` merges a group's states and
finishes.  A query groups by key and part first, then by key, which spreads a very common key over
several tasks.
"""

from __future__ import annotations

import dataclasses
import functools
import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession, functions as F
from pyspark.sql.functions import PandasUDFType


@dataclasses.dataclass(frozen=True)
class Aggregate:
    """``start`` gives an empty state, ``update`` adds rows (one array for each argument), ``merge``
    joins two states, and ``finish`` turns a state into the result, of the SQL type ``returns``."""

    start: Callable[[], Any]
    update: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str


def register_aggregate(spark: SparkSession, name: str, steps: Aggregate) -> None:
    """Make ``<name>_part(arguments...)`` and ``<name>(state)`` known to SQL."""

    def part(*columns: pd.Series) -> bytes:
        return pickle.dumps(steps.update(steps.start(), *(column.to_numpy() for column in columns)))

    def whole(states: pd.Series) -> Any:
        return steps.finish(functools.reduce(steps.merge, map(pickle.loads, states), steps.start()))

    spark.udf.register(f"{name}_part", F.pandas_udf(part, "binary", PandasUDFType.GROUPED_AGG))
    spark.udf.register(name, F.pandas_udf(whole, steps.returns, PandasUDFType.GROUPED_AGG))


def _united(spans: np.ndarray) -> np.ndarray:
    """Rows (start, end) with those that overlap or touch made one, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    if not len(spans):
        return spans
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.append(True, spans[1:, 0] > reach[:-1])
    return np.column_stack([spans[first, 0], reach[np.append(first[1:], True)]])


def _busy_times(periods: np.ndarray) -> list[int | None]:
    idle = periods[1:, 0] - periods[:-1, 1]
    return [int((periods[:, 1] - periods[:, 0]).sum()), len(periods), int(idle.max()) if len(idle) else None]


#: Of spans of time (start, end): their length without overlaps, how many stretches they form, and
#: the longest gap between two of those, NULL where there is only one.
BUSY_TIME = Aggregate(
    start=lambda: np.zeros((0, 2), "i8"),
    update=lambda periods, start, end: _united(np.concatenate([periods, np.column_stack([start, end])])),
    merge=lambda a, b: _united(np.concatenate([a, b])),
    finish=_busy_times,
    returns="array<bigint>",
)
