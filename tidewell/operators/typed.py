"""Binding a DataFrame to a declared schema (a typed record such as ``Person``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def typed_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name.

    Every declared column must be present (``DataFrame.to`` would silently fill a missing
    nullable column with NULL); then ``to`` reorders, widens safe numeric types (int to
    bigint), drops extra columns and rejects unsafe casts such as string to bigint.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns required by the schema are missing: {', '.join(missing)}")
    return df.to(schema)
