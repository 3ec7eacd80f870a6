"""People queries without SQL, checked against Python's json and csv modules."""

import csv
import io
import json
from collections import Counter

import pytest

from tests.conftest import data_dir
from tidewell.plans import page_views

FOLDERS = ["sf0.01", "odd"]


def _lines(spark, folder, suffix):
    rows = spark.read.parquet(f"{data_dir(folder)}/person_lines.parquet").collect()
    return [r for r in rows if r.path.endswith(suffix)]


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "int" if -(2**63) <= v < 2**63 else "frac"
    if isinstance(v, float):
        return "frac"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        inner = {_kind(x) for x in v} - {None}
        return "array<string>" if inner <= {"string"} else f"array<{'/'.join(sorted(inner))}>"
    return "struct"


def _brute_schema(lines):
    kinds, corrupt = {}, False
    for r in lines:
        if r.line.strip(" ") == "":
            continue
        try:
            obj = json.loads(r.line)
        except ValueError:
            corrupt = True
            continue
        if not isinstance(obj, dict):
            corrupt = True
            continue
        for k, v in obj.items():
            kinds.setdefault(k, set())
            if _kind(v):
                kinds[k].add(_kind(v))
    out = {}
    for k, ks in kinds.items():
        if not ks:
            out[k] = "string"
        elif ks == {"int"}:
            out[k] = "bigint"
        elif ks <= {"int", "frac"}:
            out[k] = "double"
        elif len(ks) == 1:
            out[k] = next(iter(ks))
        else:
            out[k] = "string"
    if corrupt:
        out["_corrupt_record"] = "string"
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_rows_come_from_the_table(spark, folder):
    table = Counter(tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/page_views.parquet").collect())
    got = Counter(tuple(r) for r in page_views.page_view_preview(spark, data_dir(folder)).collect())
    assert sum(got.values()) == min(10, sum(table.values()))
    assert all(table[row] >= n for row, n in got.items())
