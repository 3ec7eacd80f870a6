"""Every query that keeps a ``<NAME>_SQL`` constant beside it must agree with that SQL.

Run on the sf0.01 tables and on the small tables with nulls, repeated rows and keys.
"""

import importlib
import os
import pkgutil
import tempfile

import pytest

import tidewell.plans
from tests.compare import duck, mismatch_in_duck
from tests.conftest import data_dir


def sql_pairs():
    out = []
    for info in pkgutil.iter_modules(tidewell.plans.__path__):
        mod = importlib.import_module(f"tidewell.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", sql_pairs())
def test_query_matches_sql(spark, query, sql, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert mismatch_in_duck(duck(path), query(spark, path), sql, f"{scratch}/got") == ""
