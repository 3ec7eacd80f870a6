"""Request replay against a brute-force, one-request-at-a-time simulation."""

import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tidewell.plans.cells import cell_request_replay


def _simulate(cells, requests):
    store = defaultdict(dict)
    for r in cells:
        store[(bytes(r.row_key), r.family, r.qualifier)][r.version] = bytes(r.value)
    state = {c: sorted(v.items(), key=lambda kv: -kv[0]) for c, v in store.items()}

    def newest(cell):
        versions = state.get(cell, [])
        return versions[0][1].decode("utf-8", "replace") if versions else None

    out = []
    for q in sorted(requests, key=lambda q: (q.requested_at, q.request_id)):
        cell = (bytes(q.row_key), q.family, q.qualifier)
        if q.op == "get":
            out.append((q.request_id, "get", bytes(q.row_key), newest(cell)))
        elif q.op == "scan":
            if q.stop_key is None:
                continue
            for c in sorted(k for k in state if k[1:] == cell[1:] and cell[0] <= k[0] < bytes(q.stop_key)):
                if state[c]:
                    out.append((q.request_id, "scan", c[0], newest(c)))
        else:
            versions = state.get(cell, [])
            if q.max_versions is not None:
                versions = versions[: q.max_versions]
            removed = versions[0][1].decode("utf-8", "replace") if versions else None
            state[cell] = versions[1:]
            out.append((q.request_id, "delete", bytes(q.row_key), removed))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sequential_simulation(spark, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    cells = spark.read.parquet(f"{path}/wide_cells.parquet").collect()
    requests = spark.read.parquet(f"{path}/cell_requests.parquet").collect()
    got = cell_request_replay(spark, path).collect()
    mine = Counter((r.request_id, r.op, bytes(r.row_key), r.value) for r in got)
    assert mine == Counter(_simulate(cells, requests))
