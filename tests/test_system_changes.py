"""Bulk system requests compared with applying them one after another."""

from __future__ import annotations

import pandas as pd
import pytest

from fidelis.operators.catalog import SOURCE_TYPES
from fidelis.plans.governance_jobs import apply_system_changes

FIELDS = ["name", "source_type", "connector", "description", "is_active"]
DEFAULTS = {"source_type": "other", "connector": "", "description": "", "is_active": True}


def table(folder: str, name: str) -> list[dict]:
    rows = pd.read_parquet(f"{folder}/{name}.parquet", dtype_backend="numpy_nullable").to_dict("records")
    return [{k: None if v is pd.NA or v is pd.NaT else v for k, v in r.items()} for r in rows]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_requests_apply_in_order(spark, request, folder):
    folder = request.getfixturevalue(folder)
    old = table(folder, "data_systems")
    want = {("catalog", s["system_id"]): [s[f] for f in FIELDS] for s in old}
    changes = [c for c in table(folder, "catalog_changes") if c["target"] == "system"]
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        key = ("catalog", c["system_id"])
        bad = (c["name"] is not None and not c["name"].strip(" ")) or c["source_type"] not in (None, *SOURCE_TYPES)
        if c["op"] == "create" and c["name"] is not None and not bad:
            want["request", c["change_id"]] = [DEFAULTS.get(f) if c[f] is None else c[f] for f in FIELDS]
        elif c["op"] == "update" and key in want and not bad:
            want[key] = [before if c[f] is None else c[f] for f, before in zip(FIELDS, want[key])]
        elif c["op"] == "delete":
            want.pop(key, None)
    got = apply_system_changes(spark, folder).collect()
    assert {(r.origin, r.origin_id): [r[f] for f in FIELDS] for r in got} == want and len(got) == len(want)
    assert all(r.system_id == r.origin_id for r in got if r.origin == "catalog")
    new = [r.system_id for r in got if r.origin == "request"]
    assert len(set(new)) == len(new) and min(new, default=10**9) > max(s["system_id"] for s in old)
