"""Bulk definition requests compared with applying them one after another."""

from __future__ import annotations

import pandas as pd
import pytest

from fidelis.plans.governance_jobs import apply_definition_changes

FIELDS = ["definition_type", "local_name", "local_formula", "local_description"]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_requests_apply_in_order(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def rows(name):
        table = pd.read_parquet(f"{folder}/{name}.parquet", dtype_backend="numpy_nullable")
        return [{k: None if v is pd.NA or v is pd.NaT else v for k, v in r.items()} for r in table.to_dict("records")]

    old = {}
    for d in sorted(rows("metric_definitions"), key=lambda d: d["definition_id"]):
        old.setdefault((d["metric_id"], d["source_id"]), d)
    want = {k: [d[f] for f in FIELDS] + [d["is_consistent"]] for k, d in old.items()}
    metrics = {m["metric_id"] for m in rows("metric_catalog")} - {None}
    systems = {s["system_id"] for s in rows("data_systems")} - {None}
    changes = [c for c in rows("catalog_changes") if c["target"] == "definition"]
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        key = (c["metric_id"], c["system_id"])
        if c["local_name"] and key[0] in metrics and key[1] in systems:
            consistent = want[key][-1] if key in want else True
            want[key] = ["metric" if c["definition_type"] is None else c["definition_type"], c["local_name"], c["local_formula"] or "", c["local_description"] or "", consistent]
    got = apply_definition_changes(spark, folder).collect()
    assert {(r.metric_id, r.source_id): [r[f] for f in FIELDS] + [r.is_consistent] for r in got} == want
    assert len(got) == len(want) == len({r.definition_id for r in got})
    assert all(r.definition_id == old[r.metric_id, r.source_id]["definition_id"] for r in got if (r.metric_id, r.source_id) in old)
