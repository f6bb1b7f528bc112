"""Document imports checked against plain-Python models that apply documents one by one."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from fidelis.plans import catalog_jobs, lineage_jobs
from fidelis.plans import interchange_jobs as J


def ordered_docs(base, kind):
    docs = pd.read_parquet(f"{base}/semantic_docs.parquet")
    docs = docs[docs.doc_kind == kind].sort_values(["received_at", "doc_id"])
    out = []
    for d in docs.itertuples():
        try:
            body = json.loads(d.body)
            if not isinstance(body, dict):
                body = None
        except ValueError:
            body = None
        out.append((d.doc_id, body))
    return out


def test_read_semantic_documents_fills_defaults(spark, sf001):
    got = {(r.doc_id, r.position): r for r in J.read_semantic_documents(spark, sf001).collect()}
    want = {}
    for doc_id, body in ordered_docs(sf001, "semantic_model"):
        if body is None:
            continue
        for i, m in enumerate(body.get("semantic_mappings", [])):
            want[(doc_id, i)] = (
                m.get("metric_id"), m.get("source_id"), m.get("definition_type", "metric"),
                m.get("local_name", ""), m.get("local_formula", ""), m.get("filters", []),
                sorted((m.get("column_mapping") or {}).keys()), m.get("is_consistent", True),
            )
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert (
            r.metric_id, r.source_id, r.definition_type, r.local_name, r.local_formula,
            list(r.filters), list(r.mapping_keys), r.is_consistent,
        ) == w


def test_import_new_systems_model(spark, sf001):
    known = set(pd.read_parquet(f"{sf001}/data_systems.parquet").name)
    want = {}
    for doc_id, body in ordered_docs(sf001, "semantic_model"):
        if body is None:
            continue
        for s in body.get("data_sources", []):
            name = s.get("name")
            if name is None or name in known or name in want:
                continue
            want[name] = (s.get("type") or "other", s.get("description") or "", doc_id)
    got = {r.name: (r.source_type, r.description, r.doc_id) for r in J.import_new_systems(spark, sf001).collect()}
    assert got == want


def test_import_semantic_documents_model(spark, sf001):
    systems = pd.read_parquet(f"{sf001}/data_systems.parquet").sort_values(["created_at", "system_id"])
    by_name = {}
    for s in systems.itertuples():
        by_name.setdefault(s.name, s.system_id)
    known_metrics = set(pd.read_parquet(f"{sf001}/metric_catalog.parquet").name)
    want = {}
    for doc_id, body in ordered_docs(sf001, "semantic_model"):
        if body is None:
            want[doc_id] = (False, 0, 0, 0, 0)
            continue
        created = updated = 0
        for m in body.get("metrics", []):
            if m.get("id") is None:
                continue
            if m["id"] in known_metrics:
                updated += 1
            else:
                created += 1
                known_metrics.add(m["id"])
        src = {}
        for s in body.get("data_sources", []):
            src[s.get("id")] = s.get("name")
        written = errors = 0
        for mp in body.get("semantic_mappings", []):
            name = src.get(mp.get("source_id"))
            if name is None or name not in by_name or mp.get("metric_id") not in known_metrics:
                errors += 1
            else:
                written += 1
        want[doc_id] = (True, created, updated, written, errors)
    got = {
        r.doc_id: (r.accepted, r.metrics_created, r.metrics_updated, r.mappings_written, r.error_count)
        for r in J.import_semantic_documents(spark, sf001).collect()
    }
    assert got == want


def test_import_dictionary_documents_model(spark, sf001):
    need = ["name", "description", "calculation", "data_type", "business_owner", "technical_owner",
            "source_systems", "update_frequency"]
    want = {}
    for doc_id, body in ordered_docs(sf001, "dictionary"):
        if body is None:
            continue
        for entry in (body.get("metrics") or {}).values():
            if any(entry.get(f) is None for f in need):
                continue
            want[entry["name"]] = (entry["description"], list(entry["source_systems"]), entry.get("tags", []), doc_id)
    got = {
        r.name: (r.description, list(r.source_systems), list(r.tags), r.doc_id)
        for r in J.import_dictionary_documents(spark, sf001).collect()
    }
    assert got == want


def apply_changes_model(catalog: pd.DataFrame, changes: pd.DataFrame) -> dict:
    fields = ["display_name", "description", "formula", "data_type", "category", "owner", "tags", "is_active"]
    state = {r.name: {f: getattr(r, f) for f in fields} | {"existing": True} for r in catalog.itertuples()}
    for c in changes.sort_values(["changed_at", "change_id"]).itertuples():
        name = c.metric_name
        if c.op == "delete":
            state.pop(name, None)
        elif c.op in ("upsert", "insert"):
            if name not in state:
                new = {"display_name": name, "description": "", "formula": "", "data_type": "numeric",
                       "category": "", "owner": "", "tags": [], "is_active": True, "existing": False}
                for f in fields:
                    v = getattr(c, f)
                    if v is not None and not (isinstance(v, float) and pd.isna(v)):
                        new[f] = v
                state[name] = new
            elif c.op == "upsert":
                for f in fields:
                    v = getattr(c, f)
                    if v is not None and not (isinstance(v, float) and pd.isna(v)):
                        state[name][f] = v
    return state


def test_apply_metric_changes_model(spark, sf001):
    catalog = pd.read_parquet(f"{sf001}/metric_catalog.parquet")
    changes = pd.read_parquet(f"{sf001}/metric_changes.parquet")
    want = apply_changes_model(catalog, changes)
    rows = catalog_jobs.apply_metric_changes(spark, sf001).collect()
    got = {r.name: r for r in rows}
    assert set(got) == set(want)
    old_ids = dict(zip(catalog.name, catalog.metric_id))
    ids = [r.metric_id for r in rows]
    assert len(set(ids)) == len(ids)
    for name, w in want.items():
        r = got[name]
        for f in ("display_name", "description", "formula", "data_type", "category", "owner", "is_active"):
            assert getattr(r, f) == w[f], (name, f)
        assert list(r.tags) == list(w["tags"])
        if w["existing"]:
            assert r.metric_id == old_ids[name]
        else:
            assert r.metric_id > max(old_ids.values())
    again = {r.name: r.metric_id for r in catalog_jobs.apply_metric_changes(spark, sf001).collect()}
    assert again == {r.name: r.metric_id for r in rows}


def test_export_semantic_model_counts(spark, sf001):
    counts = {r.section: r.entries for r in J.export_semantic_model(spark, sf001).collect()}
    systems = pd.read_parquet(f"{sf001}/data_systems.parquet")
    metrics = pd.read_parquet(f"{sf001}/metric_catalog.parquet")
    defs = pd.read_parquet(f"{sf001}/metric_definitions.parquet")
    active_s = set(systems[systems.is_active].system_id)
    active_m = set(metrics[metrics.is_active].metric_id)
    assert counts["data_sources"] == len(active_s)
    assert counts["metrics"] == len(active_m)
    assert counts["semantic_mappings"] == int((defs.metric_id.isin(active_m) & defs.source_id.isin(active_s)).sum())
    flows = pd.read_parquet(f"{sf001}/flow_requests.parquet")
    flows = flows[~((flows.channel == "form") & (flows.from_id == flows.to_id))]
    keys = {(a, b, t if t is not None else "etl") for a, b, t in zip(flows.from_id, flows.to_id, flows.flow_type)}
    assert counts["lineage"] == len(keys)


@pytest.mark.parametrize("kind", ["semantic_model", "dictionary"])
def test_corrupt_bodies_are_rejected_whole(spark, kind):
    from fidelis.sources import interchange as X

    # Made-up documents for the test: one valid, one truncated, one not an object.
    docs = spark.createDataFrame(
        [(1, kind, '{"metrics": {}}'), (2, kind, '{"metrics": {"a": '), (3, kind, "[1, 2]")],
        "doc_id long, doc_kind string, body string",
    )
    parsed = X.parse_top(docs)
    assert {r.doc_id: r.valid for r in parsed.collect()} == {1: True, 2: False, 3: False}


def test_exported_flows_are_the_current_flows(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("metric_catalog", "data_systems", "metric_definitions", "flow_requests")]
    lineage = J.semantic_model_sections(*tables)["lineage"].collect()
    got = {(r.from_source, r.to_source, r.flow_type): (r.description, r.schedule, r.is_active) for r in lineage}
    flows = lineage_jobs.upsert_system_flows(spark, sf001).collect()
    assert len(lineage) == len(flows)
    assert got == {
        (f"source_{r.from_id}", f"source_{r.to_id}", r.flow_type): (r.description, r.schedule, r.is_active) for r in flows
    }


def test_a_repeated_mapping_key_keeps_its_last_value_and_exports_again(spark):
    # A made-up document whose column mapping names one column twice.
    body = """{"osi_version": "1.0", "data_sources": [{"id": "s", "name": "CRM"}], "metrics": [],
        "semantic_mappings": [{"metric_id": "m", "source_id": "s", "local_name": "x", "column_mapping": {"a": "1", "b": "3", "a": "2"}}]}"""
    at = dt.datetime(2024, 1, 1)
    docs = spark.createDataFrame([(1, "semantic_model", "o", body, at)], "doc_id long, doc_kind string, organization string, body string, received_at timestamp")
    from fidelis.sources import interchange as X

    read = X.mappings(X.semantic_models(docs)).first()
    assert (read.mapping_keys, read.column_mapping) == (["a", "b"], {"a": "2", "b": "3"})

    pair = "array<struct<canonical_column:string,local_column:string>>"
    definitions = spark.createDataFrame(
        [(1, 1, 1, "metric", "x", "", "", [("a", "1"), ("b", "3"), ("a", "2")], [], True, "")],
        f"definition_id long, metric_id long, source_id long, definition_type string, local_name string, local_formula string, "
        f"local_description string, column_mapping {pair}, filters array<string>, is_consistent boolean, consistency_notes string",
    )
    metrics = spark.createDataFrame(
        [(1, "m", "", "", "", "", "", "", [], True)],
        "metric_id long, name string, display_name string, description string, data_type string, formula string, category string, "
        "owner string, tags array<string>, is_active boolean",
    )
    systems = spark.createDataFrame([(1, "CRM", "api", "", True)], "system_id long, name string, source_type string, description string, is_active boolean")
    flows = spark.createDataFrame(
        [], "from_id long, to_id long, flow_type string, channel string, description string, schedule string, is_active boolean, "
        "metrics_transferred array<long>, requested_at timestamp, request_id long",
    )
    exported = J.semantic_model_sections(metrics, systems, definitions, flows)["semantic_mappings"].first()
    assert exported.column_mapping == {"a": "2", "b": "3"}
