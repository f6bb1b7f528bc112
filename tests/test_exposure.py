"""Inherited classifications compared with a search from every asset."""

from __future__ import annotations

import pandas as pd
import pytest

from fidelis.plans.governance_jobs import LEVELS, classification_exposure


def exposed(assets: list[dict], edges: list[tuple]) -> dict:
    own: dict = {}
    for a in sorted(assets, key=lambda a: (a["registered_at"], a["registration_id"])):
        text = (a["classification"] or "").strip(" ").lower()
        own[a["name"]] = LEVELS.index(text) + 1 if text in LEVELS else 0
    targets: dict = {}
    for s, t in edges:
        targets.setdefault(s, set()).add(t)
    best: dict = {}
    for start, level in own.items():
        seen, frontier, hops = set(), {start}, 0
        while level and frontier:
            hops += 1
            frontier = {t for s in frontier for t in targets.get(s, ())} - seen
            seen |= frontier
            for t in frontier:
                best[t] = max(best.get(t, (0, 0)), (level, -hops))
    named = (None, *LEVELS)
    return {n: (named[own.get(n, 0)], named[lv], -h) for n, (lv, h) in best.items() if lv > own.get(n, 0)}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_exposure_matches_a_search_from_every_asset(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assets = pd.read_parquet(f"{folder}/data_assets.parquet").dropna(subset=["name"]).to_dict("records")
    edges = pd.read_parquet(f"{folder}/asset_edges.parquet")
    want = exposed(assets, list(zip(edges.source_asset, edges.target_asset)))
    got = classification_exposure(spark, folder).collect()
    assert {r.name: (r.own_level, r.inherited_level, r.hops) for r in got} == want and len(got) == len(want)
