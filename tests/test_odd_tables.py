"""The whole-table models again, on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fidelis.plans import reconcile_jobs as J
from tests import test_reconcile as TR


def test_reconciliation_on_odd_tables(spark, odd_dir):
    expected = TR.model(odd_dir)
    got = defaultdict(list)
    for r in sorted(J.divergence_log(spark, odd_dir).collect(), key=lambda r: (r.metric_id, r.seq)):
        got[r.metric_id].append((r.divergence_type, r.severity, r.source_a_id, r.source_b_id))
    scores = {r.metric_id: r for r in J.metric_consistency_scores(spark, odd_dir).collect()}
    for mid, e in expected.items():
        assert got.get(mid, []) == e["log"], mid
        assert (scores[mid].consistency_score, scores[mid].status) == (e["score"], e["status"]), mid
