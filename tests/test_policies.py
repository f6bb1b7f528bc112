"""Policies against measured values."""

from __future__ import annotations

import math
import operator

import pytest

from fidelis.plans.governance_jobs import enforce_policies, register_policies
from fidelis.plans.validation_jobs import policy_gate

SIGNS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "=": operator.eq}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_policies_are_checked_rule_by_rule(spark, request, folder):
    folder = request.getfixturevalue(folder)
    measured: dict = {}
    for r in policy_gate(spark, folder).collect():
        measured.setdefault(r.source_id, {})[r.rule] = r.value
    want = {}
    for p in register_policies(spark, folder).collect():
        for system, values in measured.items():
            checked, failed = 0, set()
            for rule in p.rules or []:
                value, limit = values.get(rule.measure), rule.threshold
                if value is None or limit is None or math.isnan(limit) or rule.comparison not in SIGNS:
                    continue
                checked += 1
                if not SIGNS[rule.comparison](limit if abs(value - limit) <= 1e-6 else value, limit):
                    failed.add(rule.measure)
            action = p.enforcement_level if failed else "none"
            want[p.policy_name, system] = (checked, len(p.rules or []) - checked, sorted(failed), not failed, action)
    got = enforce_policies(spark, folder).collect()
    assert {(r.policy_name, r.source_id): tuple(r)[2:] for r in got} == want and len(got) == len(want)
