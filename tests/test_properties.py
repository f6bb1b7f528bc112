"""Properties of trust scoring and validation on generated tables."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fidelis.operators import trust as T

SCHEMA = "g int, customer_id long, revenue double, order_count long, segment string, seen timestamp"

row = st.tuples(
    st.integers(0, 2),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.just(math.nan), st.floats(-1e7, 1e7, allow_nan=False)),
    st.one_of(st.none(), st.integers(-5, 2000)),
    st.one_of(st.none(), st.sampled_from(["gold", "Gold", " silver", "bronze", ""])),
    st.one_of(
        st.none(),
        st.datetimes(dt.datetime(2023, 1, 1), dt.datetime(2025, 6, 1)).map(lambda d: d.replace(tzinfo=dt.timezone.utc)),
    ),
)

CFG = T.TrustConfig(
    critical_columns=["customer_id", "revenue", "order_count"],
    value_ranges={"revenue": (0.0, 100000.0), "order_count": (0.0, 1000.0)},
    consistency_columns=["revenue", "order_count"],
    timestamp_column="seen",
    max_age_days=90,
    as_of="2025-01-01T00:00:00Z",
    business_rules=[T.AllowedValuesRule("segment", ("gold", "silver", "bronze"))],
    key_columns=["customer_id"],
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=25))
def test_scores_stay_in_range_and_groups_are_independent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    grouped = {r.g: r for r in T.trust_score(df, ["g"], CFG).collect()}
    for g, r in grouped.items():
        for d in T.DIMENSIONS + ("overall_score",):
            assert 0.0 <= getattr(r, d) <= 100.0, (d, r)
        alone = T.trust_score(df.where(f"g = {g}").drop("g"), [], CFG).collect()[0]
        assert [getattr(alone, d) for d in T.DIMENSIONS] == [getattr(r, d) for d in T.DIMENSIONS]
    assert set(grouped) == {r[0] for r in rows}
