"""The rule set applied to customer records sent by the monitored systems.

Customer records arrive from several business systems; each system's extract
is validated and scored on its own (grouped by ``source_id``).
"""

from __future__ import annotations

from fidelis.operators.trust import AllowedValuesRule, PatternRule, RangeRule, TrustConfig
from fidelis.operators.validation import SuiteConfig

SYSTEM = "source_id"
KEY = "customer_id"

# Columns every extract must fill, and the critical subset used for trust.
REQUIRED_COLUMNS = ["customer_id", "revenue", "order_count", "customer_segment", "last_purchase_date"]
CRITICAL_COLUMNS = ["customer_id", "revenue", "order_count"]

# Allowed inclusive ranges of numeric columns.
VALUE_RANGES = {"revenue": (0.0, 100000.0), "order_count": (0.0, 1000.0)}

# Expected type families of the numeric columns.
EXPECTED_TYPES = {"customer_id": "int", "revenue": "float", "order_count": "int"}

# Customer segments a record may carry, as exact text.
SEGMENTS = ("gold", "silver", "bronze", "platinum")

# Business rules of the validity dimension.
COUNTRY_PATTERN = "[A-Z]{2}$"
WHOLE_COUNTRY_PATTERN = r"[A-Z]{2}\z"  # no line break after it either
EMAIL_PATTERN = "[^@ ]+@[^@ ]+$"

# Scoring time and freshness limit of the timeliness dimension.
AS_OF = "2025-01-01T00:00:00Z"
MAX_AGE_DAYS = 90

# Systems compared by the cross-system checks, and the numeric tolerance.
LEFT_SYSTEM = 3
RIGHT_SYSTEM = 7
COMPARED_NUMERIC = ["revenue"]
COMPARED_TEXT = ["customer_segment"]
TOLERANCE = 0.01

# Limits of the policy gate, in percent, and the columns that must never be null.
COMPLETENESS_ABOVE = 95
DUPLICATES_BELOW = 1
AGREEMENT_ABOVE = 98
NEVER_NULL = ["customer_id", "revenue"]
POLICY_LEVEL = "error"


def suite_config() -> SuiteConfig:
    return SuiteConfig(
        required_columns=REQUIRED_COLUMNS,
        completeness_threshold=0.95,
        key_columns=[KEY],
        value_ranges=VALUE_RANGES,
        expected_types=EXPECTED_TYPES,
    )


def trust_config(weights: dict[str, float] | None = None) -> TrustConfig:
    cfg = TrustConfig(
        critical_columns=CRITICAL_COLUMNS,
        value_ranges=VALUE_RANGES,
        consistency_columns=["revenue", "order_count"],
        timestamp_column="last_purchase_date",
        max_age_days=MAX_AGE_DAYS,
        as_of=AS_OF,
        business_rules=[
            AllowedValuesRule("customer_segment", SEGMENTS),
            PatternRule("country_code", WHOLE_COUNTRY_PATTERN),
        ],
        key_columns=[KEY],
    )
    if weights is not None:
        cfg.weights = weights
    return cfg


def validity_rules() -> list:
    """The four business rules of the standalone validity score."""
    return [
        RangeRule("order_count", 0.0, 1000.0),
        AllowedValuesRule("customer_segment", SEGMENTS),
        PatternRule("country_code", COUNTRY_PATTERN),
        PatternRule("email", EMAIL_PATTERN),
    ]
