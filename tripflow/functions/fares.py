"""Column expressions for deriving a trip's pricing rule."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, col, concat, lit, when

STANDARD_RATE_CODE = 1
STANDARD_RULE = "STANDARD"

# The published pricing rules and their descriptions.
FARE_RULES = (
    ("STANDARD", "Standard rate"),
    ("SPECIAL:2", "JFK"),
    ("SPECIAL:3", "Newark"),
    ("SPECIAL:4", "Nassau or Westchester"),
    ("SPECIAL:5", "Negotiated fare"),
    ("SPECIAL:6", "Group ride"),
    ("SPECIAL:99", "Other"),
    ("SPECIAL:UNKNOWN", "Unknown"),
)

# Rate codes covered by FARE_RULES. A null code also has a rule, SPECIAL:UNKNOWN.
DESCRIBED_RATE_CODES = (1, 2, 3, 4, 5, 6, 99)


def composite_key(*columns: str) -> Column:
    """Build a colon-separated key from the columns, replacing nulls with ``UNKNOWN``."""
    return array_join(
        array(*[col(name).cast("string") for name in columns]), ":", "UNKNOWN"
    )


def fare_rule(rate_code_col: str, *detail_cols: str) -> Column:
    """Return ``STANDARD`` for the standard rate, otherwise ``SPECIAL:`` plus the rate code and any detail columns."""
    special_rule = concat(lit("SPECIAL:"), composite_key(rate_code_col, *detail_cols))
    return when(col(rate_code_col) == STANDARD_RATE_CODE, STANDARD_RULE).otherwise(
        special_rule
    )
