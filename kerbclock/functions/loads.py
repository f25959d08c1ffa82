"""Passenger load (bus occupancy) categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's load codes: seats available, standing available, limited standing.
LOAD_CATEGORIES = {"SEA": "light", "SDA": "medium", "LSD": "heavy"}
KNOWN_LOADS = tuple(LOAD_CATEGORIES.values())
UNKNOWN_LOAD = "unknown"


def load_category(code: str) -> Column:
    """Map an exact load code to its category; any other value, including null, is ``unknown``."""
    cases = " ".join(
        f"WHEN '{key}' THEN '{category}'" for key, category in LOAD_CATEGORIES.items()
    )
    return F.expr(f"CASE {code} {cases} ELSE '{UNKNOWN_LOAD}' END")
