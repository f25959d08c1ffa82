"""Expression helpers shared by the other function modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a SQL expression to a Column, returning an existing Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def full_match_sql(text: str, pattern: str) -> str:
    """Build a SQL predicate for a full regex match. Unlike ``$``, allows no trailing newline."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def parse_integer(text: str) -> Column:
    """Parse digits with an optional sign as an int; null for any other input or on overflow."""
    is_integer = full_match_sql(text, r"[+-]?\d+")
    return F.expr(f"CASE WHEN {is_integer} THEN try_cast({text} AS int) END")
