"""Exact fixed-point arithmetic for values published with two decimal places.

Minutes and percentages are represented as integer *hundredths*. Integer sums don't depend on the
order in which partitions are merged, and a mean of exactly 1.125 rounds to 1.13 on every run.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbclock.functions.expressions import as_column


def threshold_to_hundredths(value: float) -> float:
    """Convert a threshold to hundredths without floating-point error: 0.29 gives exactly 29."""
    return float(Decimal(str(value)) * 100)


def seconds_to_minute_hundredths(seconds: str) -> Column:
    """Round whole seconds to hundredths of a minute. Values are multiples of 1/3, so never tie."""
    return F.expr(f"bigint(rint(({seconds}) * 5 / 3))")


def to_hundredths(value: str) -> Column:
    """Convert a value with two decimal places to exact integer hundredths."""
    return F.expr(f"bigint(rint(({value}) * 100))")


def from_hundredths(value: Column | str) -> Column:
    """Convert integer hundredths to a double for output."""
    return as_column(value) / 100.0


def clamp(value: str, min_value: float, max_value: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.expr(
        f"nvl2({value}, least(greatest({value}, {min_value}), {max_value}), NULL)"
    )


def rounded_mean(total_hundredths: str, count: str) -> Column:
    """Round the exact mean to two decimals, half away from zero; null if ``count`` is 0."""
    total = f"({total_hundredths})"
    count = f"({count})"
    rounded = f"(2 * {total} + if({total} < 0, -{count}, {count})) div (2 * {count})"
    return F.expr(f"CASE WHEN {count} > 0 THEN ({rounded}) / 100 END")


def rounded_percentage(numerator: str, denominator: str) -> Column:
    """Round the exact percentage to two decimals, half away from zero; null on division by 0."""
    return rounded_mean(f"({numerator}) * 10000", denominator)


def percentage(numerator: str, denominator: str) -> Column:
    """Compute the percentage at full precision; null on division by 0."""
    return F.expr(f"try_divide(100 * ({numerator}), {denominator})")
