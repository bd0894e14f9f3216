"""Exact rounding and guarded division as Spark column expressions.

Report values are rounded half away from zero on exact decimal values, never on
doubles: ``round(1.005::double, 2)`` would round a binary approximation. Each ratio
is computed as a Spark DECIMAL quotient with at least 16 fractional digits and
then rounded with ``round`` (HALF_UP), so a tie is only seen when the exact value
is a tie. A zero or NULL denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator types that keep 16 fractional digits in the quotient.
_NUM = "decimal(28,6)"
_DEN = "decimal(20,0)"


def exact_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` may be an integer, a decimal with up to 6 places, or a double whose
    shortest decimal form has up to 6 places. NULL when ``den`` is 0 or NULL.
    """
    quotient = F.try_divide(num.cast(_NUM), den.cast(_DEN))
    return F.round(quotient, places).cast("double")


def pct(part: Column, whole: Column, places: int = 1) -> Column:
    """Percentage ``100 * part / whole`` rounded half away from zero."""
    return exact_ratio(part * F.lit(100), whole, places)


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return exact_ratio(total, count, places)


def as_exact(value: Column) -> Column:
    """A double or integer as a 6-place decimal, so sums of it are exact."""
    return value.cast(_NUM)


def safe_div(num: Column, den: Column) -> Column:
    """Plain double division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))
