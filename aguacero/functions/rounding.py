"""Exact numeric helpers: NaN handling, two-decimal rounding and exact means.

Two rounding conventions exist in the project:

* the *frame* convention rounds ties to even (the behaviour of NumPy and pandas);
* the *model* convention rounds ties away from zero (the behaviour of SQL ``round``
  on decimals).

Aggregates are computed on exact decimals so that results never depend on
partitioning or summation order: every double is read as its shortest decimal
text (Spark's double-to-decimal cast does exactly that), summed as a decimal, and
the final quotient is rounded with integer arithmetic on the remainder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact representation used for sums: 20 integer digits, 18 fractional digits.
EXACT = T.DecimalType(38, 18)

HALF_EVEN = "half_even"
HALF_AWAY = "half_away"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def positive_zero(c: Column | str) -> Column:
    """Turn a negative zero into a positive zero."""
    c = _col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round2_even(c: Column | str) -> Column:
    """Round a double to two decimals with ties to even on ``x * 100``.

    ``rint`` is IEEE round-half-even, which is what NumPy uses; Spark's ``round``
    and ``bround`` work on the decimal expansion and disagree with it.
    """
    return positive_zero(F.rint(_col(c) * 100) / 100)


def round2_half_away(c: Column | str) -> Column:
    """Round a double to two decimals, ties away from zero, on its decimal text."""
    return F.round(_col(c).cast(EXACT), 2).cast("double")


def sunshine_hours(seconds: Column | str) -> Column:
    """Seconds of sunshine to hours, two decimals, ties to even; NaN gives NULL."""
    hours = nan_to_null(seconds) / F.lit(3600.0)
    return round2_even(hours)


def exact(c: Column | str) -> Column:
    """A double as an exact decimal of its shortest text."""
    return _col(c).cast(EXACT)


def round_ratio(total: Column, count: Column, mode: str = HALF_EVEN) -> Column:
    """``total / count`` rounded to two decimals exactly, as a double.

    ``total`` is an exact decimal (a sum of :func:`exact` values) and ``count`` a
    positive integer. With ``u = count / 100`` the rounded hundredths are
    ``q = (total - r) / u`` with ``r = pmod(total, u)``, and one is added when
    ``2r > u`` or, at a tie, when the mode says so. NULL when ``count`` is 0 or
    ``total`` is NULL.
    """
    unit = count.cast(T.DecimalType(20, 0)) * F.lit(Decimal("0.01"))
    rem = F.pmod(total, unit)
    hundredths = ((total - rem) / unit).cast(T.DecimalType(38, 0))
    twice = rem * 2
    if mode == HALF_EVEN:
        tie_up = F.pmod(hundredths, F.lit(2)) == 1
    elif mode == HALF_AWAY:
        tie_up = total >= 0
    else:
        raise ValueError(f"unknown rounding mode: {mode}")
    up = (twice > unit) | ((twice == unit) & tie_up)
    rounded = hundredths + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(count > 0, rounded.cast("double") / 100)


def exact_mean(c: Column | str, mode: str = HALF_EVEN) -> Column:
    """Aggregate: mean of non-NULL values, exact, rounded to two decimals."""
    c = _col(c)
    return round_ratio(F.sum(exact(c)), F.count(c), mode)


def exact_sum(c: Column | str, mode: str = HALF_EVEN, empty_as_zero: bool = True) -> Column:
    """Aggregate: sum of non-NULL values, exact, rounded to two decimals.

    With ``empty_as_zero`` a group without values sums to 0.0 (pandas), otherwise
    to NULL (SQL).
    """
    total = F.sum(exact(_col(c)))
    if empty_as_zero:
        total = F.coalesce(total, F.lit(0).cast(EXACT))
    return round_ratio(total, F.lit(1), mode)


def exact_extreme(c: Column | str, largest: bool, mode: str = HALF_EVEN) -> Column:
    """Aggregate: maximum or minimum, rounded to two decimals on its decimal text."""
    c = _col(c)
    value = F.max(c) if largest else F.min(c)
    return round_ratio(exact(value), F.lit(1), mode)
