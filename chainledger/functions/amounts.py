"""Exact amount handling and deterministic rounding.

Raw amounts are integers in base units (``decimal(38,0)``).  Sums are taken
exactly in decimals and only the final value is turned into a double, through
its decimal text with an exponent: ``'<digits>E-18'`` parses to the correctly
rounded double of ``digits / 10^18``.  The result therefore does not depend on
partitioning or summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^53: beyond this a double has no fractional digits left to round.
_EXACT_DOUBLE_LIMIT = float(2 ** 53)


def scaled(amount: Column, decimals) -> Column:
    """``amount / 10^decimals`` as the correctly rounded double.

    ``decimals`` may be an int or an integer column (per-token decimals).
    """
    exponent = F.lit(int(decimals)) if isinstance(decimals, int) else decimals
    return F.concat(amount.cast("string"), F.lit("E-"), exponent.cast("string")).cast("double")


def native(amount: Column) -> Column:
    """Native coin amount from wei-like base units (18 decimals)."""
    return scaled(amount, 18)


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    Computed as ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` so that the same
    formula gives the same bits in any SQL engine; values too large to carry a
    fraction are returned unchanged.
    """
    factor = float(10 ** digits)
    shifted = F.abs(x) * F.lit(factor)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(shifted >= F.lit(_EXACT_DOUBLE_LIMIT), x)
        .otherwise(F.signum(x) * F.floor(shifted + F.lit(0.5)).cast("double") / F.lit(factor))
    )


def month_offset(later: Column, earlier: Column) -> Column:
    """Calendar-month difference: 31 December to 1 January is 1."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("long")


def utc_day(ts: Column) -> Column:
    return F.date_trunc("day", ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def utc_month(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def ordered_sum(values: Column) -> Column:
    """Sum of a bounded array of doubles in ascending order.

    Used for means of price ticks inside one hour or day: the group holds at
    most one tick per minute and chain, and summing in sorted order makes the
    mean bit-for-bit independent of shuffle order.
    """
    return F.aggregate(F.array_sort(values), F.lit(0.0), lambda acc, v: acc + v)
