"""Column expressions with exact, partition-independent results.

Money is summed as ``decimal`` so that totals do not depend on the order in which
partial sums meet, and ratios are rounded half away from zero with integer
arithmetic, because rounding a binary double (0.07125 is stored as
0.071249999...) can land on either side of a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import EVENT_TYPES

# Money amounts carry two decimals; sums are kept as wide decimals.
MONEY = "decimal(18,2)"
WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A money amount as ``decimal(18,2)``; finer input is rounded half up per row."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, rounded to 2 decimals, as a double.

    NULL inputs are skipped; the result is NULL when every input is NULL.
    """
    return F.sum(money(c)).cast("double")


def round_half_away(numerator: Column | str, denominator: Column | str, digits: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals.

    Both arguments must be whole numbers (counts, or amounts already scaled to
    whole cents). The quotient is formed with integer arithmetic:
    ``sign(n) * ((2 * 10^digits * |n| + d) div (2 * d)) / 10^digits`` for
    ``d > 0``. NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast(WIDE)
    d = _col(denominator).cast(WIDE)
    scale = 10**digits
    a = F.lit(2 * scale).cast(WIDE) * F.abs(n) + F.abs(d)
    b = F.lit(2).cast(WIDE) * F.abs(d)
    # a - pmod(a, b) is a multiple of b, so this decimal division is exact.
    q = ((a - F.pmod(a, b)) / b).cast("long")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d == 0, F.lit(None)).otherwise(signed.cast("double") / F.lit(float(scale)))


def ratio(numerator: Column | str, denominator: Column | str, digits: int = 4) -> Column:
    """Share or rate of two counts, rounded half away from zero (4 decimals by default)."""
    return round_half_away(numerator, denominator, digits)


def step_flag(step: str, column: Column | str = "event_type") -> Column:
    """1 when the event type equals ``step`` exactly, else 0 (also for NULL)."""
    return F.when(_col(column) == F.lit(step), 1).otherwise(0)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(ts))


def monday_week(d: Column | str) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    return F.date_trunc("week", _col(d)).cast("date")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, fractions dropped."""
    return F.unix_seconds(_col(ts))


def funnel_rank(column: Column | str = "event_type") -> Column:
    """Position of an event type in the funnel: page_view 1 ... purchase 5, others 6."""
    c = _col(column)
    expr = F.lit(len(EVENT_TYPES) + 1)
    for position, name in reversed(list(enumerate(EVENT_TYPES, start=1))):
        expr = F.when(c == F.lit(name), position).otherwise(expr)
    return expr
