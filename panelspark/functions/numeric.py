"""Rounding, percent change and exact means as built-in column expressions.

Everything here stays inside Spark's generated code: no Python runs per row.

Exact means matter because a mean of doubles depends on the order in which
partitions are summed; a last-bit difference can flip a rounding tie and
then every growth rate built on it. Values are therefore summed as exact
decimals, divided once by the count and rounded half to even. Values that are
no numbers (NaN, infinities) are left out of sums and counts, like nulls;
numbers of 1e15 and more raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on the scaled value.

    ``rint(x * 10^d) / 10^d``; adding 0.0 turns -0.0 into 0.0.
    """
    factor = F.lit(float(10**digits))
    return F.rint(col * factor) / factor + F.lit(0.0)


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; null when previous is 0 or null."""
    return F.try_divide(current - previous, previous) * F.lit(100.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(numerator, denominator)


# Decimals kept by exact sums: a double's shortest decimal form is taken as its
# value, exactly up to this many decimals and 15 digits before the point.
DECIMALS = 12
_VALUE = f"DECIMAL({DECIMALS + 15},{DECIMALS})"
_TOTAL = f"DECIMAL(38,{DECIMALS})"


def number(value: str) -> str:
    """SQL for a double as an exact decimal; null for NaN, infinities and null.

    A number with more than 15 digits before the point raises an error: leaving it
    out would make a mean wrong without a trace.
    """
    return (f"CASE WHEN abs({value}) < 1e15D THEN TRY_CAST({value} AS {_VALUE}) "
            f"WHEN abs({value}) < DOUBLE('Infinity') THEN CAST(raise_error(concat("
            f"'Too large for an exact mean: ', CAST({value} AS STRING))) AS {_VALUE}) END")


def exact_sum(value: str) -> Column:
    """Aggregate: exact sum of the numbers in SQL expression ``value``."""
    return F.expr(f"CAST(sum({number(value)}) AS {_TOTAL})")


def number_count(value: str) -> Column:
    """Aggregate: how many rows ``exact_sum`` adds up."""
    return F.expr(f"count({number(value)})")


def mean_from_sums(total: str, count: str, digits: int) -> Column:
    """Exact mean ``total / count``, rounded half-even to ``digits`` (0 to 3) decimals.

    ``total`` and ``count`` are SQL expressions (column names, or aggregates
    such as ``sum(total)``). With ``t = total * 10^digits``, ``r = t mod count``
    and ``q = (t - r) / count``, the result rounds up when ``2r > count``, down
    when ``2r < count`` and to the even neighbour on a tie. Null when ``count``
    is 0.
    """
    d = f"CAST({count} AS DECIMAL(20,0))"
    t = f"(CAST({total} AS DECIMAL(33,{DECIMALS})) * CAST({10**digits} AS DECIMAL(4,0)))"
    r = f"pmod({t}, {d})"
    q = f"CAST(({t} - {r}) / {d} AS BIGINT)"
    rounded = (f"CASE WHEN {r} * 2 > {d} THEN {q} + 1 WHEN {r} * 2 < {d} THEN {q} "
               f"ELSE {q} + pmod({q}, 2) END")
    return F.expr(f"CASE WHEN ({count}) > 0 THEN CAST({rounded} AS DOUBLE) / {10**digits}D "
                  f"+ 0.0D END")


def exact_mean(value: str, digits: int) -> Column:
    """Aggregate: exact mean of the numbers in SQL expression ``value``, half-even."""
    return mean_from_sums(f"sum({number(value)})", f"count({number(value)})", digits)
