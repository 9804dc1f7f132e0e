"""Money totals that do not depend on how the rows are split into tasks.

Summing doubles gives a total whose last bits change with the partitioning, so
two runs of the same report could disagree.  Each amount is therefore split in
two: its value to ten decimals, summed exactly as a decimal, and what is left,
summed as a double.  The rest is zero for amounts as people write them; it
carries digits beyond the tenth decimal and amounts too large for the decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EXACT = "decimal(28,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(amount: Column | str) -> tuple[Column, Column]:
    """The exact part of an amount, and the rest."""
    amount = _col(amount)
    exact = amount.try_cast(EXACT)
    return exact, amount - F.coalesce(exact.cast("double"), F.lit(0.0))


def _joined(exact: Column, rest: Column) -> Column:
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + rest


def total(amount: Column | str) -> Column:
    """Aggregate: the sum of the non-null amounts as a double, null when there is none."""
    exact, rest = _parts(amount)
    return _joined(F.sum(exact), F.sum(rest))


def total_over(amount: Column | str, window: WindowSpec) -> Column:
    """As :func:`total`, over the rows of a window."""
    exact, rest = _parts(amount)
    return _joined(F.sum(exact).over(window), F.sum(rest).over(window))


def partial_total(amount: Column | str, name: str) -> list[Column]:
    """Aggregates that :func:`final_total` later combines across groups: exact sum and rest."""
    exact, rest = _parts(amount)
    return [F.sum(exact).alias(f"{name}_exact"), F.sum(rest).alias(f"{name}_rest")]


def final_total(name: str) -> Column:
    """Aggregate over rows made by :func:`partial_total`: the same result as :func:`total` over all of them."""
    return _joined(F.sum(f"{name}_exact"), F.sum(f"{name}_rest"))


def partial_value(name: str) -> Column:
    """The total of one row made by :func:`partial_total`, as :func:`total` gives it."""
    return _joined(F.col(f"{name}_exact"), F.col(f"{name}_rest"))
