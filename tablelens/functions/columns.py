"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end``: the number of midnights crossed.

    23:59 to 00:01 on the next day is 1; a delivery before the purchase is negative.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean that truncates toward zero (-3.5 gives -3), as integer ``AVG`` does in SQL.

    Takes the names of a summed column and a count column; null when the count is 0.
    """
    return F.when(F.col(count) != 0, F.expr(f"`{total}` div `{count}`"))


def round_half_even(c: ColumnOrName, digits: int = 1) -> Column:
    """Round with ties to even (6.25 gives 6.2), as pandas and Python do."""
    return F.bround(_col(c).cast("double"), digits)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """100 x part / whole as a double; null when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def present(c: ColumnOrName, nan_is_missing: bool = False) -> Column:
    """True where a value is present; optionally NaN counts as missing too."""
    col = _col(c)
    if nan_is_missing:
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()
