"""Report arithmetic: shares in tenths of a percent and ages in 365-day years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_tenths(count: Column | str, total: Column | str) -> Column:
    """``floor(count * 1000 / total + 0.5) / 10`` in doubles; 0 when total is 0.

    This rounds ties upward in tenths (23 of 80 gives 28.8) and differs from
    a decimal ``round(count / total * 100, 1)``.
    """
    c = _col(count).cast("double")
    n = _col(total).cast("double")
    return F.when(n == 0, F.lit(0.0)).otherwise(
        F.floor(c * 1000.0 / n + 0.5).cast("double") / 10.0
    )


def percent_complement(*shares: Column | str) -> Column:
    """``floor((100 - sum(shares)) * 10 + 0.5) / 10``; may be -0.1 by design."""
    rest = F.lit(100.0)
    for s in shares:
        rest = rest - _col(s)
    return F.floor(rest * 10.0 + 0.5).cast("double") / 10.0


def age_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole days from ``birthday`` to ``as_of`` divided by 365, toward zero.

    ``birthday`` must be a valid ``yyyy-MM-dd`` text, else the result is null.
    """
    from storepulse.functions.time import is_valid_date_text

    b = _col(birthday)
    as_of_col = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    days = F.datediff(as_of_col, F.to_date(F.try_to_timestamp(b, F.lit("yyyy-MM-dd"))))
    return F.when(is_valid_date_text(b), (days / 365).cast("int"))
