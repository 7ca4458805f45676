"""Money arrives as text; it is validated and read as DECIMAL(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus, digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal_text(text: Column | str) -> Column:
    """True when the text, surrounding blanks removed, is a plain decimal."""
    return F.coalesce(F.trim(_col(text)).rlike(PLAIN_DECIMAL), F.lit(False))


def money_from_text(text: Column | str) -> Column:
    """Plain decimal text to DECIMAL(18,2), half up to cents; else null.

    Commas, exponents, ``NaN`` and blanks are not numbers here.
    """
    t = F.trim(_col(text))
    return F.when(plain_decimal_text(text), t.try_cast(MONEY))
