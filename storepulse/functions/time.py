"""Date and hour columns.

Device instants are epoch milliseconds; they become a local calendar date and
a two-digit hour in an explicit IANA zone.  Order times are shop-local text
``yyyy-MM-dd HH:mm:ss`` that is split, never re-zoned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Epoch milliseconds of the years 1 to 9999, less a day on either side so
#: that any time zone stays inside them.
FIRST_MS, LAST_MS = -62135510400000, 253402214399999


def is_dated(ts_ms: Column | str) -> Column:
    """True when an epoch-millisecond instant has a calendar date."""
    return _col(ts_ms).isNotNull() & _col(ts_ms).between(FIRST_MS, LAST_MS)


def _local_wall_time(ts_ms: Column | str, tz: str) -> Column:
    # A device clock may report any number; beyond the calendar it has no date.
    ts_ms = F.when(is_dated(ts_ms), _col(ts_ms))
    # The session zone is UTC, so shifting the instant by the zone's offset
    # gives a timestamp whose UTC rendering is the wall time in ``tz``.
    return F.from_utc_timestamp(F.timestamp_millis(ts_ms), tz)


def epoch_date(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-millisecond instant in ``tz``."""
    return F.to_date(_local_wall_time(ts_ms, tz))


def epoch_hour(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Two-digit hour ('00'..'23') of an epoch-millisecond instant in ``tz``."""
    return F.date_format(_local_wall_time(ts_ms, tz), "HH")


def epoch_date_hour(ts_ms: Column | str = "ts", tz: str = "UTC") -> dict[str, Column]:
    """``log_date`` and ``log_hour`` columns, ready for ``withColumns``."""
    return {"log_date": epoch_date(ts_ms, tz), "log_hour": epoch_hour(ts_ms, tz)}


def is_valid_datetime_text(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` and a real instant."""
    t = _col(text)
    return F.coalesce(
        t.rlike(DATETIME_TEXT)
        & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        F.lit(False),
    )


def is_valid_date_text(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and a real calendar date."""
    t = _col(text)
    return F.coalesce(
        t.rlike(DATE_TEXT) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).isNotNull(),
        F.lit(False),
    )


def order_date_text(text: Column | str) -> Column:
    """Text before the first space; the whole text when there is no space."""
    return F.substring_index(_col(text), " ", 1)


def order_hour_text(text: Column | str) -> Column:
    """Text between the first space and the next colon, else null."""
    t = _col(text)
    space = F.instr(t, " ")
    rest = F.when(space > 0, t.substr(space + 1, F.length(t)))
    colon = F.instr(rest, ":")
    return F.when(colon > 0, rest.substr(F.lit(1), colon - 1))


def yesterday(date: Column | str) -> Column:
    """The calendar day before ``date``."""
    return F.date_sub(_col(date), 1)
