"""Calendar periods in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC `month` or `week` (Monday)."""
    micros = unix_micros(timestamp)
    days = (micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return trunc(date_from_unix_date(days.cast("int")), period)
