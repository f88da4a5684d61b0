"""Time helpers that do not depend on the session time zone.

Reports group by UTC calendar date and UTC hour. Spark's ``to_date`` and
``date_trunc`` use the session time zone, so these helpers work on epoch
seconds instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_epoch_seconds(value: datetime | str | int | float) -> int:
    """A reference time as epoch seconds; naive times and text are UTC."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date."""
    secs = F.unix_seconds(_col(ts))
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(unix_day(ts))


def epoch_timestamp() -> Column:
    """1970-01-01 00:00:00 UTC as a timestamp literal."""
    return F.timestamp_seconds(F.lit(0))


def exact_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double for integer-valued inputs.

    Converting a large integer to floating point before dividing loses its
    low digits. Here only an approximate whole part comes from floating
    point; the remainder is computed exactly in decimal arithmetic, so the
    result is the quotient rounded once or twice at the last bit.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    whole = F.floor(num.cast("double") / den.cast("double")).cast("decimal(38,0)")
    rest = num - whole * den
    return whole.cast("double") + rest.cast("double") / den.cast("double")


def seconds_to_days(seconds: Column) -> Column:
    """Whole seconds -> days as a double, without loss before the division."""
    return exact_quotient(seconds, F.lit(SECONDS_PER_DAY))
