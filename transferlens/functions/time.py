"""Helpers for deriving dates, hours and weeks from epoch milliseconds.

All calculations use plain UTC arithmetic, so results do not depend on the session or host time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    weekday,
)

from transferlens.functions import ColumnOrName, as_column

Day = dt.date | str

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

TICKS_PER_HOUR = {"ms": MS_PER_HOUR, "s": 3_600}


def as_date(day: Day) -> dt.date:
    """Parse a ``YYYY-MM-DD`` string as a date. Date objects are returned unchanged."""
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def day_start_ms(day: Day) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (as_date(day).toordinal() - dt.date(1970, 1, 1).toordinal()) * MS_PER_DAY


def time_bucket(width: int, timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains the timestamp."""
    return floor(as_column(timestamp) / width)


def transfer_date(timestamp: ColumnOrName = "timestamp") -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(time_bucket(MS_PER_DAY, timestamp).try_cast("int"))


def transfer_hour(
    timestamp: ColumnOrName = "timestamp", epoch_unit: str = "ms"
) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch milliseconds (``"ms"``) or seconds (``"s"``)."""
    if epoch_unit not in TICKS_PER_HOUR:
        raise ValueError(
            f"epoch_unit must be one of {sorted(TICKS_PER_HOUR)}, not {epoch_unit!r}"
        )
    return pmod(time_bucket(TICKS_PER_HOUR[epoch_unit], timestamp), lit(24)).cast("int")


def transfer_week(timestamp: ColumnOrName = "timestamp") -> Column:
    """Convert epoch milliseconds to the start date (Monday) of the UTC week."""
    date = transfer_date(timestamp)
    return date_sub(date, weekday(date))
