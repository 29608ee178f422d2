"""Calendar expressions over the feed's separate year, month, day and hour columns.

All instants are built in UTC explicitly, so results do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def obs_time(yr="yr", mo="mo", da="da", hr="hr") -> Column:
    """The instant yr-mo-da hr:00:00 UTC; NULL when the parts are not a real time."""
    return F.try_make_timestamp(
        F.col(yr), F.col(mo), F.col(da), F.col(hr), F.lit(0), F.lit(0), F.lit("UTC")
    )


def calendar_date(yr="yr", mo="mo", da="da") -> Column:
    """The date yr-mo-da, or NULL when it is not a calendar date."""
    return F.try_make_timestamp_ntz(
        F.col(yr), F.col(mo), F.col(da), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def is_valid_hour(hr="hr") -> Column:
    h = F.col(hr)
    return h.isNotNull() & h.between(0, 23)


def hours_in_year(yr="yr") -> Column:
    """8784 in a leap year, else 8760."""
    y = F.col(yr)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(8784)).otherwise(F.lit(8760))


def hours_in_month(yr="yr", mo="mo") -> Column:
    """24 times the days of month yr-mo (valid months only)."""
    first = F.make_date(F.col(yr), F.col(mo), F.lit(1))
    return (F.dayofmonth(F.last_day(first)) * F.lit(24)).cast("int")


def epoch_seconds(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)
