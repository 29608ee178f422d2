"""From the raw hourly feed to readings and region readings.

The feed repeats some rows verbatim and re-sends some station-hours later with revised
values. A *reading* is a distinct feed row that carries the latest ``received_at`` of
its station-hour (NULL hour matching NULL hour). *Region readings* are the readings of
the study's cities, kept by exact spelling and then recoded to their published names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclima.config import DEFAULT_REGION, MEASURES, NOON, STATION_HOUR_KEY, Region


def _matchable(df: DataFrame) -> DataFrame:
    """Add the station-hour as NULL-free columns (``_k*``), equal exactly where it is."""
    keys = {f"_k{i}": F.coalesce(F.col(k), F.lit(0)) for i, k in enumerate(STATION_HOUR_KEY)}
    missing = [F.when(F.col(k).isNull(), 1 << i).otherwise(0) for i, k in enumerate(STATION_HOUR_KEY)]
    return df.withColumns(keys | {"_k": reduce(add, missing)})


_MATCH = [*(f"_k{i}" for i in range(len(STATION_HOUR_KEY))), "_k"]


def latest_readings(obs: DataFrame) -> DataFrame:
    """Keep, per station-hour, the distinct rows with the latest ``received_at``.

    The latest arrivals are a partial/final aggregate over six narrow columns; a semi join
    on the station-hour keeps the rows that carry them, and a distinct drops identical
    copies. All three use one partitioning by station-hour, so the feed's full rows are
    shuffled once. The latest arrivals grow with the feed (one row per station-hour), so
    the join is a sort-merge join, never a broadcast. A station-hour's copies meet in one
    task and are folded there one by one, never held together.

    Because the semi join keeps whole rows, filters on the result's columns (such as
    the region's city list) push down into the scan, while the latest arrival is still
    taken over all rows.
    """
    latest = _matchable(obs).groupBy(*_MATCH).agg(F.max("received_at").alias("_latest"))
    rows, latest = _matchable(obs).alias("row"), latest.alias("latest").hint("merge")
    same_hour = [F.col(f"row.{k}") == F.col(f"latest.{k}") for k in _MATCH]
    # An inequality, which only the latest can meet, stays out of the join's keys.
    newest = F.col("received_at") >= F.col("_latest")
    return rows.join(latest, [*same_hour, newest], "left_semi").distinct().drop(*_MATCH)


def month_close(yr: str = "yr", mo: str = "mo") -> Column:
    """The first instant (UTC) after month yr-mo; NULL for a month outside 1-12."""
    year, month = F.col(yr) + F.when(F.col(mo) == 12, 1).otherwise(0), F.col(mo) % 12 + 1
    first = F.try_make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(F.col(mo).between(1, 12), first)


def readings_then_and_now(obs: DataFrame, closed: Column) -> DataFrame:
    """Readings as known at the moment ``closed`` and as known today, in one pass.

    ``closed`` is an instant that depends on the station-hour only, such as its month's end.
    Adds ``known_then`` and ``known_now``: whether a row was a reading among the rows received
    before ``closed``, and whether it is one among all rows. A reading corrected later is
    known then, its correction now; most rows are both. Shuffles are those of
    ``latest_readings``: each station-hour has two latest arrivals instead of one.
    """
    arrivals = _matchable(obs).groupBy(*_MATCH).agg(
        F.max("received_at").alias("_now"),
        F.max(F.when(F.col("received_at") < closed, F.col("received_at"))).alias("_then"),
    )
    rows = _matchable(obs).join(arrivals.hint("merge"), _MATCH)
    known = {
        "known_then": F.coalesce(F.col("received_at") == F.col("_then"), F.lit(False)),
        "known_now": F.col("received_at") == F.col("_now"),
    }
    return (
        rows.withColumns(known)
        .filter(F.col("known_then") | F.col("known_now"))
        .drop("_then", "_now")
        .distinct()
        .drop(*_MATCH)
    )


def in_region(region: Region = DEFAULT_REGION) -> Column:
    """Whether ``city`` is exactly one of the region's spellings; NULL without a city."""
    return F.col("city").isin(list(region.cities))


def filter_region(df: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Keep rows whose city is exactly one of the region's spellings.

    Case, accents, blanks and Unicode form all matter; NULL never matches.
    """
    return df.filter(in_region(region))


def recode_city(c: str | Column = "city", region: Region = DEFAULT_REGION) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for src, dst in region.recodes.items():
        expr = F.when(x == F.lit(src), F.lit(dst)) if expr is None else expr.when(
            x == F.lit(src), F.lit(dst)
        )
    return x if expr is None else expr.otherwise(x)


def recode_cities(df: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Replace the accented region names by their published spellings."""
    return df.withColumn("city", recode_city("city", region))


def region_readings(obs: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Readings of the region's cities with recoded names; all columns unchanged."""
    return recode_cities(filter_region(latest_readings(obs), region), region)


def measures_present(measures: Sequence[str] = MEASURES) -> Column:
    """Whether all measures are non-NULL. NaN and zero count as present."""
    return reduce(and_, [F.col(m).isNotNull() for m in measures])


def complete_cases(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows whose measures are all non-NULL. NaN and zero count as present."""
    return df.filter(measures_present(measures))


def day_part(hr: str | Column = "hr", noon: int = NOON) -> Column:
    """'morning' before ``noon``, 'afternoon' from it on, NULL without an hour."""
    h = F.col(hr) if isinstance(hr, str) else hr
    return F.when(h < noon, F.lit("morning")).when(h >= noon, F.lit("afternoon"))


def filter_day_part(df: DataFrame, part: str, noon: int = NOON) -> DataFrame:
    """Morning (``hr < noon``) or afternoon (``hr >= noon``) rows; NULL hour is in neither."""
    if part not in ("morning", "afternoon"):
        raise ValueError("part must be 'morning' or 'afternoon'")
    return df.filter(day_part("hr", noon) == F.lit(part))
