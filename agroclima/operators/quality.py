"""Ingest validation and feed-quality measures.

A reading is valid when its hour is 0-23, its date is a calendar date, its station is
registered and its latitude is present. Invalid readings are set aside with the first
rule they break, so valid plus quarantined readings always equal all readings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclima.config import MEASURES, STATION_HOUR_KEY
from agroclima.functions.calendar import calendar_date, is_valid_hour, obs_time

# Rule names, in the order they are checked.
RULES = ("hour", "date", "station", "latitude")

# Rows whose copies one task counts: about 250 MB. Up to DIRECT_TASKS tasks, Spark writes shuffled
# rows straight to disk (spark.shuffle.sort.bypassMergeThreshold); beyond, it first gathers them
# in memory. Tasks therefore take up to four times the rows before there are more of them.
ROWS_A_TASK = 250_000
DIRECT_TASKS = 200


def with_validation(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``reason`` (the first failing rule, NULL when valid) and ``obs_time``."""
    stations = registry.select(F.col("station_id").alias("_reg_id")).distinct()
    joined = readings.join(stations, readings["station_id"] == stations["_reg_id"], "left")
    reason = (
        F.when(~is_valid_hour("hr"), F.lit("hour"))
        .when(calendar_date().isNull(), F.lit("date"))
        .when(F.col("_reg_id").isNull(), F.lit("station"))
        .when(F.col("lat").isNull(), F.lit("latitude"))
    )
    return joined.withColumns({"reason": reason, "obs_time": obs_time()}).drop("_reg_id")


def valid_readings(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def quarantined_readings(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).drop("obs_time")


def all_zero(measures: Sequence[str] = MEASURES) -> Column:
    """True when every measure is exactly 0 (NULL or NaN is not 0)."""
    cond = None
    for m in measures:
        c = F.coalesce(F.col(m) == F.lit(0.0), F.lit(False))
        cond = c if cond is None else cond & c
    return cond


def duplicate_station_hours(obs: DataFrame, key: Sequence[str] = STATION_HOUR_KEY) -> DataFrame:
    """Station-hours stored more than once: copies, distinct versions, first/last arrival.

    Rows first meet by station-hour. Tasks that read the feed then pass rows on instead of
    holding them, as few are copies, and both counts (of copies per distinct row, of
    distinct rows per station-hour) use this one shuffle. The number of its tasks follows the
    number of rows, so that a task's memory stays bounded. ``obs`` is counted for that, which
    for a stored table reads the files' own statistics.
    """
    stored_rows = obs.count()
    tasks = max(
        1,
        min(math.ceil(stored_rows / ROWS_A_TASK), DIRECT_TASKS),
        math.ceil(stored_rows / ROWS_A_TASK / 4),
    )
    stored = obs.filter(F.col("hr").isNotNull()).repartition(tasks, *key)
    rows = stored.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(*key).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key.filter(F.col("copies") > 1)


def arrival_delays(obs: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per station and year: rows with a real observation time, late rows, worst delay."""
    t = obs_time()
    timed = obs.filter(is_valid_hour("hr")).withColumn("_t", t).filter(F.col("_t").isNotNull())
    delay_h = (F.unix_micros("received_at") - F.unix_micros("_t")) / F.lit(3_600_000_000.0)
    return timed.withColumn("_delay", delay_h).groupBy("station_id", "yr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > F.lit(late_after_hours)).alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )
