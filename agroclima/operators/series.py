"""Time-series operators: runs of consecutive periods, and gap filling.

Windows here are partitioned by a key that includes a calendar bound (a city-year, or a
station and a 365-day bucket of epoch time), so one window partition never holds more
than a year of hours or days, however large the feed or however unevenly it spreads
over stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclima.functions.numbers import is_present

HOUR = 3600
# Window buckets of 365 days of epoch time: a bounded partition, independent of time zone.
BUCKET_SECONDS = 365 * 24 * HOUR


def runs_of_consecutive(
    df: DataFrame, keys: Sequence[str], step_index: str | Column
) -> DataFrame:
    """Group rows into runs of consecutive integer steps within ``keys``.

    ``step_index`` is an integer position (a day number, an hour number); each row must
    be one distinct step. Returns ``keys``, ``run_first``, ``run_last`` (step indexes) and
    ``length``. The classic gaps-and-islands key ``step - row_number`` is constant within
    a run.
    """
    idx = F.col(step_index) if isinstance(step_index, str) else step_index
    w = Window.partitionBy(*keys).orderBy("_step")
    tagged = df.select(*keys, idx.alias("_step")).withColumn(
        "_island", F.col("_step") - F.row_number().over(w)
    )
    return tagged.groupBy(*keys, "_island").agg(
        F.min("_step").alias("run_first"),
        F.max("_step").alias("run_last"),
        F.count(F.lit(1)).cast("int").alias("length"),
    ).drop("_island")


def longest_dry_spell(daily: DataFrame) -> DataFrame:
    """Per (city, yr): the longest run of consecutive dry days and its first date.

    A dry day is a day present with ``prcp_dia`` exactly 0; NULL rain is not dry and an
    absent day ends a spell. Ties go to the earliest spell; a year without dry days
    gets 0 and a NULL start.
    """
    day = F.try_make_timestamp_ntz(
        F.col("yr"), F.col("mo"), F.col("da"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
    days = daily.select(
        "city", "yr", F.unix_date(day).alias("_day"), F.coalesce(F.col("prcp_dia") == 0.0, F.lit(False)).alias("_dry")
    )
    # Days that are not dry stay, so that every year has a row; they make no run.
    run = Window.partitionBy("city", "yr", "_dry").orderBy("_day")
    dry = F.col("_dry") & F.col("_day").isNotNull()
    runs = days.withColumn("_first", F.when(dry, F.col("_day") - F.row_number().over(run))).groupBy(
        "city", "yr", "_first"
    ).agg(F.count("_first").cast("int").alias("length"), F.min(F.when(dry, F.col("_day"))).alias("first"))
    best = F.max(F.struct("length", (-F.col("first")).alias("first")))
    return runs.groupBy("city", "yr").agg(best.alias("_best")).select(
        "city",
        "yr",
        F.col("_best.length").alias("longest_days"),
        F.date_from_unix_date(-F.col("_best.first")).alias("spell_start"),
    )


def outage_runs(hours: DataFrame) -> DataFrame:
    """Runs of consecutive outage hours per station.

    ``hours`` holds one row per (station_id, obs_time) outage hour. Runs are found
    within station buckets of 365 days (bounded windows) and the pieces that meet at a
    bucket boundary are stitched by a second, much smaller pass over run pieces.
    """
    secs = F.unix_seconds("obs_time")
    per_bucket = hours.select(
        "station_id",
        F.floor(secs / F.lit(BUCKET_SECONDS)).alias("_bucket"),
        F.floor(secs / F.lit(HOUR)).alias("_h"),
    ).distinct()
    pieces = runs_of_consecutive(per_bucket, ["station_id", "_bucket"], "_h")
    # Stitch pieces of one station whose first hour follows the previous piece's last.
    w = Window.partitionBy("station_id").orderBy("run_first")
    starts_new = F.coalesce(F.lag("run_last").over(w) + 1 != F.col("run_first"), F.lit(True))
    tagged = pieces.withColumn("_new", starts_new.cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = tagged.groupBy("station_id", "_run").agg(
        F.min("run_first").alias("first"),
        F.max("run_last").alias("last"),
        F.sum("length").cast("int").alias("hours"),
    )
    return runs.select(
        "station_id",
        F.timestamp_seconds(F.col("first") * HOUR).alias("run_start"),
        F.timestamp_seconds(F.col("last") * HOUR).alias("run_end"),
        "hours",
    )


def storms(readings: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Group each station's wet hours into storms, at most ``gap_hours`` from one to the next.

    ``readings`` has ``station_id``, ``obs_time`` (whole hours) and ``prcp``. Hours with rain
    above 0 are wet; of several readings for one hour the greatest counts, once. Returns
    ``station_id``, ``storm_start``, ``storm_end`` (first and last wet hour), ``wet_hours``,
    ``rain_mm`` and ``peak_mm``. Sessions grow along the sorted hours of a station, one row
    at a time, so storms cross any calendar edge and nothing is buffered.
    """
    wet = readings.filter(is_present("prcp") & (F.col("prcp") > 0) & F.col("obs_time").isNotNull())
    hours = wet.groupBy("station_id", "obs_time").agg(F.max("prcp").alias("_mm"))
    # A session ends half an hour after the gap, so that a gap of exactly its length joins.
    session = F.session_window("obs_time", f"{gap_hours * 60 + 30} minutes")
    return (
        hours.groupBy("station_id", session)
        .agg(
            F.min("obs_time").alias("storm_start"),
            F.max("obs_time").alias("storm_end"),
            F.count(F.lit(1)).alias("wet_hours"),
            F.sum("_mm").alias("rain_mm"),
            F.max("_mm").alias("peak_mm"),
        )
        .drop("session_window")
    )


def fill_short_gaps(
    readings: DataFrame, value: str = "temp", max_gap_hours: int = 3
) -> DataFrame:
    """Linear interpolation of a missing hourly value between its nearest present
    neighbours, when both exist within ``max_gap_hours``.

    ``readings`` has ``station_id``, ``obs_time`` and ``value``. Windows run per
    station and 365-day bucket; present values within ``max_gap_hours`` of a bucket
    boundary are copied into the neighbouring bucket as neighbours only (a halo), so
    gaps across a boundary are filled exactly as any other.
    """
    span = max_gap_hours * HOUR
    t = F.unix_seconds("obs_time")
    base = readings.select(
        "station_id", "obs_time", F.col(value).alias("_v"), t.alias("_t"),
        F.floor(t / F.lit(BUCKET_SECONDS)).alias("_part"),
    )
    into_bucket = F.pmod(F.col("_t"), F.lit(BUCKET_SECONDS))
    good = is_present("_v")
    beside = F.array(
        F.lit(0),
        F.when(good & (into_bucket >= BUCKET_SECONDS - span), 1),
        F.when(good & (into_bucket < span), -1),
    )
    rows = (
        base.withColumn("_shift", F.explode(F.array_compact(beside)))
        .withColumns({"_part": F.col("_part") + F.col("_shift"), "_own": F.col("_shift") == 0})
    )

    pair = F.when(is_present("_v"), F.struct(F.col("_t").alias("t"), F.col("_v").alias("v")))
    w = Window.partitionBy("station_id", "_part").orderBy("_t")
    prev = F.max(pair).over(w.rangeBetween(-span, -1))
    nxt = F.min(pair).over(w.rangeBetween(1, span))
    with_n = rows.withColumns({"_prev": prev, "_next": nxt}).filter(F.col("_own"))

    p, n = F.col("_prev"), F.col("_next")
    interp = p["v"] + (n["v"] - p["v"]) * (F.col("_t") - p["t"]) / (n["t"] - p["t"])
    missing = ~is_present("_v")
    can_fill = missing & p.isNotNull() & n.isNotNull()
    return with_n.select(
        "station_id",
        "obs_time",
        F.when(~missing, F.col("_v")).when(can_fill, interp).alias(f"{value}_filled"),
        can_fill.alias("filled"),
    )
