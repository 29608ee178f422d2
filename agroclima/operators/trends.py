"""What a station's whole record says: trends, rain to design for, and years without gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclima.functions.calendar import hours_in_month
from agroclima.functions.numbers import is_present, present
from agroclima.operators.series import BUCKET_SECONDS, HOUR

# Storm lengths in hours, and how many standard deviations above the mean yearly maximum the
# depth lies that is reached once in so many years (Gumbel distribution).
DURATIONS: tuple[int, ...] = (1, 3, 6, 12, 24, 72)
RETURN_YEARS: dict[int, float] = {2: -0.1643, 10: 1.3046, 50: 2.5923}

REPAIRED_MEASURES: tuple[str, ...] = ("temp", "tmin", "tmax", "prcp", "hmdy", "hmin", "hmax", "wdsp", "gust")
SUMMED_MEASURES: tuple[str, ...] = ("prcp",)

TREND_MEASURES: tuple[str, ...] = ("temp", "prcp", "hmdy", "wdsp")


def design_rainfall(
    readings: DataFrame,
    durations: Sequence[int] = DURATIONS,
    return_years: Mapping[int, float] = RETURN_YEARS,
) -> DataFrame:
    """Rain depth per station and duration that is reached once in so many years.

    ``readings`` has ``station_id``, ``obs_time`` (whole hours), ``yr`` and ``prcp``. Each hour
    with a rain value ends a stretch of every duration; hours without one add nothing. Of
    several values for one hour the greatest counts. Returns ``years`` and ``hours`` with rain
    values, ``mean_max`` and ``sd`` of the yearly greatest depths, and ``rain_<n>y``, which is
    NULL like ``sd`` for a single year.

    Windows hold 365 days of one station, with the end of those before as neighbours.
    """
    t = F.unix_seconds("obs_time")
    hours = (
        readings.filter(is_present("prcp"))
        .groupBy("station_id", "obs_time")
        .agg(F.max("prcp").alias("_mm"), F.max("yr").alias("yr"))
        .withColumns({"_t": t, "_part": F.floor(t / F.lit(BUCKET_SECONDS))})
    )
    late = F.pmod(F.col("_t"), F.lit(BUCKET_SECONDS)) >= BUCKET_SECONDS - (max(durations) - 1) * HOUR
    spread = hours.withColumn("_shift", F.explode(F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    station = Window.partitionBy("station_id", "_part").orderBy("_t")
    depths = {str(h): F.sum("_mm").over(station.rangeBetween(-(h - 1) * HOUR, 0)) for h in durations}
    yearly = (
        spread.withColumn("_part", F.col("_part") + F.col("_shift"))
        .withColumns(depths)
        .filter("_shift = 0")
        .groupBy("station_id", "yr")
        .agg(F.count(F.lit(1)).alias("_hours"), *[F.max(h).alias(h) for h in depths])
        .unpivot(["station_id", "yr", "_hours"], list(depths), "duration_h", "_depth")
    )
    found = yearly.groupBy("station_id", F.col("duration_h").cast("int").alias("duration_h")).agg(
        F.count(F.lit(1)).alias("years"),
        F.sum("_hours").alias("hours"),
        F.avg("_depth").alias("mean_max"),
        F.stddev_samp("_depth").alias("sd"),
    )
    return found.withColumns(
        {f"rain_{n}y": F.col("mean_max") + F.lit(k) * F.col("sd") for n, k in return_years.items()}
    )


def seasonal_trends(
    readings: DataFrame, measures: Sequence[str] = TREND_MEASURES, same: float = 1e-9
) -> DataFrame:
    """Whether a station's measures rise or fall over the years, by the seasonal Kendall test.

    A month's value is the mean of its readings, NULL and NaN skipped. Values of one calendar
    month in two years make a pair. Returns per (station_id, measure): ``pairs``, ``slope``
    (median change per year over all pairs), ``rising`` and ``falling`` (pairs that change by
    more than ``same``) and ``z`` (beyond about 2 either way, a trend is more than chance).
    ``slope`` and ``z`` are NULL without pairs.

    Pairs are formed inside one row per station, measure and calendar month, which holds one
    value a year.
    """
    monthly = (
        readings.groupBy("station_id", "yr", "mo")
        .agg(*[F.avg(present(m)).alias(m) for m in measures])
        .unpivot(["station_id", "yr", "mo"], list(measures), "measure", "_value")
        .filter(F.col("_value").isNotNull())
    )
    seasons = monthly.groupBy("station_id", "measure", "mo").agg(
        F.sort_array(F.collect_list(F.struct("yr", F.col("_value").alias("v")))).alias("_years")
    )
    changes = F.flatten(
        F.transform(
            "_years",
            lambda a: F.transform(
                F.filter("_years", lambda b: b["yr"] > a["yr"]),
                lambda b: F.struct((b["v"] - a["v"]).alias("change"), (b["yr"] - a["yr"]).alias("years")),
            ),
        )
    )
    n = F.size("_years")
    variance = F.when(F.coalesce(F.col("_at"), F.lit(0)) == 0, n * (n - 1) * (2 * n + 5) / 18)
    change = F.col("_pair.change")
    tested = (
        seasons.select("station_id", "measure", "_years", F.posexplode_outer(changes).alias("_at", "_pair"))
        .groupBy("station_id", "measure")
        .agg(
            F.count("_pair").alias("pairs"),
            F.percentile(change / F.col("_pair.years"), F.lit(0.5)).alias("slope"),
            F.count_if(change > same).alias("rising"),
            F.count_if(change < -same).alias("falling"),
            F.sum(variance).alias("_variance"),
        )
    )
    s = F.col("rising") - F.col("falling")
    z = F.when(F.col("pairs") > 0, F.try_divide((s - F.signum(s)).cast("double"), F.sqrt("_variance")))
    return tested.withColumn("z", z).drop("_variance")


def repaired_years(readings: DataFrame, measures: Sequence[str] = REPAIRED_MEASURES) -> DataFrame:
    """Annual values per station and measure, with missing hours at the station's own normal.

    An hour's value is the mean of its readings. The normal of a month and hour of day is the
    mean of such values over all years; every hour of a year that lacks a value takes it.
    Returns per (station_id, yr, measure) with a value: ``measured_hours``, ``filled_hours`` and
    ``value``, the mean over both, or the sum for ``SUMMED_MEASURES``.

    Hours are never laid out: a month has each hour of the day as often as it has days, so
    288 counts and sums a year tell what is missing.
    """
    hourly = readings.groupBy("station_id", "obs_time", "yr", "mo", "hr").agg(*[F.avg(present(m)).alias(m) for m in measures])
    cells = hourly.groupBy("station_id", "yr", "mo", "hr").agg(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.count(m).alias("n"), F.sum(m).alias("total")) for m in measures]).alias("_cells")
    )
    seasons = (
        cells.select("station_id", "yr", "mo", "hr", F.inline("_cells"))
        .filter(F.col("n") > 0)
        .groupBy("station_id", "measure", "mo", "hr")
        .agg(
            (F.sum("total") / F.sum("n")).alias("_normal"),
            F.map_from_entries(F.collect_list(F.struct("yr", F.struct("n", "total")))).alias("_by_year"),
        )
    )
    record = Window.partitionBy("station_id", "measure")
    years = F.collect_list(F.map_keys("_by_year")).over(record)
    missing = hours_in_month("yr", "mo") / 24 - F.coalesce("_cell.n", F.lit(0))
    found = (
        seasons.withColumn("_years", years)
        .withColumn("yr", F.explode(F.array_distinct(F.flatten("_years"))))
        .withColumn("_cell", F.try_element_at("_by_year", "yr"))
        .groupBy("station_id", "yr", "measure")
        .agg(
            F.sum(F.coalesce("_cell.n", F.lit(0))).alias("measured_hours"),
            F.sum(missing).cast("long").alias("filled_hours"),
            F.sum(F.coalesce("_cell.total", F.lit(0.0)) + missing * F.col("_normal")).alias("_total"),
        )
    )
    hours = F.when(F.col("measure").isin(*SUMMED_MEASURES), 1).otherwise(F.col("measured_hours") + F.col("filled_hours"))
    return found.withColumn("value", F.col("_total") / hours).drop("_total")
