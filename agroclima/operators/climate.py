"""Climate aggregates over readings: annual, monthly, daily and per-measure means.

Every aggregate skips NULL and NaN (NaN is turned into NULL first, since Spark's
``avg``/``max`` would otherwise propagate or rank it), and a group with no value gives
NULL, never 0. Outage hours arrive as zeros and are real values here: a year full of
them lowers the means. Groupings are hash aggregates with a map-side partial step, so
a city holding a large share of the feed is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclima.config import MEASURES, NOON
from agroclima.functions.numbers import present
from agroclima.operators.readings import day_part

# Output columns of the annual climate tables, after the grouping keys.
CLIMATE_COLUMNS: tuple[str, ...] = (
    "ele_max", "med_temp", "med_temp_min", "med_temp_max", "prcp", "med_umi",
    "med_umi_min", "med_umi_max", "med_velo_vento", "med_velo_rajadas_vento",
)


def climate_aggregates() -> list[Column]:
    """Maximum elevation, rain total, and means of temperature, humidity and wind.

    ``med_*_min``/``med_*_max`` are means of the hourly extremes, not extremes.
    """
    return [
        F.max(present("elvt")).alias("ele_max"),
        F.avg(present("temp")).alias("med_temp"),
        F.avg(present("tmin")).alias("med_temp_min"),
        F.avg(present("tmax")).alias("med_temp_max"),
        F.sum(present("prcp")).alias("prcp"),
        F.avg(present("hmdy")).alias("med_umi"),
        F.avg(present("hmin")).alias("med_umi_min"),
        F.avg(present("hmax")).alias("med_umi_max"),
        F.avg(present("wdsp")).alias("med_velo_vento"),
        F.avg(present("gust")).alias("med_velo_rajadas_vento"),
    ]


def annual_metrics(readings: DataFrame, keys: Sequence[str] = ("yr", "city")) -> DataFrame:
    """One row per ``keys`` group (default year and city) with the climate columns.

    Stations of one city are pooled, so their rain adds up.
    """
    return readings.groupBy(*keys).agg(*climate_aggregates())


def climate_by_day_part(readings: DataFrame, noon: int = NOON) -> DataFrame:
    """The morning, afternoon and whole-day annual tables in one aggregation.

    A grouping-sets aggregate (one Expand, one shuffle) computes (yr, city, part) and
    (yr, city) together from a single read. The whole-day row is recognised by
    ``grouping(part)``, because a reading without an hour also has a NULL part; those
    readings count in the whole day only.
    """
    with_part = readings.withColumn("_part", day_part("hr", noon))
    agg = with_part.groupingSets(
        [["yr", "city", "_part"], ["yr", "city"]], "yr", "city", "_part"
    ).agg(*climate_aggregates(), F.grouping("_part").alias("_whole"))
    return agg.filter((F.col("_whole") == 1) | F.col("_part").isNotNull()).select(
        F.when(F.col("_whole") == 1, F.lit("day")).otherwise(F.col("_part")).alias("day_part"),
        "yr",
        "city",
        *CLIMATE_COLUMNS,
    )


def daily_weather(readings: DataFrame) -> DataFrame:
    """One row per (city, yr, mo, da): |max lat|, rain total, max tmax, min tmin, mean temp.

    ``latitude`` is the absolute value of the day's greatest latitude, so -24.1 beats
    -24.9 and gives 24.1.
    """
    return readings.groupBy("city", "yr", "mo", "da").agg(
        F.abs(F.max(present("lat"))).alias("latitude"),
        F.sum(present("prcp")).alias("prcp_dia"),
        F.max(present("tmax")).alias("tmax"),
        F.min(present("tmin")).alias("tmin"),
        F.avg(present("temp")).alias("med_temp"),
    )


def daily_weather_of_stations(readings: DataFrame) -> DataFrame:
    """As ``daily_weather``, with ``rain_mm``: the mean over the stations' rain totals.

    Stations without a rain value don't count; ``rain_mm`` is 0 when none has one.
    """
    stations = readings.groupBy("city", "station_id", "yr", "mo", "da").agg(
        F.max(present("lat")).alias("lat"),
        F.sum(present("prcp")).alias("prcp"),
        F.max(present("tmax")).alias("tmax"),
        F.min(present("tmin")).alias("tmin"),
        F.sum(present("temp")).alias("temp"),
        F.count(present("temp")).alias("temps"),
    )
    return stations.groupBy("city", "yr", "mo", "da").agg(
        F.abs(F.max("lat")).alias("latitude"),
        F.sum("prcp").alias("prcp_dia"),
        F.max("tmax").alias("tmax"),
        F.min("tmin").alias("tmin"),
        F.try_divide(F.sum("temp"), F.sum("temps")).alias("med_temp"),
        F.coalesce(F.avg("prcp"), F.lit(0.0)).alias("rain_mm"),
    )


def monthly_revisions(readings: DataFrame) -> DataFrame:
    """Per (city, yr, mo): readings, rain total and mean temperature, then and now.

    ``readings`` carry ``known_then`` and ``known_now``. A month known in one version only
    has 0 readings and NULL values in the other.
    """
    versions = ("then", "now")

    def known(version: str, measure: str) -> Column:
        return F.when(F.col(f"known_{version}"), present(measure))

    return readings.groupBy("city", "yr", "mo").agg(
        *[F.count_if(F.col(f"known_{v}")).alias(f"readings_{v}") for v in versions],
        *[F.sum(known(v, "prcp")).alias(f"prcp_{v}") for v in versions],
        *[F.avg(known(v, "temp")).alias(f"med_temp_{v}") for v in versions],
    )


def measure_means(
    readings: DataFrame, measures: Sequence[str] = MEASURES, suffix: str = "_mean"
) -> DataFrame:
    """Mean of each measure per (city, yr), with keys and means renamed by ``suffix``.

    Wind direction gets a plain arithmetic mean of degrees (350 and 10 give 180).
    """
    agg = readings.groupBy("city", "yr").agg(
        *[F.avg(present(m)).alias(f"{m}{suffix}") for m in measures]
    )
    return agg.withColumnsRenamed({"city": f"city{suffix}", "yr": f"yr{suffix}"})


def impute_group_means(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = ("city", "yr"),
) -> DataFrame:
    """Fill each NULL or NaN measure with its group's mean; present values unchanged.

    The group means hold one row per city-year: at most the region's fifteen cities
    times the years of record, a bound fixed by the region and the calendar rather than
    by the feed's volume. They are combined map-side, broadcast back, and computed from
    the same (reused) exchange as the readings, so the readings are shuffled once and no
    city-year is buffered in one window partition.
    """
    means = readings.groupBy(*keys).agg(
        *[F.avg(present(m)).alias(f"_mean_{m}") for m in measures]
    ).withColumnsRenamed({k: f"_key_{k}" for k in keys})
    # A null-safe match keeps NULL keys in their own group, as the grouping does, and
    # leaves both branches' plans identical so the readings' exchange is reused.
    cond = [readings[k].eqNullSafe(means[f"_key_{k}"]) for k in keys]
    joined = readings.join(F.broadcast(means), on=cond, how="left")
    filled = {
        m: F.when(F.col(m).isNull() | F.isnan(F.col(m)), F.col(f"_mean_{m}")).otherwise(
            F.col(m)
        )
        for m in measures
    }
    return joined.withColumns(filled).select(*readings.columns)


def anomalies(annual: DataFrame) -> DataFrame:
    """Each city-year's ``med_temp`` against the mean over the city's years.

    The per-city window holds one row per year, so its size is bounded by the calendar.
    """
    w = Window.partitionBy("city")
    t = present("med_temp")
    return annual.select(
        "city",
        "yr",
        "med_temp",
        F.avg(t).over(w).alias("city_mean"),
    ).withColumn("anomaly", present("med_temp") - F.col("city_mean"))


def suffix_columns(df: DataFrame, cols: Sequence[str], suffix: str) -> DataFrame:
    """Rename ``cols`` to ``<col><suffix>``."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in cols})


def city_series(annual: DataFrame, city: str, measure: str) -> DataFrame:
    """One city's yearly values of ``measure`` from an annual table, in year order."""
    return annual.filter(F.col("city") == F.lit(city)).select("yr", measure).orderBy("yr")


def warmest_annual_mean(annual: DataFrame) -> DataFrame:
    """Per city, the greatest annual ``med_temp`` (the value, not its year)."""
    return annual.groupBy("city").agg(F.max(present("med_temp")).alias("med_temp"))


def coldest_annual_mean(annual: DataFrame) -> DataFrame:
    """Per city, the least annual ``med_temp``; outage years full of zeros can win."""
    return annual.groupBy("city").agg(F.min(present("med_temp")).alias("med_temp"))


def city_elevation(annual: DataFrame) -> DataFrame:
    """Per city, the highest station elevation of the annual table."""
    return annual.groupBy("city").agg(F.max(present("ele_max")).alias("alt_max"))
