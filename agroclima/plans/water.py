"""Evapotranspiration and crop water demand queries.

Plan shape: one scan of the feed, the station-hour exchange of de-duplication, a
partial/final aggregate to days, a broadcast join with the twelve-month radiation
lookup, and a small aggregate to months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclima.config import CROP_STAGES, MONTH_COLUMNS
from agroclima.operators import climate as C
from agroclima.operators import water as W
from agroclima.plans.climate import DAILY_WEATHER_SELECT, region_readings_of
from agroclima.plans.sql_fragments import REGION_CTE
from agroclima.session import scratch_path
from agroclima.sources.published import publish_delimited
from agroclima.sources.tables import read_radiation

STAGE_COLUMNS = tuple(name for name, _ in CROP_STAGES)


def radiation_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The radiation lookup as one row per latitude and month number."""
    return W.radiation_long(read_radiation(spark, data_dir))


RADIATION_LONG_SQL = " UNION ALL ".join(
    f"SELECT latitude, {i} AS mo, CAST({m} AS DOUBLE) AS Ra FROM radiation_lookup"
    for i, m in enumerate(MONTH_COLUMNS, start=1)
)


def days_with_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = C.daily_weather(region_readings_of(spark, data_dir))
    return W.attach_radiation(daily, read_radiation(spark, data_dir))


def daily_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region city-day with its whole-degree latitude and the month's Ra."""
    return days_with_radiation(spark, data_dir).select(
        "city", "yr", "mo", "da", "latitude", "Ra"
    )


# Days joined to the lookup at their whole-degree latitude (DuckDB's integer cast
# rounds, so the degree is truncated explicitly).
_DAYS_RA_CTE = f"""
{REGION_CTE},
days AS ({DAILY_WEATHER_SELECT}),
ra_long AS ({RADIATION_LONG_SQL}),
days_ra AS (
  SELECT d.city, d.yr, d.mo, d.da, d.prcp_dia, d.tmax, d.tmin, d.med_temp,
    CAST(trunc(d.latitude) AS INTEGER) AS latitude,
    CASE WHEN d.mo BETWEEN 1 AND 12 THEN r.Ra ELSE 0.0 END AS Ra
  FROM days d LEFT JOIN ra_long r ON r.latitude = trunc(d.latitude) AND r.mo = d.mo)"""

DAILY_RADIATION_SQL = f"WITH {_DAYS_RA_CTE} SELECT city, yr, mo, da, latitude, Ra FROM days_ra"

_ET0_VALID = (
    "med_temp IS NOT NULL AND NOT isnan(med_temp) AND tmax IS NOT NULL AND NOT isnan(tmax) "
    "AND tmin IS NOT NULL AND NOT isnan(tmin) AND Ra IS NOT NULL AND NOT isnan(Ra) "
    "AND tmax >= tmin"
)
_ET0_FORMULA = (
    "CAST(0.002565 AS DOUBLE) * (med_temp + CAST(17.78 AS DOUBLE)) * sqrt(tmax - tmin) * Ra"
)


def _et0_cte(missing: str) -> str:
    return (
        f"{_DAYS_RA_CTE},\n days_et0 AS (SELECT *, CASE WHEN {_ET0_VALID} THEN {_ET0_FORMULA} "
        f"ELSE {missing} END AS ET0 FROM days_ra)"
    )


def daily_et0_table(spark: SparkSession, data_dir: str, missing_value: float | None = 0.0) -> DataFrame:
    return W.daily_et0(days_with_radiation(spark, data_dir), missing_value)


def daily_et0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reference evapotranspiration per region city; missing days are 0."""
    return daily_et0_table(spark, data_dir).select("city", "yr", "mo", "da", "ET0")


DAILY_ET0_SQL = f"WITH {_et0_cte('0.0')} SELECT city, yr, mo, da, ET0 FROM days_et0"


def _demand(days: DataFrame) -> DataFrame:
    return W.crop_demand(W.monthly_et0(days)).select(
        "city", "yr", "mo", "ET0_MES", *STAGE_COLUMNS
    )


def water_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _demand(daily_et0_table(spark, data_dir))


def water_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly mean daily ET0 per region city and the six crop-stage demands.

    Written as ';'-separated text with header, rows sorted by city, year and month, to
    ``out_dir`` (a new folder under the checkpoint root by default), and served from it.
    """
    path = out_dir or scratch_path(spark, "water_demand")
    return publish_delimited(
        spark, water_demand_table(spark, data_dir), path, order_by=("city", "yr", "mo")
    )


def water_demand_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``water_demand``, but days lacking an input are left out of the mean."""
    return _demand(daily_et0_table(spark, data_dir, missing_value=None))


def _demand_sql(missing: str) -> str:
    stages = ", ".join(f'ET0_MES * {k} AS "{name}"' for name, k in CROP_STAGES)
    return (
        f"WITH {_et0_cte(missing)}, monthly AS (SELECT city, yr, mo, avg(ET0) AS ET0_MES "
        f"FROM days_et0 GROUP BY city, yr, mo) SELECT city, yr, mo, ET0_MES, {stages} FROM monthly"
    )


WATER_DEMAND_SQL = _demand_sql("0.0")
WATER_DEMAND_SKIP_MISSING_SQL = _demand_sql("NULL")


def monthly_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rain against ET0 per region city: surplus (positive) or deficit."""
    return W.water_balance(daily_et0_table(spark, data_dir)).select(
        "city", "yr", "mo", "days", "rain_mm", "et0_mm", "balance_mm"
    )


MONTHLY_WATER_BALANCE_SQL = f"""
WITH {_et0_cte('0.0')}
SELECT city, yr, mo, count(*) AS days, CAST(sum(prcp_dia) AS DOUBLE) AS rain_mm,
  CAST(sum(ET0) AS DOUBLE) AS et0_mm, sum(prcp_dia) - sum(ET0) AS balance_mm
FROM days_et0 GROUP BY city, yr, mo"""


def crop_cycle_water_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water demand, rain and irrigation need of a whole crop cycle per planting month."""
    return W.crop_cycle_plan(monthly_water_balance(spark, data_dir))


_PERIODS_SQL = " UNION ALL ".join(
    f"SELECT unnest(range({int(name.split('_')[0])}, {int(name.split('_')[1]) + 1})) AS period, CAST({k} AS DOUBLE) AS k"
    for name, k in CROP_STAGES
)

CROP_CYCLE_WATER_PLAN_SQL = f"""
WITH {_et0_cte('0.0')},
balance AS (SELECT city, yr, mo, yr * 12 + mo AS m, sum(prcp_dia) AS rain, sum(ET0) AS et0
            FROM days_et0 WHERE mo BETWEEN 1 AND 12 GROUP BY city, yr, mo),
periods AS ({_PERIODS_SQL}),
cycle AS (SELECT p.city, p.yr, p.mo, b.rain, b.et0 * k AS demand
          FROM balance p CROSS JOIN periods
          LEFT JOIN balance b ON b.city = p.city AND b.m = p.m + period - 1 AND b.rain IS NOT NULL)
SELECT city, yr, mo, CAST(count(rain) AS INTEGER) AS months, sum(demand) AS demand_mm,
  sum(rain) AS rain_mm, sum(greatest(demand - rain, 0.0)) FILTER (WHERE rain IS NOT NULL) AS irrigation_mm
FROM cycle GROUP BY city, yr, mo"""


def stage_water_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rain minus each crop stage's water demand per region city."""
    return W.stage_deficit(daily_et0_table(spark, data_dir))


STAGE_WATER_DEFICIT_SQL = f"""
WITH {_et0_cte('0.0')},
monthly AS (SELECT city, yr, mo, count(*) AS days, CAST(sum(prcp_dia) AS DOUBLE) AS rain_mm,
  sum(ET0) AS et0 FROM days_et0 GROUP BY city, yr, mo)
SELECT city, yr, mo, days, rain_mm,
  {", ".join(f'rain_mm - et0 * {k} AS "{name}"' for name, k in CROP_STAGES)}
FROM monthly"""


def soil_water_balance(spark: SparkSession, data_dir: str, capacity: float = 100.0) -> DataFrame:
    """Water stored in the soil per region city and day, to see when crops run short and when
    fields are waterlogged. Rain is averaged over a city's stations."""
    daily = C.daily_weather_of_stations(region_readings_of(spark, data_dir))
    days = W.daily_et0(W.attach_radiation(daily, read_radiation(spark, data_dir)))
    return W.soil_storage(days.withColumnRenamed("ET0", "et0_mm"), capacity)


SOIL_WATER_BALANCE_SQL = f"""
WITH RECURSIVE {_et0_cte('0.0')},
station_rain AS (SELECT city, station_id, yr, mo, da, sum(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END) AS mm
                 FROM region GROUP BY ALL),
rain AS (SELECT city, yr, mo, da, coalesce(avg(mm), 0.0) AS mm FROM station_rain GROUP BY ALL),
numbered AS MATERIALIZED (SELECT city, yr, mo, da, mm, ET0,
  row_number() OVER (PARTITION BY city ORDER BY yr, mo, da) AS n FROM days_et0 JOIN rain USING (city, yr, mo, da)),
followed AS (
  SELECT city, 0 AS yr, 0 AS mo, 0 AS da, 0.0::DOUBLE AS mm, 0.0::DOUBLE AS ET0, 0::BIGINT AS n, 100.0::DOUBLE AS water
  FROM numbered WHERE n = 1
  UNION ALL
  SELECT d.city, d.yr, d.mo, d.da, d.mm, d.ET0, d.n, least(greatest(f.water, 0), 100) + d.mm - d.ET0
  FROM followed f JOIN numbered d ON d.city = f.city AND d.n = f.n + 1)
SELECT city, yr, mo, da, mm AS rain_mm, ET0 AS et0_mm, least(greatest(water, 0), 100) AS storage_mm,
  greatest(water - 100, 0) AS surplus_mm, greatest(-water, 0) AS deficit_mm
FROM followed WHERE n > 0"""


def et0_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term monthly ET0 per region city and calendar month."""
    monthly = W.monthly_et0(daily_et0_table(spark, data_dir))
    return W.et0_climatology(monthly).select(
        "city", "mo", "years", "et0_mean", "et0_min", "et0_max"
    )


ET0_CLIMATOLOGY_SQL = f"""
WITH {_et0_cte('0.0')},
monthly AS (SELECT city, yr, mo, avg(ET0) AS ET0_MES FROM days_et0 GROUP BY city, yr, mo)
SELECT city, mo, count(*) AS years, avg(ET0_MES) AS et0_mean, min(ET0_MES) AS et0_min,
  max(ET0_MES) AS et0_max
FROM monthly GROUP BY city, mo"""


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly growing degree-days (base 10 deg C) per region city, the heat sum that
    paces crop development beside the water demand."""
    daily = C.daily_weather(region_readings_of(spark, data_dir))
    return W.growing_degree_days(daily).select("city", "yr", "mo", "days", "gdd_days", "gdd")


GROWING_DEGREE_DAYS_SQL = f"""
WITH {REGION_CTE}, days AS ({DAILY_WEATHER_SELECT}),
g AS (SELECT *, CASE WHEN tmax IS NOT NULL AND NOT isnan(tmax) AND tmin IS NOT NULL
                          AND NOT isnan(tmin)
                     THEN greatest((tmax + tmin) / 2.0 - 10.0, 0.0) END AS day_gdd FROM days)
SELECT city, yr, mo, count(*) AS days, count(day_gdd) AS gdd_days,
  CAST(sum(day_gdd) AS DOUBLE) AS gdd
FROM g GROUP BY city, yr, mo"""
