"""Climate tables from the hourly feed: region readings, annual, monthly and daily views.

Each query takes ``(spark, data_dir)``, reads the input tables with declared schemas and
returns a DataFrame. The SQL constants beside them state the same results in DuckDB's
dialect over the input tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.config import DEFAULT_REGION, MEASURES
from agroclima.functions.numbers import present
from agroclima.operators import climate as C
from agroclima.operators.readings import (
    complete_cases,
    filter_day_part,
    filter_region,
    latest_readings,
    month_close,
    readings_then_and_now,
    recode_cities,
    recode_city,
    region_readings,
)
from agroclima.plans.sql_fragments import (
    ALL_MEASURES_PRESENT,
    CLIMATE_AGGS_SQL,
    READINGS_CTE,
    RECODE_CASE,
    REGION_CTE,
    REGION_LIST,
    nn,
)
from agroclima.session import scratch_path
from agroclima.sources.published import publish_delimited
from agroclima.sources.tables import read_registry, read_weather

ANNUAL_COLUMNS = ("yr", "city", *C.CLIMATE_COLUMNS)


def region_readings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_readings(read_weather(spark, data_dir))


def region_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings of the region's cities, repeats and superseded re-sends removed."""
    return region_readings_of(spark, data_dir)


REGION_HOURLY_SQL = f"WITH {REGION_CTE} SELECT * FROM region"


def annual_table(readings: DataFrame, part: str | None = None) -> DataFrame:
    """The annual climate table of one day part ('morning', 'afternoon') or the whole day."""
    rows = readings if part is None else filter_day_part(readings, part)
    return C.annual_metrics(rows).select(*ANNUAL_COLUMNS)


def _published_annual(spark, data_dir, part, name, out_dir):
    table = annual_table(region_readings_of(spark, data_dir), part)
    path = out_dir or scratch_path(spark, name)
    return publish_delimited(spark, table, path, order_by=("yr", "city"))


def morning_climate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annual climate per region city over readings before noon.

    Written as ';'-separated text with header, rows sorted by year and city, to
    ``out_dir`` (a new folder under the checkpoint root by default), and served from it.
    """
    return _published_annual(spark, data_dir, "morning", "morning_climate", out_dir)


def afternoon_climate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annual climate per region city over readings from noon on; written like the
    morning table."""
    return _published_annual(spark, data_dir, "afternoon", "afternoon_climate", out_dir)


def full_day_climate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annual climate per region city over every region reading, hour or not; written
    like the morning table."""
    return _published_annual(spark, data_dir, None, "full_day_climate", out_dir)


def _annual_sql(where: str) -> str:
    return (
        f"WITH {REGION_CTE} SELECT yr, city, {CLIMATE_AGGS_SQL} "
        f"FROM region {where} GROUP BY yr, city"
    )


MORNING_CLIMATE_SQL = _annual_sql("WHERE hr < 12")
AFTERNOON_CLIMATE_SQL = _annual_sql("WHERE hr >= 12")
FULL_DAY_CLIMATE_SQL = _annual_sql("")


def climate_tables_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The morning, afternoon and whole-day tables as one result with ``day_part``."""
    return C.climate_by_day_part(region_readings_of(spark, data_dir))


CLIMATE_TABLES_ONE_PASS_SQL = f"""
WITH {REGION_CTE},
parts AS (
  SELECT 'morning' AS day_part, * FROM region WHERE hr < 12
  UNION ALL SELECT 'afternoon' AS day_part, * FROM region WHERE hr >= 12
  UNION ALL SELECT 'day' AS day_part, * FROM region)
SELECT day_part, yr, city, {CLIMATE_AGGS_SQL} FROM parts GROUP BY day_part, yr, city"""


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per region city."""
    return C.daily_weather(region_readings_of(spark, data_dir))


DAILY_WEATHER_SELECT = f"""
SELECT city, yr, mo, da,
  abs(max({nn('lat')})) AS latitude,
  CAST(sum({nn('prcp')}) AS DOUBLE) AS prcp_dia,
  max({nn('tmax')}) AS tmax,
  min({nn('tmin')}) AS tmin,
  avg({nn('temp')}) AS med_temp
FROM region GROUP BY city, yr, mo, da"""

DAILY_WEATHER_SQL = f"WITH {REGION_CTE} {DAILY_WEATHER_SELECT}"


def monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual climate measures at (city, yr, mo) grain."""
    keys = ("city", "yr", "mo")
    return C.annual_metrics(region_readings_of(spark, data_dir), keys).select(
        *keys, *C.CLIMATE_COLUMNS
    )


MONTHLY_CLIMATE_SQL = (
    f"WITH {REGION_CTE} SELECT city, yr, mo, {CLIMATE_AGGS_SQL} FROM region GROUP BY city, yr, mo"
)


def bulletin_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rain and temperature as known when the month closed, against today's values,
    to see which published figures late and corrected readings changed."""
    obs = read_weather(spark, data_dir).filter(F.col("mo").between(1, 12))
    readings = readings_then_and_now(obs, month_close())
    return C.monthly_revisions(recode_cities(filter_region(readings)))


_CLOSED_SQL = "make_timestamp(yr + mo // 12, mo % 12 + 1, 1, 0, 0, 0)"


def _known_sql(version: str, where: str) -> str:
    return f"""
{version}_rows AS (SELECT DISTINCT * FROM weather_obs WHERE mo BETWEEN 1 AND 12 AND {where}),
{version}_latest AS (SELECT * FROM {version}_rows QUALIFY received_at =
  max(received_at) OVER (PARTITION BY station_id, yr, mo, da, hr)),
{version}_months AS (SELECT {RECODE_CASE} AS city, yr, mo, count(*) AS n, sum({nn('prcp')}) AS prcp,
  avg({nn('temp')}) AS temp FROM {version}_latest WHERE city IN ({REGION_LIST}) GROUP BY ALL)"""


BULLETIN_REVISIONS_SQL = f"""
WITH {_known_sql('now', 'true')}, {_known_sql('past', f'received_at < {_CLOSED_SQL}')}
SELECT city, yr, mo, coalesce(p.n, 0) AS readings_then, coalesce(n.n, 0) AS readings_now,
  p.prcp AS prcp_then, n.prcp AS prcp_now, p.temp AS med_temp_then, n.temp AS med_temp_now
FROM now_months n FULL JOIN past_months p USING (city, yr, mo)"""


def annual_climate_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual climate per station over all readings (every city, NULL included)."""
    readings = latest_readings(read_weather(spark, data_dir))
    return C.annual_metrics(readings, ("yr", "station_id")).select(
        "yr", "station_id", *C.CLIMATE_COLUMNS
    )


ANNUAL_CLIMATE_BY_STATION_SQL = (
    f"WITH {READINGS_CTE} SELECT yr, station_id, {CLIMATE_AGGS_SQL} "
    "FROM readings GROUP BY yr, station_id"
)


def registry_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual climate per city named by the station registry, not by the feed's text.

    The feed's own
    city column is replaced by the registered city before the region filter.
    """
    readings = latest_readings(read_weather(spark, data_dir)).drop("city")
    registry = read_registry(spark, data_dir).select("station_id", "city")
    joined = readings.join(registry, "station_id", "inner")
    kept = filter_region(joined, DEFAULT_REGION).withColumn("city", recode_city("city"))
    return C.annual_metrics(kept).select(*ANNUAL_COLUMNS)


REGISTRY_CITY_CLIMATE_SQL = f"""
WITH {READINGS_CTE},
joined AS (
  SELECT r.* EXCLUDE (city), s.city AS city
  FROM readings r JOIN station_registry s USING (station_id)),
kept AS (SELECT * REPLACE ({RECODE_CASE} AS city) FROM joined WHERE city IN ({REGION_LIST}))
SELECT yr, city, {CLIMATE_AGGS_SQL} FROM kept GROUP BY yr, city"""


def complete_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region readings whose seventeen measures are all non-NULL."""
    return complete_cases(region_readings_of(spark, data_dir))


COMPLETE_OBSERVATIONS_SQL = f"WITH {REGION_CTE} SELECT * FROM region WHERE {ALL_MEASURES_PRESENT}"


def measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure per region city and year, before the names are recoded."""
    readings = filter_region(latest_readings(read_weather(spark, data_dir)))
    return C.measure_means(readings)


MEASURE_MEANS_SQL = (
    f"WITH {REGION_CTE} SELECT city AS city_mean, yr AS yr_mean, "
    + ", ".join(f"avg({nn(m)}) AS {m}_mean" for m in MEASURES)
    + " FROM region_unrecoded GROUP BY city, yr"
)


def impute_measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region readings with each missing measure filled by its city-year mean."""
    return C.impute_group_means(region_readings_of(spark, data_dir))


IMPUTE_MEASURE_MEANS_SQL = (
    f"WITH {REGION_CTE}, means AS (SELECT city AS _c, yr AS _y, "
    + ", ".join(f"avg({nn(m)}) AS _m_{m}" for m in MEASURES)
    + " FROM region GROUP BY city, yr) SELECT "
    + ", ".join(
        f"CASE WHEN {m} IS NULL OR isnan({m}) THEN _m_{m} ELSE {m} END AS {m}"
        if m in MEASURES else m
        for m in ("station_id", "city", "lat", "elvt", "yr", "mo", "da", "hr", *MEASURES,
                  "received_at")
    )
    + " FROM region JOIN means ON region.city = means._c AND region.yr = means._y"
)


def day_part_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning + afternoon + no-hour rain against the whole-day total per city-year."""
    r = region_readings_of(spark, data_dir)
    p = present("prcp")
    hr = F.col("hr")

    def total(cond=None):
        x = p if cond is None else F.when(cond, p)
        return F.coalesce(F.sum(x), F.lit(0.0))

    out = r.groupBy("yr", "city").agg(
        total(hr < 12).alias("morning_prcp"),
        total(hr >= 12).alias("afternoon_prcp"),
        total(hr.isNull()).alias("no_hour_prcp"),
        total().alias("day_prcp"),
    )
    return out.withColumn(
        "gap",
        F.col("day_prcp") - F.col("morning_prcp") - F.col("afternoon_prcp") - F.col("no_hour_prcp"),
    )


DAY_PART_CONSISTENCY_SQL = f"""
WITH {REGION_CTE},
t AS (
  SELECT yr, city,
    coalesce(sum(CASE WHEN hr < 12 THEN {nn('prcp')} END), 0)::DOUBLE AS morning_prcp,
    coalesce(sum(CASE WHEN hr >= 12 THEN {nn('prcp')} END), 0)::DOUBLE AS afternoon_prcp,
    coalesce(sum(CASE WHEN hr IS NULL THEN {nn('prcp')} END), 0)::DOUBLE AS no_hour_prcp,
    coalesce(sum({nn('prcp')}), 0)::DOUBLE AS day_prcp
  FROM region GROUP BY yr, city)
SELECT *, day_prcp - morning_prcp - afternoon_prcp - no_hour_prcp AS gap FROM t"""


def diurnal_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and humidity per region city and UTC hour of the day."""
    r = region_readings_of(spark, data_dir).filter(F.col("hr").between(0, 23))
    return r.groupBy("city", "hr").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(present("temp")).alias("mean_temp"),
        F.avg(present("hmdy")).alias("mean_hmdy"),
    )


DIURNAL_TEMPERATURE_PROFILE_SQL = f"""
WITH {REGION_CTE}
SELECT city, hr, count(*) AS readings, avg({nn('temp')}) AS mean_temp, avg({nn('hmdy')}) AS mean_hmdy
FROM region WHERE hr BETWEEN 0 AND 23 GROUP BY city, hr"""


def inverted_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, readings whose hourly maximum is below the minimum."""
    r = latest_readings(read_weather(spark, data_dir))

    def inverted(hi: str, lo: str):
        return F.count_if(present(hi) < present(lo))

    return r.groupBy("station_id", "yr").agg(
        F.count(F.lit(1)).alias("readings"),
        inverted("tmax", "tmin").alias("temp_inverted"),
        inverted("dmax", "dmin").alias("dew_inverted"),
        inverted("hmax", "hmin").alias("humidity_inverted"),
        inverted("smax", "smin").alias("pressure_inverted"),
    )


INVERTED_RANGE_REPORT_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, yr, count(*) AS readings,
  count(*) FILTER (WHERE {nn('tmax')} < {nn('tmin')}) AS temp_inverted,
  count(*) FILTER (WHERE {nn('dmax')} < {nn('dmin')}) AS dew_inverted,
  count(*) FILTER (WHERE {nn('hmax')} < {nn('hmin')}) AS humidity_inverted,
  count(*) FILTER (WHERE {nn('smax')} < {nn('smin')}) AS pressure_inverted
FROM readings GROUP BY station_id, yr"""
