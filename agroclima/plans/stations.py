"""Studies of station records: storms, design rainfall, trends and checks against neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclima.operators import neighbours as N
from agroclima.operators import series as T
from agroclima.operators import trends
from agroclima.operators.quality import all_zero
from agroclima.plans.ingest import ALL_ZERO_SQL, VALIDATED_CTE, ingested_readings
from agroclima.sources.tables import read_registry


def storm_events(spark: SparkSession, data_dir: str, gap_hours: int = 6) -> DataFrame:
    """Hourly rain grouped into storms per station, with depth, duration and peak."""
    return T.storms(ingested_readings(spark, data_dir), gap_hours)


STORM_EVENTS_SQL = f"""
WITH {VALIDATED_CTE},
wet AS (SELECT station_id, obs_time AS t, max(prcp) AS mm FROM ingest
        WHERE prcp > 0 AND NOT isnan(prcp) GROUP BY station_id, obs_time),
marked AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 6 HOUR, true) AS starts
           FROM wet WINDOW w AS (PARTITION BY station_id ORDER BY t)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY station_id ORDER BY t) AS storm
             FROM marked)
SELECT station_id, min(t) AS storm_start, max(t) AS storm_end, count(*) AS wet_hours,
  sum(mm) AS rain_mm, max(mm) AS peak_mm
FROM numbered GROUP BY station_id, storm"""


def neighbour_station_check(
    spark: SparkSession, data_dir: str, radius_km: float = N.NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Each station's daily mean temperature against that of the stations around it, to find
    sensors that drift or stand in the wrong place."""
    days = N.station_daily_means(ingested_readings(spark, data_dir))
    return N.compare_with_neighbours(days, N.neighbour_pairs(read_registry(spark, data_dir), radius_km))


NEIGHBOUR_STATION_CHECK_SQL = f"""
WITH {VALIDATED_CTE},
days AS (SELECT station_id, yr, mo, da, avg(temp) AS temp_mean FROM ingest
         WHERE temp IS NOT NULL AND NOT isnan(temp) GROUP BY ALL),
spots AS (SELECT station_id, radians(lat) AS lat, radians(lon) AS lon FROM station_registry),
pairs AS (SELECT a.station_id, b.station_id AS neighbour_id FROM spots a JOIN spots b
  ON a.station_id <> b.station_id
  AND 2 * 6371.0 * asin(sqrt(least(1.0, sin((b.lat - a.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 50.0)
SELECT d.station_id, d.yr, d.mo, d.da, any_value(d.temp_mean) AS temp_mean, count(n.temp_mean) AS neighbours,
  avg(n.temp_mean) AS neighbour_mean, any_value(d.temp_mean) - avg(n.temp_mean) AS difference
FROM days d LEFT JOIN pairs p ON p.station_id = d.station_id
  LEFT JOIN days n ON n.station_id = p.neighbour_id AND n.yr = d.yr AND n.mo = d.mo AND n.da = d.da
GROUP BY d.station_id, d.yr, d.mo, d.da"""


def design_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain depth to expect once in 2, 10 and 50 years for storms of one hour to three days,
    per station, for sizing drains, culverts and terraces."""
    return trends.design_rainfall(ingested_readings(spark, data_dir))


DESIGN_RAINFALL_SQL = f"""
WITH {VALIDATED_CTE},
rain AS (SELECT station_id, obs_time AS t, max(prcp) AS mm FROM ingest
         WHERE prcp IS NOT NULL AND NOT isnan(prcp) GROUP BY ALL),
depths AS ({" UNION ALL ".join(
    f"SELECT station_id, {h} AS duration_h, t, sum(mm) OVER (PARTITION BY station_id ORDER BY t "
    f"RANGE BETWEEN INTERVAL {h - 1} HOUR PRECEDING AND CURRENT ROW) AS depth FROM rain" for h in trends.DURATIONS)}),
yearly AS (SELECT station_id, duration_h, year(t) AS yr, count(*) AS n, max(depth) AS depth FROM depths GROUP BY ALL),
found AS (SELECT station_id, duration_h, count(*) AS years, CAST(sum(n) AS BIGINT) AS hours, avg(depth) AS mean_max,
            stddev_samp(depth) AS sd FROM yearly GROUP BY ALL)
SELECT *, mean_max - 0.1643 * sd AS rain_2y, mean_max + 1.3046 * sd AS rain_10y, mean_max + 2.5923 * sd AS rain_50y
FROM found"""


def repaired_annual_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual climate per station without outages, missing hours filled from its own normals, so
    that broken sensors and gaps no longer distort yearly figures."""
    return trends.repaired_years(ingested_readings(spark, data_dir).filter(~all_zero()))


REPAIRED_ANNUAL_CLIMATE_SQL = f"""
WITH {VALIDATED_CTE},
hourly AS (
  SELECT station_id, obs_time AS t, m AS measure, avg(v) AS v FROM (
    SELECT station_id, obs_time, unnest({list(trends.REPAIRED_MEASURES)}) AS m,
      unnest([{", ".join(trends.REPAIRED_MEASURES)}]) AS v FROM ingest WHERE NOT ({ALL_ZERO_SQL}))
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
normals AS (SELECT station_id, measure, month(t) AS mo, hour(t) AS hr, avg(v) AS normal FROM hourly GROUP BY ALL),
years AS (SELECT DISTINCT station_id, measure, year(t) AS yr FROM hourly),
calendar AS (SELECT y.*, unnest(range(make_timestamp(yr, 1, 1, 0, 0, 0), make_timestamp(yr + 1, 1, 1, 0, 0, 0), INTERVAL 1 HOUR)) AS t
             FROM years y),
filled AS (SELECT c.station_id, c.yr, c.measure, h.v, n.normal FROM calendar c
  LEFT JOIN hourly h ON h.station_id = c.station_id AND h.measure = c.measure AND h.t = c.t
  LEFT JOIN normals n ON n.station_id = c.station_id AND n.measure = c.measure AND n.mo = month(c.t) AND n.hr = hour(c.t))
SELECT station_id, yr, measure, count(v) AS measured_hours, count(*) FILTER (WHERE v IS NULL AND normal IS NOT NULL) AS filled_hours,
  CASE WHEN measure = 'prcp' THEN sum(coalesce(v, normal)) ELSE avg(coalesce(v, normal)) END AS value
FROM filled GROUP BY station_id, yr, measure"""


def climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether temperature, rain, humidity and wind rise or fall at each station over the years,
    and whether that is more than chance. Outage hours are left out."""
    return trends.seasonal_trends(ingested_readings(spark, data_dir).filter(~all_zero()))


CLIMATE_TRENDS_SQL = f"""
WITH {VALIDATED_CTE},
monthly AS (
  SELECT station_id, yr, mo, m AS measure, avg(v) AS v FROM (
    SELECT station_id, yr, mo, unnest(['temp', 'prcp', 'hmdy', 'wdsp']) AS m, unnest([temp, prcp, hmdy, wdsp]) AS v
    FROM ingest WHERE NOT ({ALL_ZERO_SQL}))
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
pairs AS (SELECT a.station_id, a.measure, b.v - a.v AS change, (b.v - a.v) / (b.yr - a.yr) AS slope
          FROM monthly a JOIN monthly b ON a.station_id = b.station_id AND a.measure = b.measure AND a.mo = b.mo AND a.yr < b.yr),
tested AS (SELECT station_id, measure, count(*) AS pairs, median(slope) AS slope, count(*) FILTER (WHERE change > 1e-9) AS rising,
             count(*) FILTER (WHERE change < -1e-9) AS falling FROM pairs GROUP BY ALL),
spread AS (SELECT station_id, measure, sum(n * (n - 1) * (2 * n + 5) / 18) AS v FROM
             (SELECT station_id, measure, mo, count(*) AS n FROM monthly GROUP BY ALL) GROUP BY ALL)
SELECT station_id, measure, coalesce(pairs, 0) AS pairs, slope, coalesce(rising, 0) AS rising, coalesce(falling, 0) AS falling,
  (rising - falling - sign(rising - falling)) / sqrt(v) AS z
FROM spread LEFT JOIN tested USING (station_id, measure)"""
