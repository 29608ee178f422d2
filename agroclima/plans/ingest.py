"""Feed ingest and quality queries: validation, quarantine, coverage and arrival audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.config import MEASURES
from agroclima.functions.calendar import hours_in_month, hours_in_year
from agroclima.operators import quality as Q
from agroclima.operators import series as T
from agroclima.operators.readings import in_region, latest_readings, measures_present
from agroclima.operators.summaries import row_counts
from agroclima.plans.sql_fragments import (
    ALL_MEASURES_PRESENT,
    QUARANTINE_REASON_SQL,
    READINGS_CTE,
    REGION_CTE,
    VALID_DATE_SQL,
)
from agroclima.schemas import WEATHER_OBS
from agroclima.session import scratch_path
from agroclima.sources.tables import read_radiation, read_registry, read_weather

OBS_COLUMNS = tuple(f.name for f in WEATHER_OBS.fields)


def validated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.with_validation(
        latest_readings(read_weather(spark, data_dir)), read_registry(spark, data_dir)
    )


def ingested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.valid_readings(validated_readings(spark, data_dir))


def weather_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid readings with their observation instant (UTC).

    Runs the ingest job (valid readings partitioned by year, plus the quarantine table)
    into ``out_dir`` (a new folder under the checkpoint root by default) and serves the
    valid table from it.
    """
    from agroclima.plans.study import run_weather_ingest

    valid, _ = run_weather_ingest(spark, data_dir, out_dir or scratch_path(spark, "ingest"))
    return valid


def weather_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings rejected at ingest with the first rule each breaks, from the ingest job."""
    from agroclima.plans.study import run_weather_ingest

    _, quarantine = run_weather_ingest(spark, data_dir, out_dir or scratch_path(spark, "ingest"))
    return quarantine


VALIDATED_CTE = f"""{READINGS_CTE},
validated AS (SELECT *, {QUARANTINE_REASON_SQL} AS reason FROM readings),
ingest AS (
  SELECT * EXCLUDE (reason),
    CASE WHEN reason IS NULL THEN make_timestamp(yr, mo, da, hr, 0, 0) END AS obs_time
  FROM validated WHERE reason IS NULL)"""

WEATHER_INGEST_SQL = f"WITH {VALIDATED_CTE} SELECT * FROM ingest"
WEATHER_QUARANTINE_SQL = f"WITH {VALIDATED_CTE} SELECT * FROM validated WHERE reason IS NOT NULL"


def station_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered station against what it reported: span, elevation, after closing."""
    registry = read_registry(spark, data_dir)
    ref = registry.select(
        "station_id", F.col("elvt").alias("_reg_elvt"), F.col("closed_on").alias("_closed")
    )
    obs = ingested_readings(spark, data_dir).join(ref, "station_id")
    day = F.make_date("yr", "mo", "da")
    per_station = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("obs_time").alias("first_obs"),
        F.max("obs_time").alias("last_obs"),
        F.max((F.col("elvt") != F.col("_reg_elvt")).cast("int")).alias("_diff"),
        F.count_if(day > F.col("_closed")).alias("_after"),
    )
    out = registry.join(per_station, "station_id", "left")
    readings = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    differs = (
        F.when(readings == 0, F.lit(False))
        .when(F.col("elvt").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("_diff"), F.lit(0)) == 1)
    )
    return out.select(
        "station_id",
        readings.alias("readings"),
        "first_obs",
        "last_obs",
        differs.alias("elvt_differs"),
        F.coalesce(F.col("_after"), F.lit(0)).cast("long").alias("after_close"),
    )


STATION_REGISTRY_CHECK_SQL = f"""
WITH {VALIDATED_CTE},
agg AS (
  SELECT i.station_id, count(*) AS n, min(obs_time) AS first_obs, max(obs_time) AS last_obs,
    bool_or(i.elvt <> s.elvt) AS diff,
    count(*) FILTER (WHERE make_date(i.yr, i.mo, i.da) > s.closed_on) AS after_close
  FROM ingest i JOIN station_registry s USING (station_id) GROUP BY i.station_id)
SELECT s.station_id, coalesce(a.n, 0) AS readings, a.first_obs, a.last_obs,
  CASE WHEN coalesce(a.n, 0) = 0 THEN false WHEN s.elvt IS NULL THEN NULL
    ELSE coalesce(a.diff, false) END
    AS elvt_differs,
  coalesce(a.after_close, 0) AS after_close
FROM station_registry s LEFT JOIN agg a USING (station_id)"""


def _station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid station-hour, flagged when a reading of it is an all-zero outage."""
    obs = ingested_readings(spark, data_dir)
    return obs.groupBy("station_id", "yr", "mo", "da", "hr").agg(
        F.max(Q.all_zero().cast("int")).alias("_zero")
    )


def _coverage(hours: DataFrame, keys: list[str], possible) -> DataFrame:
    per = hours.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("_zero") == 1).alias("outage_hours"),
    )
    return per.select(
        *keys,
        "hours",
        possible.alias("possible_hours"),
        (F.col("hours") / possible).alias("coverage"),
        "outage_hours",
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: share of hours with a valid reading, and outage hours."""
    return _coverage(_station_hours(spark, data_dir), ["station_id", "yr"], hours_in_year("yr"))


def station_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: share of hours with a valid reading, and outage hours, to
    find gaps shorter than a year."""
    return _coverage(
        _station_hours(spark, data_dir), ["station_id", "yr", "mo"], hours_in_month("yr", "mo")
    )


ALL_ZERO_SQL = " AND ".join(f"coalesce({m} = 0, false)" for m in MEASURES)

STATION_COVERAGE_SQL = f"""
WITH {VALIDATED_CTE},
h AS (SELECT station_id, yr, mo, da, hr, bool_or({ALL_ZERO_SQL}) AS z
      FROM ingest GROUP BY station_id, yr, mo, da, hr),
y AS (SELECT station_id, yr, count(*) AS hours, count(*) FILTER (WHERE z) AS outage_hours,
        CASE WHEN (yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0 THEN 8784 ELSE 8760 END
          AS possible_hours
      FROM h GROUP BY station_id, yr)
SELECT station_id, yr, hours, possible_hours, hours / possible_hours AS coverage, outage_hours
FROM y"""


STATION_MONTH_COVERAGE_SQL = f"""
WITH {VALIDATED_CTE},
h AS (SELECT station_id, yr, mo, da, hr, bool_or({ALL_ZERO_SQL}) AS z
      FROM ingest GROUP BY station_id, yr, mo, da, hr),
m AS (SELECT station_id, yr, mo, count(*) AS hours, count(*) FILTER (WHERE z) AS outage_hours,
        CAST(day(last_day(make_date(yr, mo, 1))) * 24 AS INTEGER) AS possible_hours
      FROM h GROUP BY station_id, yr, mo)
SELECT station_id, yr, mo, hours, possible_hours, hours / possible_hours AS coverage, outage_hours
FROM m"""


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of consecutive hours in which a station reported every measure as 0."""
    obs = ingested_readings(spark, data_dir).filter(Q.all_zero())
    return T.outage_runs(obs.select("station_id", "obs_time"))


OUTAGE_RUNS_SQL = f"""
WITH {VALIDATED_CTE},
z AS (SELECT DISTINCT station_id, epoch(obs_time)::BIGINT // 3600 AS h FROM ingest
      WHERE {ALL_ZERO_SQL}),
g AS (SELECT *, h - row_number() OVER (PARTITION BY station_id ORDER BY h) AS grp FROM z)
SELECT station_id, to_timestamp(min(h) * 3600)::TIMESTAMP AS run_start,
  to_timestamp(max(h) * 3600)::TIMESTAMP AS run_end, CAST(count(*) AS INTEGER) AS hours
FROM g GROUP BY station_id, grp"""


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short temperature gaps of each station filled by linear interpolation (max 3 h)."""
    return T.fill_short_gaps(ingested_readings(spark, data_dir), "temp", 3)


TEMPERATURE_GAP_FILL_SQL = f"""
WITH {VALIDATED_CTE},
t AS (SELECT station_id, obs_time, temp, epoch(obs_time)::BIGINT AS s,
        temp IS NOT NULL AND NOT isnan(temp) AS ok FROM ingest),
good AS (SELECT station_id, s, max(temp) AS v FROM t WHERE ok GROUP BY station_id, s),
nb AS (
  SELECT t.*,
    (SELECT max(g.s) FROM good g WHERE g.station_id = t.station_id AND g.s < t.s
       AND g.s >= t.s - 10800) AS ps,
    (SELECT min(g.s) FROM good g WHERE g.station_id = t.station_id AND g.s > t.s
       AND g.s <= t.s + 10800) AS ns
  FROM t WHERE NOT ok)
SELECT station_id, obs_time, temp AS temp_filled, false AS filled FROM t WHERE ok
UNION ALL
SELECT nb.station_id, nb.obs_time,
  CASE WHEN ps IS NOT NULL AND ns IS NOT NULL
       THEN p.v + (n.v - p.v) * (nb.s - ps) / (ns - ps) END AS temp_filled,
  ps IS NOT NULL AND ns IS NOT NULL AS filled
FROM nb LEFT JOIN good p ON p.station_id = nb.station_id AND p.s = nb.ps
        LEFT JOIN good n ON n.station_id = nb.station_id AND n.s = nb.ns"""


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours delivered more than once, with copies, versions and arrival span."""
    return Q.duplicate_station_hours(read_weather(spark, data_dir))


DUPLICATE_OBSERVATIONS_SQL = """
WITH r AS (SELECT *, count(*) AS _copies FROM weather_obs WHERE hr IS NOT NULL GROUP BY ALL)
SELECT station_id, yr, mo, da, hr, CAST(sum(_copies) AS BIGINT) AS copies, count(*) AS versions,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM r GROUP BY station_id, yr, mo, da, hr HAVING sum(_copies) > 1"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: readings over a day late and the worst delay in hours."""
    return Q.arrival_delays(read_weather(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH t AS (
  SELECT station_id, yr,
    (epoch_us(received_at) - epoch_us(make_timestamp(yr, mo, da, hr, 0, 0))) / 3600000000.0
      AS delay
  FROM weather_obs WHERE hr BETWEEN 0 AND 23 AND coalesce({VALID_DATE_SQL}, false))
SELECT station_id, yr, count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows,
  max(delay) AS max_delay_hours
FROM t GROUP BY station_id, yr"""


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of a city in the feed against the station's registered city."""
    registry = read_registry(spark, data_dir).select(
        "station_id", F.col("city").alias("registry_city")
    )
    obs = read_weather(spark, data_dir).select("station_id", F.col("city").alias("city_raw"))
    joined = obs.join(registry, "station_id", "left")
    return joined.groupBy("city_raw", "registry_city").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn(
        "exact", F.coalesce(F.col("city_raw") == F.col("registry_city"), F.lit(False))
    )


CITY_NAME_VARIANTS_SQL = """
SELECT w.city AS city_raw, s.city AS registry_city, count(*) AS rows,
  coalesce(w.city = s.city, false) AS exact
FROM weather_obs w LEFT JOIN station_registry s USING (station_id)
GROUP BY w.city, s.city"""


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the climate job, as one row.

    The feed is cleaned once: region and complete rows are conditional counts over the
    readings. Stored rows are counted from the files' own statistics.
    """
    raw, lookup = read_weather(spark, data_dir), read_radiation(spark, data_dir)
    region, complete = in_region(), measures_present()
    readings = latest_readings(raw).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(region).alias("region_rows"),
        F.count_if(region & complete).alias("complete_region_rows"),
    )
    # Three tables of one row each.
    stored = row_counts({"raw_rows": raw, "lookup_rows": lookup})
    return stored.join(readings, F.lit(True))


ROW_AUDIT_SQL = f"""
WITH {REGION_CTE}
SELECT (SELECT count(*) FROM weather_obs) AS raw_rows,
  (SELECT count(*) FROM radiation_lookup) AS lookup_rows,
  (SELECT count(*) FROM readings) AS readings,
  (SELECT count(*) FROM region) AS region_rows,
  (SELECT count(*) FROM region WHERE {ALL_MEASURES_PRESENT}) AS complete_region_rows"""
