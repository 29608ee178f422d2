"""Reference SQL building blocks (DuckDB dialect) shared by the query modules.

Each query module states, next to its Spark code, a SQL text that computes the same
result over the input tables registered as views; the tests run both and compare.
These fragments spell out the shared definitions once: readings, region readings,
NaN-to-NULL, and the climate aggregates.
"""

from __future__ import annotations

from agroclima.config import CITY_RECODES, MEASURES, REGION_CITIES


def nn(x: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


REGION_LIST = ", ".join(_quote(c) for c in REGION_CITIES)

RECODE_CASE = (
    "CASE city "
    + " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in CITY_RECODES.items())
    + " ELSE city END"
)

# Readings: distinct feed rows carrying their station-hour's latest arrival.
READINGS_CTE = """
obs_distinct AS (SELECT DISTINCT * FROM weather_obs),
readings AS (
  SELECT * EXCLUDE (_latest) FROM (
    SELECT *, max(received_at) OVER (PARTITION BY station_id, yr, mo, da, hr) AS _latest
    FROM obs_distinct)
  WHERE received_at = _latest)"""

# Region readings: readings of the region's exact spellings, names recoded.
REGION_CTE = (
    READINGS_CTE
    + f""",
region_unrecoded AS (SELECT * FROM readings WHERE city IN ({REGION_LIST})),
region AS (SELECT * REPLACE ({RECODE_CASE} AS city) FROM region_unrecoded)"""
)

CLIMATE_AGGS_SQL = f"""
  CAST(max({nn('elvt')}) AS DOUBLE) AS ele_max,
  avg({nn('temp')}) AS med_temp,
  avg({nn('tmin')}) AS med_temp_min,
  avg({nn('tmax')}) AS med_temp_max,
  CAST(sum({nn('prcp')}) AS DOUBLE) AS prcp,
  avg({nn('hmdy')}) AS med_umi,
  avg({nn('hmin')}) AS med_umi_min,
  avg({nn('hmax')}) AS med_umi_max,
  avg({nn('wdsp')}) AS med_velo_vento,
  avg({nn('gust')}) AS med_velo_rajadas_vento"""

ALL_MEASURES_PRESENT = " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)

# Days in the month yr-mo, 0 for a month outside 1-12.
MONTH_DAYS_SQL = """
(CASE WHEN mo IN (1, 3, 5, 7, 8, 10, 12) THEN 31
      WHEN mo IN (4, 6, 9, 11) THEN 30
      WHEN mo = 2 THEN (CASE WHEN (yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0
                             THEN 29 ELSE 28 END)
      ELSE 0 END)"""

VALID_DATE_SQL = f"(yr IS NOT NULL AND da >= 1 AND da <= {MONTH_DAYS_SQL})"

# Validity rules of ingest, in order; the first that fails names the reason.
QUARANTINE_REASON_SQL = f"""
CASE
  WHEN hr IS NULL OR hr < 0 OR hr > 23 THEN 'hour'
  WHEN NOT coalesce({VALID_DATE_SQL}, false) THEN 'date'
  WHEN station_id IS NULL
       OR station_id NOT IN (SELECT station_id FROM station_registry) THEN 'station'
  WHEN lat IS NULL THEN 'latitude'
END"""
