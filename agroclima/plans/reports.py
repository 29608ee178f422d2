"""Report queries: the data behind the study's charts and summaries, and rankings.

Every report is built on an aggregated table (annual, daily), so after the first
aggregate the data is small and bounded by cities times the calendar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroclima.config import MEASURES
from agroclima.functions.numbers import is_present, parse_lab_number, present
from agroclima.operators import climate as C
from agroclima.operators import series as T
from agroclima.operators.summaries import (
    MERGE_FAN_IN,
    approx_quantiles,
    category_summary,
    five_number_summary,
)
from agroclima.plans.climate import (
    CLIMATE_TABLES_ONE_PASS_SQL,
    DAILY_WEATHER_SELECT,
    FULL_DAY_CLIMATE_SQL,
    region_readings_of,
)
from agroclima.plans.soil import soil_chemistry_table
from agroclima.plans.sql_fragments import REGION_CTE, nn
from agroclima.session import scratch_path
from agroclima.sources.delimited import read_delimited, write_delimited
from agroclima.sources.published import publish_parquet


def _one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.climate_by_day_part(region_readings_of(spark, data_dir))


def _full_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.annual_metrics(region_readings_of(spark, data_dir))


def city_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: warmest and coldest annual mean temperature per day part, top elevation.

    All seven values come from the one-pass annual table with conditional aggregates,
    so the feed is read and shuffled once.
    """
    t = _one_pass(spark, data_dir)
    temp = present("med_temp")

    def part(name):
        return F.col("day_part") == F.lit(name)

    aggs = []
    for fn, prefix in ((F.max, "max_temp"), (F.min, "min_temp")):
        for p, suffix in (("morning", "morning"), ("afternoon", "afternoon"), ("day", "day")):
            aggs.append(fn(F.when(part(p), temp)).alias(f"{prefix}_{suffix}"))
    aggs.append(F.max(F.when(part("day"), present("ele_max"))).alias("alt_max"))
    out = t.groupBy("city").agg(*aggs, F.count_if(part("day")).alias("_days"))
    return out.filter(F.col("_days") > 0).drop("_days")


CITY_CLIMATE_REPORT_SQL = f"""
WITH t AS ({CLIMATE_TABLES_ONE_PASS_SQL})
SELECT city,
  max(CASE WHEN day_part = 'morning' THEN {nn('med_temp')} END) AS max_temp_morning,
  max(CASE WHEN day_part = 'afternoon' THEN {nn('med_temp')} END) AS max_temp_afternoon,
  max(CASE WHEN day_part = 'day' THEN {nn('med_temp')} END) AS max_temp_day,
  min(CASE WHEN day_part = 'morning' THEN {nn('med_temp')} END) AS min_temp_morning,
  min(CASE WHEN day_part = 'afternoon' THEN {nn('med_temp')} END) AS min_temp_afternoon,
  min(CASE WHEN day_part = 'day' THEN {nn('med_temp')} END) AS min_temp_day,
  max(CASE WHEN day_part = 'day' THEN {nn('ele_max')} END) AS alt_max
FROM t GROUP BY city HAVING count(*) FILTER (WHERE day_part = 'day') > 0"""


def warmest_coldest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's warmest and coldest year by whole-day mean temperature; ties earliest."""
    t = _full_day(spark, data_dir).filter(is_present("med_temp"))
    out = t.groupBy("city").agg(
        F.max(F.struct(F.col("med_temp"), (-F.col("yr")).alias("neg_yr"))).alias("w"),
        F.min(F.struct(F.col("med_temp"), F.col("yr"))).alias("c"),
    )
    return out.select(
        "city",
        (-F.col("w.neg_yr")).cast("int").alias("warmest_yr"),
        F.col("w.med_temp").alias("warmest_temp"),
        F.col("c.yr").alias("coldest_yr"),
        F.col("c.med_temp").alias("coldest_temp"),
    )


WARMEST_COLDEST_YEARS_SQL = f"""
WITH t AS ({FULL_DAY_CLIMATE_SQL}),
p AS (SELECT * FROM t WHERE med_temp IS NOT NULL AND NOT isnan(med_temp))
SELECT city,
  CAST(arg_max(yr, (med_temp, -yr)) AS INTEGER) AS warmest_yr, max(med_temp) AS warmest_temp,
  CAST(arg_min(yr, (med_temp, yr)) AS INTEGER) AS coldest_yr, min(med_temp) AS coldest_temp
FROM p GROUP BY city"""


def annual_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city-year's whole-day mean temperature against the city's all-year mean."""
    return C.anomalies(_full_day(spark, data_dir))


ANNUAL_TEMPERATURE_ANOMALY_SQL = f"""
WITH t AS ({FULL_DAY_CLIMATE_SQL})
SELECT city, yr, med_temp, avg({nn('med_temp')}) OVER (PARTITION BY city) AS city_mean,
  {nn('med_temp')} - avg({nn('med_temp')}) OVER (PARTITION BY city) AS anomaly
FROM t"""


def city_yearly_series(spark: SparkSession, data_dir: str, city: str = "Registro") -> DataFrame:
    """One city's yearly whole-day mean temperature and rain total (default Registro)."""
    return _full_day(spark, data_dir).filter(F.col("city") == F.lit(city)).select(
        "yr", "med_temp", "prcp"
    )


CITY_YEARLY_SERIES_SQL = (
    f"WITH t AS ({FULL_DAY_CLIMATE_SQL}) SELECT yr, med_temp, prcp FROM t WHERE city = 'Registro'"
)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_weather(region_readings_of(spark, data_dir))


RANK_DECIMALS = 6


def top_rain_days(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` rainiest days of each city, ties by earlier date.

    Two-step top-k: the best days of each city-year first (a bounded window), then the
    best of those per city, so no window ever holds a city's whole record. Days are
    ranked on the total rounded to 1e-6 mm: a rain total is a sum of doubles whose last
    bits depend on summation order, and that noise must not reorder equal totals.
    """
    days = _daily(spark, data_dir).filter(F.col("prcp_dia").isNotNull())
    order = [F.round("prcp_dia", RANK_DECIMALS).desc(), F.col("yr"), F.col("mo"), F.col("da")]
    per_year = days.withColumn(
        "_r", F.row_number().over(Window.partitionBy("city", "yr").orderBy(*order))
    ).filter(F.col("_r") <= top)
    ranked = per_year.withColumn(
        "rank", F.row_number().over(Window.partitionBy("city").orderBy(*order))
    ).filter(F.col("rank") <= top)
    return ranked.select("city", "rank", "yr", "mo", "da", "prcp_dia")


TOP_RAIN_DAYS_SQL = f"""
WITH {REGION_CTE}, days AS ({DAILY_WEATHER_SELECT}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY city ORDER BY round(prcp_dia, 6) DESC, yr, mo, da) AS rank
      FROM days WHERE prcp_dia IS NOT NULL)
SELECT city, CAST(rank AS INTEGER) AS rank, yr, mo, da, prcp_dia FROM r WHERE rank <= 10"""


def rain_days_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and year: observed days, rainy days and dry days."""
    return _daily(spark, data_dir).groupBy("city", "yr").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("prcp_dia") > 0).alias("rain_days"),
        F.count_if(F.col("prcp_dia") == 0).alias("dry_days"),
    )


RAIN_DAYS_PER_YEAR_SQL = f"""
WITH {REGION_CTE}, days AS ({DAILY_WEATHER_SELECT})
SELECT city, yr, count(*) AS days, count(*) FILTER (WHERE prcp_dia > 0) AS rain_days,
  count(*) FILTER (WHERE prcp_dia = 0) AS dry_days
FROM days GROUP BY city, yr"""


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and year, the longest run of consecutive rainless days and its start."""
    return T.longest_dry_spell(_daily(spark, data_dir))


LONGEST_DRY_SPELL_SQL = f"""
WITH {REGION_CTE}, days AS ({DAILY_WEATHER_SELECT}),
dry AS (SELECT DISTINCT city, yr, make_date(yr, mo, da) AS d FROM days WHERE prcp_dia = 0),
isl AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY city, yr ORDER BY d) AS INTEGER) AS g
        FROM dry),
runs AS (SELECT city, yr, min(d) AS s, count(*) AS n FROM isl GROUP BY city, yr, g),
best AS (SELECT city, yr, max(n) AS n, arg_min(s, (-n, s)) AS s FROM runs GROUP BY city, yr),
years AS (SELECT DISTINCT city, yr FROM days)
SELECT y.city, y.yr, CAST(coalesce(b.n, 0) AS INTEGER) AS longest_days, b.s AS spell_start
FROM years y LEFT JOIN best b USING (city, yr)"""


ANNUAL_SUMMARY_COLUMNS = (
    "yr", "ele_max", "med_temp", "med_temp_min", "med_temp_max", "prcp", "med_umi",
    "med_umi_min", "med_umi_max", "med_velo_vento", "med_velo_rajadas_vento",
)


def annual_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of each annual-table column per day part."""
    return five_number_summary(_one_pass(spark, data_dir), ANNUAL_SUMMARY_COLUMNS, ["day_part"])


ANNUAL_NUMERIC_SUMMARY_SQL = f"WITH t AS ({CLIMATE_TABLES_ONE_PASS_SQL}) " + " UNION ALL ".join(
    f"SELECT day_part, '{c}' AS column_name, min({nn(f'CAST({c} AS DOUBLE)')}) AS min, "
    f"quantile_cont({nn(f'CAST({c} AS DOUBLE)')}, 0.25) AS q1, "
    f"quantile_cont({nn(f'CAST({c} AS DOUBLE)')}, 0.5) AS median, "
    f"avg({nn(f'CAST({c} AS DOUBLE)')}) AS mean, "
    f"quantile_cont({nn(f'CAST({c} AS DOUBLE)')}, 0.75) AS q3, "
    f"max({nn(f'CAST({c} AS DOUBLE)')}) AS max, "
    f"count(*) FILTER (WHERE {nn(f'CAST({c} AS DOUBLE)')} IS NULL) AS missing "
    "FROM t GROUP BY day_part"
    for c in ANNUAL_SUMMARY_COLUMNS
)


def city_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day part, the six cities with most annual rows and the rest as (Other)."""
    return category_summary(_one_pass(spark, data_dir), "city", 6, ["day_part"]).select(
        "day_part", "city", "rows"
    )


CITY_CATEGORY_SUMMARY_SQL = f"""
WITH t AS ({CLIMATE_TABLES_ONE_PASS_SQL}),
c AS (SELECT day_part, city, count(*) AS rows FROM t GROUP BY day_part, city),
r AS (SELECT *, row_number() OVER (PARTITION BY day_part ORDER BY rows DESC, city) AS rk FROM c)
SELECT day_part, city, rows FROM r WHERE rk <= 6
UNION ALL
SELECT day_part, '(Other)' AS city, CAST(sum(rows) AS BIGINT) AS rows FROM r WHERE rk > 6
GROUP BY day_part"""


def diurnal_profile_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_pass(spark, data_dir)


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each hourly measure over all region readings.

    Seventeen KLL sketches (rank error about 0.2 %, well inside the 1 % asked for) are
    built per map partition and merged in two levels; the readings themselves are not
    shuffled after de-duplication.
    """
    q = approx_quantiles(region_readings_of(spark, data_dir), MEASURES)
    return q.select(
        "column_name", "present", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def approx_rain_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th percentile of hourly rain in wet hours per region city.

    Per-city KLL sketches merged in two levels, so a city holding a large share of the
    feed is summarised by many tasks and merged from a bounded number of sketches.
    """
    wet = region_readings_of(spark, data_dir).filter(present("prcp") > 0)
    q = approx_quantiles(wet, ["prcp"], [0.95], group_cols=["city"])
    return q.select("city", F.col("present").alias("wet_hours"), F.col("q")[0].alias("p95"))


def approx_distinct_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct station-days per region city from mergeable HLL sketches.

    The sketch (lgConfigK 14, relative error about 0.8 %) keeps its exact coupon list
    while a city has few distinct station-days, so small counts come out exact; no
    distinct set of station-days is ever shuffled. Sketches are unioned in two levels
    (map partitions into at most 1024 buckets per city, then the buckets), so a city's
    final union reads a bounded number of sketches.
    """
    key = F.concat_ws(
        "|", F.col("station_id").cast("string"), F.col("yr").cast("string"),
        F.col("mo").cast("string"), F.col("da").cast("string"),
    )
    bucket = F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN))
    keyed = region_readings_of(spark, data_dir).select("city", key.alias("_k"), bucket.alias("_b"))
    level1 = keyed.groupBy("city", "_b").agg(F.hll_sketch_agg("_k", 14).alias("_s"))
    return level1.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_s")).alias("station_days")
    )


APPROX_DISTINCT_STATION_DAYS_EXACT_SQL = f"""
WITH {REGION_CTE}
SELECT city, count(DISTINCT (station_id, yr, mo, da)) AS station_days FROM region GROUP BY city"""


def summarise_saved(spark: SparkSession, saved: dict[str, str]) -> DataFrame:
    """Summarise every column of saved text tables, given as name and path.

    Types are found from the cells: a column whose cells all read as numbers, missing ones
    (empty, ``NA`` or ``NaN``) aside, gets a five-number summary and mean. All others get
    their row and missing counts only, as do columns without a row.
    """
    tables = {name: read_delimited(spark, path) for name, path in saved.items()}
    headers = spark.createDataFrame(
        [(name, column) for name, table in tables.items() for column in table.columns],
        "table_name string, column_name string",
    )
    cells = reduce(
        DataFrame.union,
        [
            table.unpivot([], [f"`{c}`" for c in table.columns], "name", "cell").select(F.lit(name).alias("table_name"), "name", "cell")
            for name, table in tables.items()
        ],
    )
    missing = F.col("cell").isNull() | F.col("cell").isin("", "NA", "NaN")
    typed = cells.select("table_name", "name", missing.alias("gone"), F.when(~missing, parse_lab_number("cell")).alias("value"))
    keys = ["table_name", "name"]
    counts = typed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("gone").alias("missing"),
        F.every(F.col("gone") | F.col("value").isNotNull()).alias("numeric"),
    )
    numbers = five_number_summary(typed, ["value"], keys).drop("column_name", "missing")
    statistics = ("min", "q1", "median", "mean", "q3", "max")
    return (
        headers.join(counts.join(numbers, keys, "left").withColumnRenamed("name", "column_name"), ["table_name", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "missing")],
            *[F.when(F.col("numeric"), F.col(c)).alias(c) for c in statistics],
        )
    )


def saved_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the annual climate tables and the soil chemistry as text, then summarise the files."""
    out = scratch_path(spark, "report")
    annual = publish_parquet(spark, _one_pass(spark, data_dir), f"{out}/annual")
    tables = {
        name: annual.where(F.col("day_part") == part).drop("day_part")
        for name, part in (("manha", "morning"), ("tarde", "afternoon"), ("completo", "day"))
    } | {"solo": soil_chemistry_table(spark, data_dir)}
    for name, table in tables.items():
        write_delimited(table, f"{out}/{name}")
    return summarise_saved(spark, {name: f"{out}/{name}" for name in tables})
