"""Every query with a reference SQL statement matches it on the sf0.01 and odd tables."""

from __future__ import annotations

import math

import pytest

from agroclima.plans import climate, fertility, ingest, reports, soil, stations, water
from conftest import assert_same, duckdb_rows

# (module, query, key columns or None to match on all columns)
CASES = [
    (climate, "region_hourly", None),
    (climate, "morning_climate", ["yr", "city"]),
    (climate, "afternoon_climate", ["yr", "city"]),
    (climate, "full_day_climate", ["yr", "city"]),
    (climate, "climate_tables_one_pass", ["day_part", "yr", "city"]),
    (climate, "daily_weather", ["city", "yr", "mo", "da"]),
    (climate, "monthly_climate", ["city", "yr", "mo"]),
    (climate, "bulletin_revisions", ["city", "yr", "mo"]),
    (climate, "annual_climate_by_station", ["yr", "station_id"]),
    (climate, "registry_city_climate", ["yr", "city"]),
    (climate, "complete_observations", None),
    (climate, "measure_means", ["city_mean", "yr_mean"]),
    (climate, "impute_measure_means", None),
    (climate, "day_part_consistency", ["yr", "city"]),
    (climate, "diurnal_temperature_profile", ["city", "hr"]),
    (climate, "inverted_range_report", ["station_id", "yr"]),
    (water, "radiation_long", ["latitude", "mo"]),
    (water, "daily_radiation", ["city", "yr", "mo", "da"]),
    (water, "daily_et0", ["city", "yr", "mo", "da"]),
    (water, "water_demand", ["city", "yr", "mo"]),
    (water, "water_demand_skip_missing", ["city", "yr", "mo"]),
    (water, "monthly_water_balance", ["city", "yr", "mo"]),
    (water, "crop_cycle_water_plan", ["city", "yr", "mo"]),
    (water, "soil_water_balance", ["city", "yr", "mo", "da"]),
    (water, "stage_water_deficit", ["city", "yr", "mo"]),
    (water, "et0_climatology", ["city", "mo"]),
    (water, "growing_degree_days", ["city", "yr", "mo"]),
    (soil, "soil_ingest", ["sample_id"]),
    (soil, "soil_chemistry", ["sample_id"]),
    (soil, "nutrient_stocks", ["sample_id"]),
    (soil, "nutrient_stocks_mg_corrected", ["sample_id"]),
    (soil, "soil_full_profile", ["sample_id"]),
    (soil, "soil_preview", ["sample_id"]),
    (soil, "farm_soil_summary", ["farm_code", "depth_cm"]),
    (soil, "farm_nutrient_stocks", ["farm_code"]),
    (soil, "soil_depth_profile", ["depth_cm"]),
    (soil, "soil_numeric_summary", ["column_name"]),
    (soil, "numeric_cast_report", ["table_name", "column_name"]),
    (soil, "lab_repeat_report", ["table_name", "sample_id"]),
    (fertility, "nutrient_ingest", ["sample_id"]),
    (fertility, "soil_fertility_class", ["sample_id"]),
    (fertility, "nutrient_scores", ["sample_id"]),
    (fertility, "fertility_class_counts", ["class"]),
    (fertility, "farm_fertility_summary", ["farm_code"]),
    (fertility, "farm_advice_sheet", ["farm_code"]),
    (fertility, "grades_with_soil_chemistry", ["sample_id"]),
    (reports, "city_climate_report", ["city"]),
    (reports, "warmest_coldest_years", ["city"]),
    (reports, "annual_temperature_anomaly", ["city", "yr"]),
    (reports, "city_yearly_series", ["yr"]),
    (reports, "top_rain_days", ["city", "rank"]),
    (reports, "rain_days_per_year", ["city", "yr"]),
    (reports, "longest_dry_spell", ["city", "yr"]),
    (reports, "annual_numeric_summary", ["day_part", "column_name"]),
    (reports, "city_category_summary", ["day_part", "city"]),
    (ingest, "weather_ingest", None),
    (ingest, "weather_quarantine", None),
    (ingest, "station_registry_check", ["station_id"]),
    (ingest, "station_coverage", ["station_id", "yr"]),
    (ingest, "station_month_coverage", ["station_id", "yr", "mo"]),
    (ingest, "outage_runs", ["station_id", "run_start"]),
    (stations, "storm_events", ["station_id", "storm_start"]),
    (stations, "neighbour_station_check", ["station_id", "yr", "mo", "da"]),
    (stations, "design_rainfall", ["station_id", "duration_h"]),
    (stations, "climate_trends", ["station_id", "measure"]),
    (stations, "repaired_annual_climate", ["station_id", "yr", "measure"]),
    (ingest, "temperature_gap_fill", None),
    (ingest, "duplicate_observations", ["station_id", "yr", "mo", "da", "hr"]),
    (ingest, "late_arrivals", ["station_id", "yr"]),
    (ingest, "city_name_variants", ["city_raw", "registry_city"]),
    (ingest, "row_audit", None),
]

ODD_CASES = [c for c in CASES if c[1] in {
    "region_hourly", "full_day_climate", "daily_weather", "water_demand", "measure_means",
    "soil_chemistry", "soil_numeric_summary", "numeric_cast_report", "lab_repeat_report",
    "soil_fertility_class", "weather_ingest", "weather_quarantine", "station_coverage",
    "temperature_gap_fill", "duplicate_observations", "city_name_variants", "row_audit",
    "longest_dry_spell", "top_rain_days", "growing_degree_days", "station_month_coverage",
    "bulletin_revisions", "crop_cycle_water_plan", "farm_advice_sheet", "storm_events",
    "neighbour_station_check", "soil_water_balance", "grades_with_soil_chemistry",
    "design_rainfall", "climate_trends", "repaired_annual_climate",
}]


def _sql(module, name):
    return getattr(module, f"{name.upper()}_SQL")


@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sf001(spark, sf001, module, name, key):
    assert_same(getattr(module, name)(spark, sf001), _sql(module, name), sf001, key)


@pytest.mark.parametrize("module,name,key", ODD_CASES, ids=[c[1] for c in ODD_CASES])
def test_matches_reference_odd(spark, odd, module, name, key):
    assert_same(getattr(module, name)(spark, odd), _sql(module, name), odd, key)


def _sorted_values(sql, data_dir):
    _, rows = duckdb_rows(sql, data_dir)
    return [r[0] for r in rows]


def _rank_ok(values, x, p, slack):
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == x]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= slack


def test_approx_distinct_station_days(spark, sf001):
    got = {r.city: r.station_days for r in reports.approx_distinct_station_days(spark, sf001).collect()}
    _, exact = duckdb_rows(reports.APPROX_DISTINCT_STATION_DAYS_EXACT_SQL, sf001)
    assert set(got) == {c for c, _ in exact}
    for city, n in exact:
        if n < 100:
            assert got[city] == n
        else:
            assert abs(got[city] - n) <= 0.05 * n


def test_approx_measure_quartiles_ranks(spark, sf001):
    from agroclima.plans.sql_fragments import REGION_CTE

    for r in reports.approx_measure_quartiles(spark, sf001).collect():
        c = r.column_name
        vals = _sorted_values(
            f"WITH {REGION_CTE} SELECT {c} FROM region WHERE {c} IS NOT NULL AND NOT isnan({c}) ORDER BY 1",
            sf001,
        )
        assert r.present == len(vals)
        for p, x in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, x, p, 0.01 * len(vals)), (c, p, x)


def test_approx_rain_p95_ranks(spark, sf001):
    from agroclima.plans.sql_fragments import REGION_CTE

    for r in reports.approx_rain_p95(spark, sf001).collect():
        city = r.city.replace("'", "''")
        vals = _sorted_values(
            f"WITH {REGION_CTE} SELECT prcp FROM region WHERE prcp > 0 AND NOT isnan(prcp) "
            f"AND city = '{city}' ORDER BY 1",
            sf001,
        )
        assert r.wet_hours == len(vals)
        assert _rank_ok(vals, r.p95, 0.95, max(1, 0.01 * len(vals)))
