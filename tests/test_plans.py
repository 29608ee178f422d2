"""Physical plan shapes: shuffles where intended, broadcasts of bounded sides, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from agroclima.plans import climate, fertility, ingest, reports, soil, stations, water


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def tree(df) -> str:
    """The operator tree of the plan (before the per-node details)."""
    return plan_text(df).split("\n\n(1)")[0]


def exchanges(df) -> int:
    return len(re.findall(r"\bExchange\b", tree(df)))


def test_feed_cleaning_plan(spark, sf001):
    """Region rows are cleaned by a sort-merge semi join against the latest arrivals.

    Three exchanges: the narrow latest-arrival aggregate, the region rows (once for the
    join and the distinct) and the (yr, city) aggregate. The city filter reaches the scan of the wide side, and the
    latest arrivals read six columns of all rows.
    """
    readings = climate.region_readings_of(spark, sf001)
    for df in (climate.annual_table(readings), climate.climate_tables_one_pass(spark, sf001)):
        t = tree(df)
        assert exchanges(df) == 3
        assert "SortMergeJoin LeftSemi" in t and "BroadcastHashJoin" not in t
        assert re.search(r"Exchange \(\d+\)\n\s*\+- HashAggregate", t)
        full = plan_text(df)
        assert "PushedFilters: [In(city" in full
        assert "ReadSchema: struct<station_id:bigint,yr:int,mo:int,da:int,hr:int,received_at:timestamp>" in full


def test_region_readings_shuffle_twice(spark, sf001):
    assert exchanges(climate.region_readings_of(spark, sf001)) == 2


def test_water_demand_broadcasts_lookup(spark, sf001):
    t = tree(water.water_demand_table(spark, sf001))
    assert "BroadcastHashJoin LeftOuter" in t
    # The only sort-merge join is the feed cleaning's semi join.
    assert t.count("SortMergeJoin") == 1 and "SortMergeJoin LeftSemi" in t


def test_revisions_clean_the_feed_once(spark, sf001):
    """Both versions come from one join of the feed with its arrivals."""
    df = climate.bulletin_revisions(spark, sf001)
    assert tree(df).count("SortMergeJoin") == 1 and exchanges(df) == 3


@pytest.mark.parametrize("module,name", [
    (ingest, "row_audit"), (ingest, "temperature_gap_fill"), (reports, "longest_dry_spell"),
])
def test_feed_is_cleaned_once(spark, sf001, module, name):
    assert tree(getattr(module, name)(spark, sf001)).count("LeftSemi") == 1


def test_stations_are_compared_by_cells(spark, sf001):
    t = tree(stations.neighbour_station_check(spark, sf001))
    assert "NestedLoopJoin" not in t and "CartesianProduct" not in t


def test_soil_queries_shuffle_only_to_deduplicate(spark, sf001):
    assert exchanges(soil.soil_chemistry_table(spark, sf001)) == 1
    assert exchanges(fertility.fertility_class_table(spark, sf001)) == 1
    scan = plan_text(soil.soil_chemistry_table(spark, sf001))
    read = re.search(r"ReadSchema: (.*)", scan).group(1)
    assert "lab_batch" not in read and "collected_on" not in read


def test_impute_reuses_the_readings_exchange(spark, sf001):
    df = climate.impute_measure_means(spark, sf001)
    df.collect()
    final = plan_text(df)
    assert "ReusedExchange" in final
    assert "BroadcastHashJoin" in final


QUERIES = [
    (climate, "daily_weather"), (climate, "registry_city_climate"), (water, "daily_et0"),
    (reports, "top_rain_days"), (reports, "longest_dry_spell"), (reports, "city_climate_report"),
    (reports, "approx_distinct_station_days"), (ingest, "station_coverage"),
    (ingest, "temperature_gap_fill"), (ingest, "outage_runs"), (soil, "soil_numeric_summary"),
    (stations, "neighbour_station_check"), (stations, "storm_events"),
    (stations, "design_rainfall"), (stations, "climate_trends"), (stations, "repaired_annual_climate"), (water, "soil_water_balance"),
    (climate, "bulletin_revisions"), (water, "crop_cycle_water_plan"),
    (fertility, "farm_fertility_summary"), (fertility, "farm_advice_sheet"),
]


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_no_python_in_plans(spark, tiny, module, name):
    t = plan_text(getattr(module, name)(spark, tiny))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", t)
