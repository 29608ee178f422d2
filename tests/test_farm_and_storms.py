"""Studies of stations, soil water and farms on made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime

import pytest

from agroclima.operators import neighbours as N
from agroclima.operators import series as T
from agroclima.operators import soil as S
from agroclima.operators import trends
from agroclima.operators import water as W
from agroclima.operators.climate import monthly_revisions
from agroclima.operators.readings import month_close, readings_then_and_now
from agroclima.plans import climate, fertility
from agroclima.schemas import NUTRIENT_LAB, SOIL_LAB, WEATHER_OBS


def table(spark, schema, rows):
    """Rows from dicts; columns not named are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def distance(a, b):
    """Angle between two directions in space, in km on the ground."""
    (x1, y1, z1), (x2, y2, z2) = (
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in ((math.radians(p[1]), math.radians(p[2])) for p in (a, b))
    )
    cross = math.hypot(y1 * z2 - z1 * y2, z1 * x2 - x1 * z2, x1 * y2 - y1 * x2)
    return 6371.0 * math.atan2(cross, x1 * x2 + y1 * y2 + z1 * z2)


@pytest.mark.parametrize("radius", [50.0, 900.0, 15000.0])
def test_neighbours_match_brute_force(spark, radius):
    rng = random.Random(3)
    spots = [(0.0, 180.0), (0.1, -179.9), (89.9, 10.0), (89.8, -170.0), (-90.0, 0.0), (-89.9, 77.0), (0.0, 0.0)]
    spots += [(-24.5 + rng.random(), -47.8 + rng.random()) for _ in range(40)]
    spots += [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(40)]
    stations = [(i, *p) for i, p in enumerate([*spots, spots[9]])]
    rows = [*stations, stations[3], (900, None, 5.0), (901, math.nan, 5.0)]
    got = N.neighbour_pairs(spark.createDataFrame(rows, "station_id long, lat double, lon double"), radius).collect()
    want = {(a[0], b[0]) for a, b in itertools.permutations(stations, 2) if distance(a, b) <= radius}
    assert len(got) == len(want) and {(r.station_id, r.neighbour_id) for r in got} == want
    assert (0, 1) in want and (9, len(spots)) in want


def test_neighbour_means(spark):
    days = spark.createDataFrame(
        [(1, 2010, 1, 1, 20.0), (2, 2010, 1, 1, 24.0), (3, 2010, 1, 1, 25.0), (1, 2010, 1, 2, 21.0), (9, 2010, 1, 1, 5.0)],
        "station_id long, yr int, mo int, da int, temp_mean double",
    )
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1), (1, 4), (4, 1)], "station_id long, neighbour_id long")
    got = {(r.station_id, r.da): tuple(r)[4:] for r in N.compare_with_neighbours(days, pairs).collect()}
    assert got == {
        (1, 1): (20.0, 2, 24.5, -4.5),
        (2, 1): (24.0, 1, 20.0, 4.0),
        (3, 1): (25.0, 1, 20.0, 5.0),
        (1, 2): (21.0, 0, None, None),
        (9, 1): (5.0, 0, None, None),
    }


def test_storms_join_over_six_dry_hours_and_the_year_end(spark):
    def at(hour, day=1, month=1, year=2010):
        return datetime(year, month, day, hour)

    rows = [(1, at(1), 2.0), (1, at(7), 1.0), (1, at(14), 4.0), (1, at(14), 3.0), (1, at(16), 0.0), (1, at(16), None)]
    rows += [(1, at(3), math.nan), (2, at(22, 31, 12, 2009), 1.0), (2, at(2), 5.0), (2, at(2), 5.0)]
    got = T.storms(spark.createDataFrame(rows, "station_id long, obs_time timestamp, prcp double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, at(1), at(7), 2, 3.0, 2.0),
        (1, at(14), at(14), 1, 4.0, 4.0),
        (2, at(22, 31, 12, 2009), at(2), 2, 6.0, 5.0),
    ]


def test_months_then_and_now(spark):
    def reading(hr, temp, received, **other):
        row = {"station_id": 1, "city": "Registro", "yr": 2010, "mo": 12, "da": 31, "hr": hr, "prcp": 1.0}
        return row | {"temp": temp, "received_at": received} | other

    before, after = datetime(2010, 12, 31, 23, 59), datetime(2011, 1, 1)
    rows = [
        reading(1, 20.0, before),
        reading(1, 20.0, before),
        reading(1, 30.0, after, prcp=5.0),  # corrects the first after the month closed
        reading(2, 10.0, datetime(2010, 12, 31, 20)),
        reading(2, 12.0, before),  # corrects in time
        reading(None, 14.0, after),  # late, without an hour
        reading(3, 1.0, after, mo=11),  # November is known late only
    ]
    versions = readings_then_and_now(table(spark, WEATHER_OBS, rows), month_close())
    got = {r.mo: tuple(r)[3:] for r in monthly_revisions(versions).collect()}
    assert got == {12: (2, 3, 2.0, 7.0, 16.0, 56.0 / 3), 11: (0, 1, None, 1.0, None, 1.0)}


def test_revised_months_agree_with_monthly_climate(spark, odd):
    now = {(r.city, r.yr, r.mo): (r.prcp_now, r.med_temp_now) for r in climate.bulletin_revisions(spark, odd).collect()}
    today = climate.monthly_climate(spark, odd).filter("mo between 1 and 12").collect()
    assert len(now) == len(today) > 0
    assert all(now[r.city, r.yr, r.mo] == pytest.approx((r.prcp, r.med_temp)) for r in today)


def test_crop_cycle_skips_gaps_without_shifting(spark):
    stages = (("1_2", 1.0), ("3_3", 2.0))
    rows = [
        ("a", 2010, 11, 10.0, 30.0),
        ("a", 2010, 12, None, 50.0),  # without rain data
        ("a", 2011, 1, 100.0, 40.0),
        ("a", 2011, 3, 5.0, 20.0),  # February is missing
        ("b", 2010, 12, None, 50.0),
    ]
    balance = spark.createDataFrame(rows, "city string, yr int, mo int, rain_mm double, et0_mm double")
    got = {(r.city, r.mo): tuple(r)[3:] for r in W.crop_cycle_plan(balance, stages).collect()}
    assert got == {
        ("a", 11): (2, 30.0 + 80.0, 110.0, 20.0),
        ("a", 12): (1, 40.0, 100.0, 0.0),
        ("a", 1): (2, 40.0 + 40.0, 105.0, 35.0),
        ("a", 3): (1, 20.0, 5.0, 15.0),
        ("b", 12): (0, None, None, None),
    }


def test_lime_need(spark):
    rows = [(100.0, 30.0), (100.0, 80.0), (None, 10.0), (100.0, math.nan)]
    got = S.lime_need(spark.createDataFrame(rows, "CTC_total double, V double")).collect()
    assert [r.lime_t_ha for r in got] == [2.0, 0.0, None, None]


def test_farm_sheet_keeps_farms_of_one_laboratory(spark, tmp_path):
    """Farm a is in both, b has no topsoil sample, c sent nutrient samples only."""
    levels = {"k": "10", "ca": "20", "mg": "10", "h_al": "60", "al": "0"}
    soil = [
        {"sample_id": 1, "lab_batch": "x", "farm_code": "a", "depth_cm": 0, **levels},
        {"sample_id": 1, "lab_batch": "x", "farm_code": "a", "depth_cm": 0, **levels},
        {"sample_id": 2, "lab_batch": "x", "farm_code": "a", "depth_cm": 0, "k": "30"},
        {"sample_id": 3, "lab_batch": "x", "farm_code": "b", "depth_cm": 20, **levels},
    ]
    ideal = {"K": "150", "N": "150", "Ca": "70", "P": "40", "Mg": "30"}
    day = datetime(2020, 1, 1).date()
    nutrients = [
        {"sample_id": i, "farm_code": farm, "sampled_on": day, **values}
        for i, farm, values in [(4, "a", ideal), (5, "a", {}), (6, "c", ideal), (7, "c", ideal), (8, "c", {})]
    ]
    table(spark, SOIL_LAB, soil).write.parquet(f"{tmp_path}/soil_lab.parquet")
    table(spark, NUTRIENT_LAB, nutrients).write.parquet(f"{tmp_path}/nutrient_lab.parquet")
    got = {r.farm_code: tuple(r)[1:] for r in fertility.farm_advice_sheet(spark, str(tmp_path)).collect()}
    assert got["a"] == pytest.approx((2, 1.0, 2 * 782.0, 801.6, 460.0, 2, "Pessimo"))
    assert got["b"] == (0, None, None, None, None, 0, None)
    assert got["c"] == (0, None, None, None, None, 3, "Ideal")


def test_soil_stores_what_is_left_over(spark):
    """Ten millimetres of room; a dry year's end is carried into the next; days are missing."""
    rows = [(2009, 12, 30, 0.0, 4.0), (2009, 12, 31, 0.0, 3.0), (2010, 1, 2, 1.0, 6.0), (2010, 2, 1, 20.0, 5.0), (2011, 1, 1, 0.0, 1.0)]
    days = spark.createDataFrame([("a", *r) for r in rows], "city string, yr int, mo int, da int, rain_mm double, et0_mm double")
    got = [tuple(r)[6:] for r in W.soil_storage(days, 10).orderBy("yr", "mo", "da").collect()]
    assert got == [(6.0, 0.0, 0.0), (3.0, 0.0, 0.0), (0.0, 0.0, 2.0), (10.0, 5.0, 0.0), (9.0, 0.0, 0.0)]


def test_latest_analysis_counts_the_same_day_but_no_later_one(spark):
    analyses = spark.createDataFrame([("a", "2010-01-05", 4.0), ("a", "2010-02-01", 5.0), ("b", "2010-01-01", 6.0)], "farm_code string, d string, ph double")
    analyses = analyses.select("farm_code", analyses.d.cast("date").alias("collected_on"), "ph")
    asked = spark.createDataFrame([("a", d) for d in ("2010-01-04", "2010-01-05", "2010-01-31", "2010-01-31", "2010-02-01")] + [("c", "2010-01-01")], "farm_code string, d string")
    got = S.latest_analysis(asked.select("farm_code", asked.d.cast("date").alias("on")), analyses).collect()
    assert sorted((r.farm_code, str(r.on)[5:], r.ph) for r in got) == [
        ("a", "01-04", None), ("a", "01-05", 4.0), ("a", "01-31", 4.0), ("a", "02-01", 5.0), ("c", "01-01", None)]


def test_design_rainfall_reaches_back_over_the_year_end(spark):
    rows = [(datetime(2009, 12, 31, 23), 2009, 5.0), (datetime(2010, 1, 1, 1), 2010, 4.0), (datetime(2010, 1, 1, 1), 2010, 1.0),
            (datetime(2010, 1, 1, 9), 2010, 0.0), (datetime(2010, 1, 1, 9), 2010, None)]
    df = spark.createDataFrame([(1, *r) for r in rows], "station_id long, obs_time timestamp, yr int, prcp double")
    got = {r.duration_h: r for r in trends.design_rainfall(df, (1, 3)).collect()}
    assert (got[1].years, got[1].hours, got[1].mean_max) == (2, 3, 4.5)
    assert got[3].mean_max == 7.0 and got[3].sd == pytest.approx(8**0.5)  # 5 in 2009, 9 in 2010
    assert got[3].rain_10y == pytest.approx(7 + 1.3046 * 8**0.5)


def test_trends_pair_the_same_month_of_different_years(spark):
    rows = [(2010, 1, 10.0), (2011, 1, 11.0), (2014, 1, 14.0), (2010, 2, 5.0), (2012, 2, 5.0), (2010, 3, 9.0)]
    df = spark.createDataFrame([(1, *r) for r in rows] + [(2, 2010, 1, 1.0)], "station_id long, yr int, mo int, temp double")
    got = {r.station_id: r for r in trends.seasonal_trends(df, ["temp"]).collect()}
    assert (got[1].pairs, got[1].slope, got[1].rising, got[1].falling) == (4, 1.0, 3, 0)
    assert got[1].z == pytest.approx(2 / (3 * 2 * 11 / 18 + 2 * 1 * 9 / 18) ** 0.5)
    assert (got[2].pairs, got[2].slope, got[2].z) == (0, None, None)


def test_repaired_years_fill_from_normals(spark):
    """One hour of the day in January and June; the second year lacks June altogether."""
    rows = [(datetime(2010, 1, 1, 5), 2010, 1, 5, 10.0), (datetime(2010, 1, 1, 5), 2010, 1, 5, 14.0), (datetime(2010, 6, 1, 5), 2010, 6, 5, 2.0),
            (datetime(2011, 1, 9, 5), 2011, 1, 5, 18.0), (datetime(2011, 1, 9, 6), 2011, 1, 6, None)]
    df = spark.createDataFrame([(1, *r) for r in rows], "station_id long, obs_time timestamp, yr int, mo int, hr int, temp double")
    got = {r.yr: tuple(r)[3:] for r in trends.repaired_years(df, ["temp"]).collect()}
    assert got[2010] == (2, 59, pytest.approx((12 + 30 * 15 + 30 * 2) / 61))
    assert got[2011] == (1, 60, pytest.approx((18 + 30 * 15 + 30 * 2) / 61))
