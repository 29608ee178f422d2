"""Operator edge cases on small literal rows built here (all values made up for the tests)."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from agroclima.config import MG_CORRECTED_FACTORS
from agroclima.functions.numbers import lab_cell_status, parse_lab_number
from agroclima.operators import climate as C
from agroclima.operators import fertility as G
from agroclima.operators import quality as Q
from agroclima.operators import series as T
from agroclima.operators import soil as S
from agroclima.operators import summaries as M
from agroclima.operators import water as W
from agroclima.operators.readings import (
    filter_day_part,
    filter_region,
    latest_readings,
    recode_cities,
)
from agroclima.schemas import WEATHER_OBS
from agroclima.sources.delimited import match_columns


def obs_rows(spark, rows):
    """Feed rows from dicts; unspecified columns are NULL."""
    names = [f.name for f in WEATHER_OBS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], WEATHER_OBS)


def base(**kw):
    row = {"station_id": 1, "city": "Registro", "lat": -24.5, "elvt": 30.0, "yr": 2010,
           "mo": 1, "da": 1, "hr": 0, "received_at": datetime(2010, 1, 1, 1, 0)}
    row.update(kw)
    return row


def test_parse_lab_number(spark):
    df = spark.createDataFrame(
        [(" 1.5 ",), ("1,5",), ("x",), ("NaN",), ("",), ("n/a",), ("<0,02",), ("1e3",),
         ("-0.5",), (None,), (".5",), ("\t7\t",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_lab_number("t")).collect()]
    assert got[0] == 1.5 and got[1] is None and got[2] is None and math.isnan(got[3])
    assert got[4:7] == [None, None, None]
    assert got[7] == 1000.0 and got[8] == -0.5 and got[9] is None
    assert got[10] == 0.5 and got[11] == 7.0
    status = [r[0] for r in df.select(lab_cell_status("t")).collect()]
    assert status == ["number", "unreadable", "unreadable", "nan", "unreadable", "unreadable",
                      "unreadable", "number", "number", "null", "number", "number"]


def test_exchange_indices_example_and_zero_total(spark):
    df = spark.createDataFrame(
        [(1.2, 5.0, 3.0, 65.0, 7.0), (0.0, 0.0, 0.0, 0.0, 1.0)], "k double, ca double, mg double, h_al double, al double"
    )
    rows = S.exchange_indices(df).collect()
    assert rows[0]["SB"] == pytest.approx(9.2)
    assert rows[0]["CTC_efetiva"] == pytest.approx(16.2)
    assert rows[0]["CTC_total"] == pytest.approx(74.2)
    assert rows[0]["V"] == 12.398921832884096
    assert rows[1]["V"] is None


def test_nutrient_stocks_factors(spark):
    df = spark.createDataFrame([(10.0, 10.0, 10.0, None)], "k double, ca double, mg double, x double")
    r = S.nutrient_stocks(df).first()
    assert (r["k"], r["ca"], r["mg"]) == pytest.approx((782.0, 400.8, 460.0))
    assert S.nutrient_stocks(df, MG_CORRECTED_FACTORS).first()["mg"] == pytest.approx(243.0)


def test_region_filter_is_exact_and_recodes(spark):
    import unicodedata

    nfd = unicodedata.normalize("NFD", "Juquiá")
    df = spark.createDataFrame(
        [("Juquiá",), ("Juquia",), ("registro",), (None,), ("Juquiá ",), (nfd,), ("Registro",)],
        "city string",
    )
    got = sorted(r[0] for r in recode_cities(filter_region(df)).collect())
    assert got == ["Juquia", "Registro"]


def test_day_parts(spark):
    df = obs_rows(spark, [base(hr=h) for h in (0, 11, 12, 23, None)])
    morning = sorted(r.hr for r in filter_day_part(df, "morning").collect())
    afternoon = sorted(r.hr for r in filter_day_part(df, "afternoon").collect())
    assert morning == [0, 11] and afternoon == [12, 23]
    parts = C.climate_by_day_part(df).collect()
    counts = {r.day_part: r for r in parts}
    assert set(counts) == {"morning", "afternoon", "day"}


def test_latest_readings_keeps_ties_and_drops_superseded(spark):
    t1, t2 = datetime(2010, 1, 1, 1), datetime(2010, 1, 2, 1)
    rows = [
        base(temp=20.0, received_at=t1),
        base(temp=20.0, received_at=t1),            # identical repeat
        base(temp=21.0, received_at=t2),            # re-send supersedes
        base(hr=1, temp=10.0, received_at=t1),
        base(hr=1, temp=11.0, received_at=t1),      # distinct tie at latest arrival
        base(hr=None, temp=5.0, received_at=t1),
        base(hr=None, temp=6.0, received_at=t2),    # NULL hour matches NULL hour
    ]
    got = sorted((r.hr if r.hr is not None else -1, r.temp) for r in latest_readings(obs_rows(spark, rows)).collect())
    assert got == [(-1, 6.0), (0, 21.0), (1, 10.0), (1, 11.0)]


def test_annual_metrics_nulls_and_nan(spark):
    rows = [base(elvt=99.0, temp=float("nan")), base(hr=1, elvt=100.0, temp=20.0)]
    r = C.annual_metrics(obs_rows(spark, rows)).first()
    assert r.ele_max == 100.0 and r.prcp is None and r.med_temp == 20.0


def test_daily_latitude_truncation_and_radiation(spark):
    daily = spark.createDataFrame(
        [("A", 2010, 1, 1, 24.9), ("A", 2010, 1, 2, 30.5), ("A", 2010, 13, 1, 24.0), ("A", 2010, 2, 1, None)],
        "city string, yr int, mo int, da int, latitude double",
    )
    lookup = spark.createDataFrame(
        [(24.0, *[float(m) for m in range(1, 13)])],
        "latitude double, " + ", ".join(f"{m} double" for m in W.MONTH_COLUMNS),
    )
    got = {(r.mo, r.da): (r.latitude, r.Ra) for r in W.attach_radiation(daily, lookup).collect()}
    assert got[(1, 1)] == (24, 1.0)
    assert got[(1, 2)] == (30, None)
    assert got[(13, 1)] == (24, 0.0)
    assert got[(2, 1)] == (None, None)


def test_et0_formula_and_missing(spark):
    days = spark.createDataFrame(
        [("A", 2010, 1, 1, 22.22, 29.0, 20.0, 10.0), ("A", 2010, 1, 2, 22.0, 19.0, 20.0, 10.0),
         ("A", 2010, 1, 3, None, 29.0, 20.0, 10.0)],
        "city string, yr int, mo int, da int, med_temp double, tmax double, tmin double, Ra double",
    )
    zero = {r.da: r.ET0 for r in W.daily_et0(days).collect()}
    assert zero[1] == pytest.approx(3.078, abs=1e-3) and zero[2] == 0.0 and zero[3] == 0.0
    monthly = W.monthly_et0(W.daily_et0(days)).first().ET0_MES
    assert monthly == pytest.approx(zero[1] / 3)
    skipped = W.monthly_et0(W.daily_et0(days, None)).first().ET0_MES
    assert skipped == pytest.approx(zero[1])
    stages = W.crop_demand(spark.createDataFrame([(2.0,)], "ET0_MES double")).first()
    assert [stages[c] for c in ("1_6", "7_13", "14_16", "17_20", "21_24", "25_27")] == pytest.approx(
        [1.62, 2.44, 2.46, 1.78, 1.88, 1.08]
    )


def _score(spark, col, values):
    df = spark.createDataFrame([(v,) for v in values], f"{col} double")
    band = next(b for b in G.NUTRIENT_BANDS if b.nutrient == col)
    from agroclima.functions.scoring import band_score

    return [r[0] for r in df.select(band_score(col, band.edges)).collect()]


def test_band_edges(spark):
    assert _score(spark, "K", [None, float("nan"), -0.5, 0.0, 60.9, 61.0, 121.0, 181.0, 241.0]) == [
        0.0, 0.0, 0.0, 0.25, 0.25, 0.5, 1.0, 0.5, 0.25]
    assert _score(spark, "Mg", [12.5, 12.6, 25.0, 41.0, 56.0]) == [0.25, 0.5, 1.0, 0.5, 0.25]


def test_fertility_examples(spark):
    df = spark.createDataFrame(
        [(150.0, 150.0, 70.0, 35.0, 30.0), (150.0, 100.0, 70.0, 20.0, 5.0),
         (0.0, 0.0, 0.0, 0.0, 0.0), (None, None, None, None, None)],
        "K double, N double, Ca double, P double, Mg double",
    )
    got = [(r.mean_value, r["class"]) for r in G.grade_samples(df).collect()]
    assert got == [(1.0, "Ideal"), (0.75, "Bom"), (0.25, "Pessimo"), (0.0, "Pessimo")]


def test_fertility_error_class(spark):
    from agroclima.functions.scoring import fertility_class

    df = spark.createDataFrame([(None,), (-0.1,), (1.1,)], "s double")
    assert [r[0] for r in df.select(fertility_class("s")).collect()] == ["Erro"] * 3


def test_all_score_combinations(spark):
    """All 4^5 score combinations: class counts and the boundary cases."""
    # Per nutrient, four levels scoring 0.25, 0.5, 1 and 0 (a negative level).
    levels = {"K": [30.0, 90.0, 150.0, -1.0], "N": [30.0, 90.0, 150.0, -1.0],
              "Ca": [10.0, 40.0, 70.0, -1.0], "P": [5.0, 20.0, 35.0, -1.0],
              "Mg": [5.0, 15.0, 30.0, -1.0]}
    combos = list(itertools.product(*[levels[k] for k in ("K", "N", "Ca", "P", "Mg")]))
    df = spark.createDataFrame(combos, "K double, N double, Ca double, P double, Mg double")
    counts = {r["class"]: r["count"] for r in G.grade_samples(df).groupBy("class").count().collect()}
    assert counts == {"Pessimo": 179, "Ruim": 495, "Bom": 301, "Ideal": 49}


def test_score_nutrients_missing_column(spark):
    df = spark.createDataFrame([(1.0,)], "K double")
    with pytest.raises(ValueError, match="missing"):
        G.score_nutrients(df)


def test_match_columns_any_order_and_case():
    assert match_columns(["mg", "p", "N", "CA", "k"], ("N", "P", "K", "Ca", "Mg")) == {
        "N": "N", "P": "p", "K": "k", "Ca": "CA", "Mg": "mg"}
    with pytest.raises(ValueError, match="Mg"):
        match_columns(["N", "P", "K", "Ca"], ("N", "P", "K", "Ca", "Mg"))


def test_exact_summary_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    r = M.five_number_summary(df, ["x"]).first()
    assert (r["min"], r.q1, r.median, r.mean, r.q3, r["max"], r.missing) == (
        1.0, 1.75, 3.0, 4.25, 5.5, 10.0, 1)


def test_exact_summary_all_missing(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    r = M.five_number_summary(df, ["x"]).first()
    assert r.q1 is None and r["min"] is None and r.missing == 2


def test_exact_summary_large_column_uses_sketch_bracket(spark):
    """In a large column the quartiles still equal the exact order statistics."""
    rng = random.Random(3)
    n = 120_001
    values = [rng.randint(0, 40_000) / 7.0 for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(8)
    r = M.five_number_summary(df, ["x"]).first()
    s = sorted(values)

    def q(p):
        h = (n - 1) * p
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        return s[lo] + (h - lo) * (s[hi] - s[lo])

    assert (r.q1, r.median, r.q3) == pytest.approx((q(0.25), q(0.5), q(0.75)), rel=1e-12)


def test_category_summary(spark):
    df = spark.createDataFrame([(c,) for c in "aaabbbcccddeefgh"], "city string")
    got = {r.city: r.rows for r in M.category_summary(df, "city", top=3).collect()}
    assert got == {"a": 3, "b": 3, "c": 3, "(Other)": 7}


def test_dry_spell(spark):
    rows = [("A", 2010, 1, d, 0.0) for d in (1, 2, 3)] + [("A", 2010, 1, 4, 1.0)] + [
        ("A", 2010, 1, d, 0.0) for d in (6, 7, 8)] + [("B", 2010, 1, 1, None)]
    df = spark.createDataFrame(rows, "city string, yr int, mo int, da int, prcp_dia double")
    got = {r.city: (r.longest_days, str(r.spell_start)) for r in T.longest_dry_spell(df).collect()}
    assert got == {"A": (3, "2010-01-01"), "B": (0, "None")}


def test_outage_runs_cross_bucket_boundary(spark):
    boundary = T.BUCKET_SECONDS * 41
    hours = [boundary - 2 * 3600, boundary - 3600, boundary, boundary + 3600, boundary + 5 * 3600]
    df = spark.createDataFrame([(7, h) for h in hours], "station_id long, s long").select(
        "station_id", F.timestamp_seconds("s").alias("obs_time"))
    runs = sorted((r.hours, r.run_start) for r in T.outage_runs(df).collect())
    assert [h for h, _ in runs] == [1, 4]


def test_gap_fill_across_bucket_boundary(spark):
    b = T.BUCKET_SECONDS * 40
    rows = [(1, b - 3600, 10.0), (1, b, None), (1, b + 3600, 14.0),
            (1, b + 7200, None), (1, b + 4 * 3600 + 3600 * 3, 20.0), (1, b + 36000, float("nan"))]
    df = spark.createDataFrame(rows, "station_id long, s long, temp double").select(
        "station_id", F.timestamp_seconds("s").alias("obs_time"), "temp")
    out = sorted(T.fill_short_gaps(df).collect(), key=lambda r: r.obs_time)
    vals = [(r.temp_filled, r.filled) for r in out]
    assert vals[0] == (10.0, False)
    assert vals[1] == (12.0, True)
    assert vals[2] == (14.0, False)
    assert vals[3] == (None, False)   # next present reading is more than 3 hours away
    assert vals[5] == (None, False)


def test_approx_quantiles_two_level_merge(spark):
    """Sketches merged from many partitions stay within 1 % of the exact rank."""
    values = [float((i * 7919) % 10_007) for i in range(20_000)]
    df = spark.createDataFrame([(v, None) for v in values], "x double, empty double").repartition(16)
    rows = {r.column_name: r for r in M.approx_quantiles(df, ["x", "empty"], fan_in=4).collect()}
    assert rows["empty"].present == 0 and rows["empty"].q == [None, None, None]
    s = sorted(values)
    for p, x in zip((0.25, 0.5, 0.75), rows["x"].q):
        rank = s.index(x) + 1
        assert abs(rank - math.ceil(p * len(s))) <= 0.01 * len(s)
    assert rows["x"].present == len(values)


def test_exact_summary_falls_back_when_a_bracket_misses(spark, monkeypatch):
    """With a zero margin the sketch brackets can miss; the exact check widens them."""
    monkeypatch.setattr(M, "BRACKET_MARGINS", (0.0,))
    rng = random.Random(5)
    n = 101_001
    values = [float(rng.randint(0, 999)) + rng.random() for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(8)
    r = M.five_number_summary(df, ["x"]).first()
    s = sorted(values)

    def q(p):
        h = (n - 1) * p
        lo = math.floor(h)
        return s[lo] + (h - lo) * (s[min(lo + 1, n - 1)] - s[lo])

    assert (r.q1, r.median, r.q3) == pytest.approx((q(0.25), q(0.5), q(0.75)), rel=1e-12)


def test_exact_summary_of_an_empty_table_keeps_its_columns(spark):
    df = spark.createDataFrame([], "x double, y double")
    rows = M.exact_summary(df, ["x", "y"]).collect()
    assert {r.column_name for r in rows} == {"x", "y"}
    assert all(r["min"] is None and r.q0 is None and r.missing == 0 for r in rows)


def test_approx_quantiles_count_nothing_as_zero(spark):
    df = spark.createDataFrame([], "x double")
    assert M.approx_quantiles(df, ["x"], (0.5,)).first().present == 0


def test_stage_deficit_by_hand(spark):
    """Ten days of 2 mm rain and 3 mm evapotranspiration; a month without rain values."""
    days = spark.createDataFrame(
        [("A", 2011, 1, 2.0, 3.0)] * 10 + [("A", 2011, 2, None, 3.0)],
        "city string, yr int, mo int, prcp_dia double, ET0 double",
    )
    first, second = W.stage_deficit(days).orderBy("mo").collect()
    assert first.days == 10 and first["1_6"] == pytest.approx(20 - 24.3)
    assert first["25_27"] == pytest.approx(3.8)
    assert second.rain_mm is None and second["1_6"] is None


def test_repeated_station_hours_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    """Each hour holds two copies of one row and a correction; rows without an hour don't count."""
    monkeypatch.setattr(Q, "ROWS_A_TASK", 10)
    at = datetime(2020, 1, 1)
    rows = [(s, 2020, 1, 1, h, t, at) for s in range(10) for h in (0, 1, 2, 3, None) for t in (1.0, 1.0, None)]
    once = [(10, 2020, 1, 1, 0, 1.0, at)]
    obs = spark.createDataFrame(
        rows + once, "station_id long, yr int, mo int, da int, hr int, temp double, received_at timestamp"
    )
    got = Q.duplicate_station_hours(obs)
    assert got.rdd.getNumPartitions() == 16
    assert sorted((r.station_id, r.hr, r.copies, r.versions) for r in got.collect()) == [
        (s, h, 3, 2) for s in range(10) for h in range(4)
    ]
