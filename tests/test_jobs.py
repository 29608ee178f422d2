"""Jobs: restartable study runs, the ingest job, the arrival-batch upsert and the classifier."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from agroclima.config import MEASURES
from agroclima.plans import climate, fertility, ingest, reports, soil, study, water
from agroclima.schemas import RADIATION_LOOKUP, WEATHER_OBS
from agroclima.session import scratch_path
from agroclima.sources.delimited import write_delimited
from agroclima.sources.tables import read_weather
from conftest import assert_same


def _fresh(spark, name):
    """A new, unused folder under the session's checkpoint folder."""
    path = scratch_path(spark, name)
    assert not os.path.exists(path)
    return path


def test_climate_study_outputs_and_resume(spark, sf001):
    out = _fresh(spark, "study-climate")
    first = study.run_climate_study(spark, sf001, out)
    assert_same(first["morning_climate"][1], climate.MORNING_CLIMATE_SQL, sf001, ["yr", "city"])
    assert_same(first["full_day_climate"][1], climate.FULL_DAY_CLIMATE_SQL, sf001, ["yr", "city"])
    # Written rows are sorted by year, then city.
    rows = [(r.yr, r.city) for r in first["afternoon_climate"][1].collect()]
    assert rows == sorted(rows)


def test_climate_study_resumes_after_a_stop(spark, sf001, monkeypatch):
    """A run stopped after staging finishes the outputs without recomputing the stage."""
    out = _fresh(spark, "study-partial")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(study, "publish_delimited", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            study.run_climate_study(spark, sf001, out)
    stamp = os.path.getmtime(f"{out}/_staged/region_readings/_SUCCESS")
    result = study.run_climate_study(spark, sf001, out)
    assert os.path.getmtime(f"{out}/_staged/region_readings/_SUCCESS") == stamp
    assert_same(result["water_demand"][1], water.WATER_DEMAND_SQL, sf001, ["city", "yr", "mo"])


def test_finished_run_folder_follows_new_input(spark, tiny, odd):
    out = _fresh(spark, "study-again")
    small = study.run_soil_study(spark, tiny, out)["soil_chemistry"][1].count()
    large = study.run_soil_study(spark, odd, out)["soil_chemistry"][1].count()
    assert small != large
    assert large == soil.soil_chemistry(spark, odd).count()


def test_soil_study(spark, odd):
    out = _fresh(spark, "study-soil")
    res = study.run_soil_study(spark, odd, out)
    assert set(res) == {"soil_chemistry", "nutrient_stocks", "soil_fertility_class"}
    assert_same(res["soil_chemistry"][1], soil.SOIL_CHEMISTRY_SQL, odd, ["sample_id"])


def test_ingest_rerun_leaves_same_tables(spark, odd):
    out = _fresh(spark, "ingest-rerun")
    valid, bad = study.run_weather_ingest(spark, odd, out)
    n_valid, n_bad = valid.count(), bad.count()
    # Valid readings are stored partitioned by year.
    assert any(d.startswith("yr=") for d in os.listdir(f"{out}/tables/table=readings"))
    valid2, bad2 = study.run_weather_ingest(spark, odd, out)
    assert (valid2.count(), bad2.count()) == (n_valid, n_bad)
    # Valid plus quarantined readings are all readings.
    from agroclima.operators.readings import latest_readings
    
    assert n_valid + n_bad == latest_readings(read_weather(spark, odd)).count()
    assert set(r.reason for r in bad2.select("reason").distinct().collect()) <= {
        "hour", "date", "station", "latitude"}


def test_nutrient_columns_any_order_and_case(spark, tmp_path, tiny):
    raw = spark.read.parquet(f"{tiny}/nutrient_lab.parquet")
    shuffled = raw.select("Mg", "sample_id", F.col("P").alias("p"), "farm_code", "K",
                          F.col("N").alias("n"), "Ca", "sampled_on", "expert_class")
    d = tmp_path / "tables"
    shuffled.write.parquet(str(d / "nutrient_lab.parquet"))
    got = fertility.nutrient_ingest(spark, str(d)).orderBy("sample_id").collect()
    want = fertility.nutrient_ingest(spark, tiny).orderBy("sample_id").collect()
    assert got == want
    missing = tmp_path / "missing"
    raw.drop("Mg").write.parquet(str(missing / "nutrient_lab.parquet"))
    with pytest.raises(ValueError, match="Mg"):
        fertility.nutrient_ingest(spark, str(missing))


def test_classifier_quality_and_determinism(spark, sf001):
    from agroclima.operators.classifier import fit_fertility_classifier

    samples = fertility.nutrient_samples(spark, sf001)
    a = fit_fertility_classifier(samples, seed=7)
    assert a.holdout_rows > 100
    assert a.holdout_agreement >= 0.6
    preds = a.predictions
    assert preds.count() == preds.select("sample_id").distinct().count() == samples.count()
    assert {r[0] for r in preds.select("predicted_class").distinct().collect()} <= {
        "Pessimo", "Ruim", "Bom", "Ideal"}
    b = fit_fertility_classifier(samples, seed=7)
    assert sorted(a.predictions.collect()) == sorted(b.predictions.collect())


def test_station_coverage_laws(spark, odd):
    rows = ingest.station_coverage(spark, odd).collect()
    assert rows and all(0 < r.coverage <= 1 and r.outage_hours <= r.hours for r in rows)


def test_command_line_soil_study(spark, odd, tmp_path, capsys):
    from agroclima.__main__ import main

    out = str(tmp_path / "soil-run")
    main(["soil-study", odd, out])
    printed = capsys.readouterr().out
    assert "soil_chemistry" in printed and "soil_fertility_class" in printed
    assert os.path.exists(f"{out}/soil_chemistry/_SUCCESS")


def test_studies_from_exports_equal_those_from_tables(spark, odd):
    paths = {}
    for table, sep in (("weather_obs", ","), ("radiation_lookup", ";"), ("soil_lab", ";"), ("nutrient_lab", ";")):
        paths[table] = _fresh(spark, table)
        df = spark.read.parquet(f"{odd}/{table}.parquet")
        write_delimited(df.select(*reversed(df.columns)), paths[table], sep)
    out = _fresh(spark, "from-exports")
    climates = study.run_climate_study_from_exports(spark, paths["weather_obs"], paths["radiation_lookup"], out)
    assert_same(climates["full_day_climate"][1], climate.FULL_DAY_CLIMATE_SQL, odd, ["yr", "city"])
    assert_same(climates["water_demand"][1], water.WATER_DEMAND_SQL, odd, ["city", "yr", "mo"])
    soils = study.run_soil_study_from_exports(spark, paths["soil_lab"], paths["nutrient_lab"], _fresh(spark, "soils"))
    assert_same(soils["soil_chemistry"][1], soil.SOIL_CHEMISTRY_SQL, odd, ["sample_id"])
    assert_same(soils["soil_fertility_class"][1], fertility.SOIL_FERTILITY_CLASS_SQL, odd, ["sample_id"])
    both = study.samples_from_exports(spark, paths["soil_lab"], paths["nutrient_lab"])
    assert both.count() == soils["soil_chemistry"][1].count() + soils["soil_fertility_class"][1].count()


def test_export_study_parses_the_feed_once_into_a_typed_table(spark):
    """The readings are made up: one measure is endless, one missing, and a city holds a line break."""
    feed, lookup, out = (_fresh(spark, n) for n in ("feed", "lookup", "staged-feed"))
    weather = spark.createDataFrame(
        [
            (1, city, -24.5, 30.0, 2020, 1, 2, 3, *[value] * len(MEASURES), datetime(2020, 1, 2, 3, 4, 5, 678901))
            for city, value in (("Registro", 1.5), ("Registro", None), ("two\nlines", float("-inf")))
        ],
        WEATHER_OBS,
    )
    write_delimited(weather, feed, ",")
    write_delimited(spark.createDataFrame([(-24.0, *[30.0] * 12)], RADIATION_LOOKUP), lookup)
    study.run_climate_study_from_exports(spark, feed, lookup, out)
    staged = spark.read.parquet(f"{out}/_staged/feed").select(*weather.columns)
    assert sorted(map(str, staged.collect())) == sorted(map(str, weather.collect()))


def test_saved_tables_are_summarised_from_their_text(spark):
    """Made-up tables: a quantile lies between two values, and text columns have none."""
    path, empty = _fresh(spark, "saved"), _fresh(spark, "saved-empty")
    rows = spark.createDataFrame([(1, "a"), (2, "NA"), (4, None), (10, "3"), (None, "5")], "n int, city string")
    write_delimited(rows, path)
    write_delimited(rows.limit(0), empty)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in reports.summarise_saved(spark, {"t": path, "e": empty}).collect()}
    assert got == {
        ("t", "n"): (5, 1, 1.0, 1.75, 3.0, 4.25, 5.5, 10.0),
        ("t", "city"): (5, 2, *[None] * 6),
        ("e", "n"): (0, 0, *[None] * 6),
        ("e", "city"): (0, 0, *[None] * 6),
    }
