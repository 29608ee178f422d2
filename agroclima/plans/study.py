"""Restartable study runs: the climate study, the soil study and the feed ingest.

Each run reads its inputs once. The climate and soil studies stage the shared
intermediate (region readings, typed lab samples) as a Parquet table in the run folder
and compute every output from it, so the large scan and the de-duplication shuffle
happen once; the ingest writes its two tables in one partitioned write. Every step writes through Spark's
committer and is then recorded in the run folder's log. Running again with the same run
folder and inputs after a stop resumes where the run stopped; after a finished run, or with
changed inputs, it computes everything anew and replaces the earlier output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.config import DEFAULT_REGION, SOIL_MEASURES, Region
from agroclima.operators import climate as C
from agroclima.operators import fertility as G
from agroclima.operators import quality as Q
from agroclima.operators import soil as S
from agroclima.operators import water as W
from agroclima.operators.readings import latest_readings, region_readings
from agroclima.plans.climate import ANNUAL_COLUMNS
from agroclima.plans.fertility import INGEST_COLUMNS
from agroclima.plans.soil import INDEX_COLUMNS
from agroclima.plans.water import STAGE_COLUMNS
from agroclima.schemas import NUTRIENT_LAB, RADIATION_LOOKUP, SOIL_LAB, WEATHER_OBS
from agroclima.session import RunLog, input_fingerprint, scratch_path
from agroclima.sources.delimited import read_export
from agroclima.sources.published import publish_delimited, publish_parquet
from agroclima.sources.tables import (
    read_nutrients,
    read_radiation,
    read_registry,
    read_soil,
    read_weather,
)

OBS_COLUMNS = tuple(f.name for f in WEATHER_OBS.fields)


def _summary(spark: SparkSession, outputs: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per written table: its name, folder and row count."""
    rows = [(name, path, df.count()) for name, (path, df) in outputs.items()]
    return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


def run_climate_study(
    spark: SparkSession, data_dir: str, out_dir: str, region: Region = DEFAULT_REGION
) -> dict[str, tuple[str, DataFrame]]:
    """Write the morning, afternoon and whole-day annual tables and the water demand.

    The feed is read once into staged region readings (partitioned by year); the three
    annual tables come from one grouping-sets aggregate over them. Outputs are
    ';'-separated text with header, sorted by their keys.
    """
    inputs = input_fingerprint(spark, f"{data_dir}/weather_obs.parquet", f"{data_dir}/radiation_lookup.parquet")
    weather, lookup = read_weather(spark, data_dir), read_radiation(spark, data_dir)
    return _climate_tables(spark, weather, lookup, inputs, out_dir, region)


def run_climate_study_from_exports(
    spark: SparkSession, weather: str, radiation: str, out_dir: str, region: Region = DEFAULT_REGION
) -> dict[str, tuple[str, DataFrame]]:
    """The climate study on text exports: the feed (',') and the radiation lookup (';').

    The feed's text is parsed once, into a staged typed table.
    """
    return _climate_tables(
        spark,
        read_export(spark, weather, WEATHER_OBS, ","),
        read_export(spark, radiation, RADIATION_LOOKUP),
        input_fingerprint(spark, weather, radiation),
        out_dir,
        region,
        stage_feed=True,
    )


def _climate_tables(
    spark: SparkSession,
    weather: DataFrame,
    lookup: DataFrame,
    inputs: str,
    out_dir: str,
    region: Region,
    stage_feed: bool = False,
) -> dict[str, tuple[str, DataFrame]]:
    log = RunLog(spark, out_dir, f"{inputs} {region}")
    if stage_feed:
        weather = publish_parquet(spark, weather, f"{out_dir}/_staged/feed", log=log)
    staged = publish_parquet(
        spark,
        region_readings(weather, region),
        f"{out_dir}/_staged/region_readings",
        partition_by=("yr",),
        log=log,
    )
    by_part = publish_parquet(
        spark, C.climate_by_day_part(staged), f"{out_dir}/_staged/annual_by_part", log=log
    )
    outputs = {}
    for name, part in (
        ("morning_climate", "morning"),
        ("afternoon_climate", "afternoon"),
        ("full_day_climate", "day"),
    ):
        table = by_part.filter(F.col("day_part") == F.lit(part)).select(*ANNUAL_COLUMNS)
        path = f"{out_dir}/{name}"
        outputs[name] = (path, publish_delimited(spark, table, path, ("yr", "city"), log=log))
    days = W.daily_et0(W.attach_radiation(C.daily_weather(staged), lookup))
    demand = W.crop_demand(W.monthly_et0(days)).select("city", "yr", "mo", "ET0_MES", *STAGE_COLUMNS)
    path = f"{out_dir}/water_demand"
    outputs["water_demand"] = (
        path, publish_delimited(spark, demand, path, ("city", "yr", "mo"), log=log)
    )
    log.finish()
    return outputs


def climate_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the climate study into a new run folder; one row per written table."""
    out_dir = scratch_path(spark, "climate-study")
    return _summary(spark, run_climate_study(spark, data_dir, out_dir))


def run_soil_study(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, tuple[str, DataFrame]]:
    """Write the soil chemistry, nutrient stock and fertility class tables.

    Each lab export is read once and typed into a staged table; the outputs are
    ';'-separated text with header, written in parallel without a global sort.
    """
    inputs = input_fingerprint(spark, f"{data_dir}/soil_lab.parquet", f"{data_dir}/nutrient_lab.parquet")
    return _soil_tables(spark, read_soil(spark, data_dir), read_nutrients(spark, data_dir), inputs, out_dir)


def run_soil_study_from_exports(
    spark: SparkSession, soil: str, nutrients: str, out_dir: str
) -> dict[str, tuple[str, DataFrame]]:
    """The soil study on the two laboratories' ';'-separated text exports."""
    return _soil_tables(
        spark,
        read_export(spark, soil, SOIL_LAB),
        read_export(spark, nutrients, NUTRIENT_LAB),
        input_fingerprint(spark, soil, nutrients),
        out_dir,
    )


def _soil_tables(
    spark: SparkSession, soil_lab: DataFrame, nutrient_lab: DataFrame, inputs: str, out_dir: str
) -> dict[str, tuple[str, DataFrame]]:
    log = RunLog(spark, out_dir, inputs)
    soil = publish_parquet(spark, S.soil_ingest(soil_lab), f"{out_dir}/_staged/soil", log=log)
    nutrients = publish_parquet(spark, S.nutrient_ingest(nutrient_lab), f"{out_dir}/_staged/nutrients", log=log)
    chemistry = S.exchange_indices(soil).select("sample_id", *SOIL_MEASURES, *INDEX_COLUMNS)
    stocks = S.nutrient_stocks(soil).select("sample_id", "k", "ca", "mg")
    graded = G.grade_samples(nutrients).select(*INGEST_COLUMNS, "class")
    outputs = {}
    for name, df in (
        ("soil_chemistry", chemistry),
        ("nutrient_stocks", stocks),
        ("soil_fertility_class", graded),
    ):
        path = f"{out_dir}/{name}"
        outputs[name] = (path, publish_delimited(spark, df, path, log=log))
    log.finish()
    return outputs


def soil_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the soil study into a new run folder; one row per written table."""
    out_dir = scratch_path(spark, "soil-study")
    return _summary(spark, run_soil_study(spark, data_dir, out_dir))


def climate_by_day_part_from_exports(spark: SparkSession, weather: str, radiation: str) -> DataFrame:
    """Run the climate study on text exports; its three annual tables as one."""
    out_dir = scratch_path(spark, "climate-exports")
    tables = run_climate_study_from_exports(spark, weather, radiation, out_dir)
    parts = {"morning": "morning_climate", "afternoon": "afternoon_climate", "day": "full_day_climate"}
    return reduce(
        DataFrame.unionByName,
        [tables[t][1].select(F.lit(part).alias("day_part"), *ANNUAL_COLUMNS) for part, t in parts.items()],
    )


def samples_from_exports(spark: SparkSession, soil: str, nutrients: str) -> DataFrame:
    """Run the soil study on text exports; one row per export and sample."""
    tables = run_soil_study_from_exports(spark, soil, nutrients, scratch_path(spark, "soil-exports"))
    stocks = tables["nutrient_stocks"][1].select(
        "sample_id", *[F.col(c.lower()).alias(f"{c}_kg_ha") for c in ("K", "Ca", "Mg")]
    )
    indices = tables["soil_chemistry"][1].select("sample_id", "SB", "CTC_efetiva", "CTC_total", "V")
    graded = tables["soil_fertility_class"][1].select(F.lit("nutrient").alias("export"), "sample_id", "class")
    soil_rows = indices.join(stocks, "sample_id").withColumn("export", F.lit("soil"))
    return soil_rows.unionByName(graded, allowMissingColumns=True).select(
        "export", *[c for c in soil_rows.columns if c != "export"], "class"
    )


def run_weather_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid readings and quarantined readings in one pass over the feed.

    Readings are validated once and written by a single job, partitioned by table and
    year: ``<out_dir>/tables/table=readings/yr=...`` holds the valid readings with their
    observation time, ``table=quarantine`` the rejected ones with their reason. One write
    means the feed is de-duplicated and stored once, and valid plus quarantined rows
    always equal all readings. A rerun overwrites both with the same rows. Returns both
    tables as written.
    """
    inputs = input_fingerprint(spark, f"{data_dir}/weather_obs.parquet", f"{data_dir}/station_registry.parquet")
    log = RunLog(spark, out_dir, inputs)
    validated = Q.with_validation(
        latest_readings(read_weather(spark, data_dir)), read_registry(spark, data_dir)
    )
    tagged = validated.select(
        *OBS_COLUMNS,
        "obs_time",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("readings"))
        .otherwise(F.lit("quarantine"))
        .alias("table"),
    )
    written = publish_parquet(
        spark, tagged, f"{out_dir}/tables", partition_by=("table", "yr"), log=log
    )
    log.finish()
    valid = written.filter(F.col("table") == F.lit("readings")).select(*OBS_COLUMNS, "obs_time")
    quarantine = written.filter(F.col("table") == F.lit("quarantine")).select(
        *OBS_COLUMNS, "reason"
    )
    return valid, quarantine
