"""Fertility grading queries over the nutrient export.

Grading is row-local CASE arithmetic after the de-duplication exchange on
``sample_id``; counts and farm summaries add one small partial/final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.config import FERTILITY_CLASSES, NUTRIENT_BANDS, NUTRIENTS
from agroclima.functions.numbers import present
from agroclima.operators import fertility as G
from agroclima.operators.classifier import fit_fertility_classifier
from agroclima.operators import soil as S
from agroclima.plans.soil import SOIL_INGEST_CTE, parse_sql, soil_samples
from agroclima.plans.sql_fragments import nn
from agroclima.session import scratch_path
from agroclima.sources.published import publish_delimited
from agroclima.sources.tables import read_nutrients

INGEST_COLUMNS = ("sample_id", "farm_code", "sampled_on", *NUTRIENTS, "expert_class")
SCORE_COLUMNS = tuple(f"{b.nutrient}_value" for b in NUTRIENT_BANDS)


def nutrient_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.nutrient_ingest(read_nutrients(spark, data_dir))


def nutrient_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nutrient levels, one row per sample."""
    return nutrient_samples(spark, data_dir)


NUTRIENT_INGEST_CTE = (
    "nut AS (SELECT sample_id, farm_code, sampled_on, "
    + ", ".join(f'{parse_sql(c)} AS "{c}"' for c in NUTRIENTS)
    + ", expert_class FROM (SELECT DISTINCT * FROM nutrient_lab))"
)

NUTRIENT_INGEST_SQL = f"WITH {NUTRIENT_INGEST_CTE} SELECT * FROM nut"


def graded_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.grade_samples(nutrient_samples(spark, data_dir))


def fertility_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_samples(spark, data_dir).select(*INGEST_COLUMNS, "class")


def soil_fertility_class(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each nutrient sample with its fertility class, written as ';'-separated text with
    header (unsorted, in parallel) and served from it."""
    path = out_dir or scratch_path(spark, "soil_fertility_class")
    return publish_delimited(spark, fertility_class_table(spark, data_dir), path)


def nutrient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five band scores and the weighted score of each sample."""
    return graded_samples(spark, data_dir).select("sample_id", *SCORE_COLUMNS, "mean_value")


def _band_sql(b) -> str:
    x = f'"{b.nutrient}"'
    e = b.edges
    return (
        f"(CASE WHEN {x} IS NULL OR isnan({x}) OR {x} < 0 THEN 0.0 "
        f"WHEN {x} < {e[0]} THEN 0.25 WHEN {x} < {e[1]} THEN 0.5 WHEN {x} < {e[2]} THEN 1.0 "
        f"WHEN {x} < {e[3]} THEN 0.5 ELSE 0.25 END)::DOUBLE"
    )


_SCORES_CTE = (
    f"{NUTRIENT_INGEST_CTE}, scored AS (SELECT *, "
    + ", ".join(f"{_band_sql(b)} AS {b.nutrient}_value" for b in NUTRIENT_BANDS)
    + " FROM nut), graded AS (SELECT *, ("
    + " + ".join(f"{b.nutrient}_value * {b.weight}.0" for b in NUTRIENT_BANDS)
    + f") / {float(sum(b.weight for b in NUTRIENT_BANDS))} AS mean_value FROM scored),"
    + " classed AS (SELECT *, CASE "
    + " ".join(
        f"WHEN mean_value {'>=' if i == 0 else '>'} {lo} AND mean_value <= {hi} THEN '{label}'"
        for i, ((hi, label), lo) in enumerate(
            zip(FERTILITY_CLASSES, [0.0] + [c[0] for c in FERTILITY_CLASSES[:-1]])
        )
    )
    + " ELSE 'Erro' END AS class FROM graded)"
)

SOIL_FERTILITY_CLASS_SQL = (
    f"WITH {_SCORES_CTE} SELECT sample_id, farm_code, sampled_on, "
    + ", ".join(f'"{c}"' for c in NUTRIENTS)
    + ", expert_class, class FROM classed"
)

NUTRIENT_SCORES_SQL = (
    f"WITH {_SCORES_CTE} SELECT sample_id, "
    + ", ".join(SCORE_COLUMNS)
    + ", mean_value FROM classed"
)


def fertility_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of samples in each fertility class that occurs."""
    return fertility_class_table(spark, data_dir).groupBy("class").agg(
        F.count(F.lit(1)).alias("samples")
    )


FERTILITY_CLASS_COUNTS_SQL = (
    f"WITH {_SCORES_CTE} SELECT class, count(*) AS samples FROM classed GROUP BY class"
)


def farm_fertility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm: graded samples, mean weighted score and samples per class."""
    graded = graded_samples(spark, data_dir)
    per_class = [
        F.count_if(F.col("class") == F.lit(label)).alias(label.lower())
        for _, label in FERTILITY_CLASSES
    ]
    return graded.groupBy("farm_code").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("mean_value").alias("mean_score"),
        *per_class,
    )


FARM_FERTILITY_SUMMARY_SQL = (
    f"WITH {_SCORES_CTE} SELECT farm_code, count(DISTINCT sample_id) AS samples, "
    "avg(mean_value) AS mean_score, "
    + ", ".join(
        f"count(*) FILTER (WHERE class = '{label}') AS {label.lower()}"
        for _, label in FERTILITY_CLASSES
    )
    + " FROM classed GROUP BY farm_code"
)


def farm_advice_sheet(spark: SparkSession, data_dir: str, target_saturation: float = 50.0) -> DataFrame:
    """One sheet per farm: lime need and nutrient stocks of the topsoil, usual fertility class.

    Farms known to one laboratory only are kept. Of equally common classes the poorest counts.
    """
    soil = S.lime_need(S.exchange_indices(soil_samples(spark, data_dir)), target_saturation)
    topsoil = F.col("depth_cm") == 0
    soil_farms = S.nutrient_stocks(soil).groupBy("farm_code").agg(
        F.count_if(topsoil).alias("soil_samples"),
        F.avg(F.when(topsoil, F.col("lime_t_ha"))).alias("lime_t_ha"),
        *[F.avg(F.when(topsoil, present(c))).alias(f"{c}_kg_ha") for c in ("k", "ca", "mg")],
    )
    graded = graded_samples(spark, data_dir)
    labels = [label for _, label in FERTILITY_CLASSES]
    common = F.greatest(
        *[
            F.struct(F.count_if(F.col("class") == label).alias("n"), F.lit(-i).alias("rank"), F.lit(label).alias("class"))
            for i, label in enumerate(labels)
        ]
    )
    graded_farms = graded.groupBy("farm_code").agg(
        F.count(F.lit(1)).alias("nutrient_samples"), common.getField("class").alias("usual_class")
    )
    return soil_farms.join(graded_farms, "farm_code", "full").select(
        "farm_code",
        F.coalesce("soil_samples", F.lit(0)).alias("soil_samples"),
        "lime_t_ha",
        "k_kg_ha",
        "ca_kg_ha",
        "mg_kg_ha",
        F.coalesce("nutrient_samples", F.lit(0)).alias("nutrient_samples"),
        "usual_class",
    )


FARM_ADVICE_SHEET_SQL = f"""
WITH {SOIL_INGEST_CTE}, {_SCORES_CTE},
top AS (SELECT farm_code, k, ca, mg, ca + mg + k + h_al AS cec,
          100.0 * ((k + ca + mg) / NULLIF(ca + mg + k + h_al, 0)) AS v FROM soil WHERE depth_cm = 0),
lime AS (SELECT *, CASE WHEN isnan(cec) OR isnan(v) THEN NULL WHEN v > 50 THEN 0.0
           ELSE cec * (50 - v) / 1000 END AS lime FROM top),
soils AS (SELECT farm_code, count(*) AS n, avg(lime) AS lime, avg({nn('k / 10 * 391.0 * 2')}) AS k,
            avg({nn('ca / 10 * 200.4 * 2')}) AS ca, avg({nn('mg / 10 * 230.0 * 2')}) AS mg
          FROM lime GROUP BY farm_code),
votes AS (SELECT farm_code, class, count(*) AS n,
            list_position(['Pessimo', 'Ruim', 'Bom', 'Ideal'], class) AS place FROM classed GROUP BY ALL),
usual AS (SELECT farm_code, CAST(sum(n) AS BIGINT) AS n, first(class ORDER BY n DESC, place) AS class
          FROM votes GROUP BY farm_code),
farms AS (SELECT farm_code FROM soil_lab UNION SELECT farm_code FROM nutrient_lab)
SELECT farm_code, coalesce(s.n, 0) AS soil_samples, s.lime AS lime_t_ha, s.k AS k_kg_ha, s.ca AS ca_kg_ha,
  s.mg AS mg_kg_ha, coalesce(u.n, 0) AS nutrient_samples, u.class AS usual_class
FROM farms LEFT JOIN soils s USING (farm_code) LEFT JOIN usual u USING (farm_code)"""


def grades_with_soil_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each nutrient sample's grade beside its farm's latest earlier topsoil analysis, to see
    whether acidity and base saturation explain the agronomist's grades."""
    topsoil = soil_samples(spark, data_dir).filter((F.col("depth_cm") == 0) & F.col("collected_on").isNotNull())
    analyses = S.exchange_indices(topsoil).groupBy("farm_code", "collected_on").agg(
        F.count(F.lit(1)).alias("soil_samples"),
        F.avg(present("ph_cacl2")).alias("mean_ph"),
        F.avg(present("al")).alias("mean_al"),
        F.avg(present("V")).alias("mean_v"),
    )
    asked = read_nutrients(spark, data_dir).select("farm_code", F.col("sampled_on").alias("on"))
    latest = S.latest_analysis(asked, analyses).withColumnRenamed("on", "sampled_on")
    return fertility_class_table(spark, data_dir).join(latest, ["farm_code", "sampled_on"], "left").select(
        "sample_id",
        "farm_code",
        "sampled_on",
        "class",
        "expert_class",
        "collected_on",
        F.coalesce("soil_samples", F.lit(0)).alias("soil_samples"),
        "mean_ph",
        "mean_al",
        "mean_v",
    )


GRADES_WITH_SOIL_CHEMISTRY_SQL = f"""
WITH {SOIL_INGEST_CTE}, {_SCORES_CTE},
top AS (SELECT *, 100.0 * ((k + ca + mg) / NULLIF(ca + mg + k + h_al, 0)) AS v
        FROM soil WHERE depth_cm = 0 AND collected_on IS NOT NULL),
dated AS (SELECT sample_id, farm_code, sampled_on, class, expert_class,
  (SELECT max(collected_on) FROM top t WHERE t.farm_code = c.farm_code AND t.collected_on <= c.sampled_on) AS collected_on
  FROM classed c)
SELECT d.sample_id, d.farm_code, d.sampled_on, d.class, d.expert_class, d.collected_on, count(t.sample_id) AS soil_samples,
  avg({nn('t.ph_cacl2')}) AS mean_ph, avg({nn('t.al')}) AS mean_al, avg({nn('t.v')}) AS mean_v
FROM dated d LEFT JOIN top t ON t.farm_code = d.farm_code AND t.collected_on = d.collected_on
GROUP BY ALL"""


def fertility_classifier(
    spark: SparkSession, data_dir: str, seed: int = 7, out_dir: str | None = None
) -> DataFrame:
    """The agronomist's grade learned from the five nutrient levels, for every sample.

    A fifth of the labelled samples is held out before training. The predictions and a
    one-row report of the held-out agreement (``holdout_samples``, ``agreement``) are
    written under ``out_dir`` (a new folder under the checkpoint root by default); the
    predictions are served from what was written.
    """
    fitted = fit_fertility_classifier(nutrient_samples(spark, data_dir), seed)
    path = out_dir or scratch_path(spark, "fertility-classifier")
    report = spark.createDataFrame(
        [(fitted.holdout_rows, fitted.holdout_agreement)],
        "holdout_samples bigint, agreement double",
    )
    publish_delimited(spark, report, f"{path}/holdout_agreement")
    return publish_delimited(spark, fitted.predictions, f"{path}/predictions")
