"""Soil chemistry queries over the lab export.

Plan shape: one scan, one exchange on ``sample_id`` to drop repeated export rows, then
row-local arithmetic. Farm and depth summaries add one small partial/final aggregate;
a few farms hold most samples, which the map-side partial aggregate absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.config import MG_CORRECTED_FACTORS, NUTRIENTS, SOIL_MEASURES, STUDY_FACTORS
from agroclima.functions.numbers import lab_cell_status, present
from agroclima.operators import soil as S
from agroclima.operators.summaries import five_number_summary, preview
from agroclima.plans.sql_fragments import nn
from agroclima.session import scratch_path
from agroclima.sources.published import publish_delimited, publish_parquet
from agroclima.sources.tables import read_nutrients, read_soil

INDEX_COLUMNS = ("SB", "CTC_efetiva", "CTC_total", "V")


def soil_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.soil_ingest(read_soil(spark, data_dir))


def soil_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed soil chemistry, one row per sample, written as a Parquet table to
    ``out_dir`` (a new folder under the checkpoint root by default) and served from it."""
    path = out_dir or scratch_path(spark, "soil_ingest")
    return publish_parquet(spark, soil_samples(spark, data_dir), path)


def parse_sql(x: str) -> str:
    """Reference form of the lab-text parser."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN CAST({t} AS DOUBLE) ELSE NULL END)"
    )


SOIL_INGEST_CTE = (
    "soil AS (SELECT sample_id, lab_batch, farm_code, depth_cm, collected_on, "
    + ", ".join(f"{parse_sql(c)} AS {c}" for c in SOIL_MEASURES)
    + " FROM (SELECT DISTINCT * FROM soil_lab))"
)

SOIL_INGEST_SQL = f"WITH {SOIL_INGEST_CTE} SELECT * FROM soil"


def _chemistry(samples: DataFrame) -> DataFrame:
    return S.exchange_indices(samples)


def soil_chemistry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chemistry(soil_samples(spark, data_dir)).select(
        "sample_id", *SOIL_MEASURES, *INDEX_COLUMNS
    )


def soil_chemistry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Soil samples with sum of bases, effective and total CEC and base saturation,
    written as ';'-separated text with header and served from it. Rows are not sorted:
    the table grows with the samples, and a global sort would add a range shuffle."""
    path = out_dir or scratch_path(spark, "soil_chemistry")
    return publish_delimited(spark, soil_chemistry_table(spark, data_dir), path)


SOIL_CHEMISTRY_SELECT = """
SELECT sample_id, mo, ph_cacl2, k, ca, mg, h_al, al, s, b, cu, fe, mn, zn,
  k + ca + mg AS SB,
  (k + ca + mg) + al AS CTC_efetiva,
  ca + mg + k + h_al AS CTC_total,
  100.0 * ((k + ca + mg) / NULLIF(ca + mg + k + h_al, 0)) AS V
FROM soil"""

SOIL_CHEMISTRY_SQL = f"WITH {SOIL_INGEST_CTE} {SOIL_CHEMISTRY_SELECT}"


def nutrient_stocks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.nutrient_stocks(soil_samples(spark, data_dir), STUDY_FACTORS).select(
        "sample_id", "k", "ca", "mg"
    )


def nutrient_stocks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """K, Ca and Mg stocks in kg/ha per sample with the default factors (Mg 230),
    written as ';'-separated text with header and served from it. Rows are not sorted:
    the table grows with the samples, and a global sort would add a range shuffle."""
    path = out_dir or scratch_path(spark, "nutrient_stocks")
    return publish_delimited(spark, nutrient_stocks_table(spark, data_dir), path)


def nutrient_stocks_mg_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """K, Ca and Mg stocks in kg/ha with magnesium's own equivalent mass (121.5)."""
    return S.nutrient_stocks(soil_samples(spark, data_dir), MG_CORRECTED_FACTORS).select(
        "sample_id", "k", "ca", "mg"
    )


def _stocks_sql(mg_factor: str) -> str:
    return (
        f"WITH {SOIL_INGEST_CTE} SELECT sample_id, ((k / 10.0) * 391.0) * 2.0 AS k, "
        f"((ca / 10.0) * 200.4) * 2.0 AS ca, ((mg / 10.0) * {mg_factor}) * 2.0 AS mg FROM soil"
    )


NUTRIENT_STOCKS_SQL = _stocks_sql("230.0")
NUTRIENT_STOCKS_MG_CORRECTED_SQL = _stocks_sql("121.5")


def soil_full_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange indices and nutrient stocks per sample with farm and depth."""
    samples = soil_samples(spark, data_dir)
    idx = _chemistry(samples)
    stocks = S.nutrient_stocks(idx, STUDY_FACTORS)
    return stocks.select(
        "sample_id", "farm_code", "depth_cm", *INDEX_COLUMNS,
        F.col("k").alias("K_kg_ha"), F.col("ca").alias("Ca_kg_ha"), F.col("mg").alias("Mg_kg_ha"),
    )


SOIL_FULL_PROFILE_SQL = f"""
WITH {SOIL_INGEST_CTE}
SELECT sample_id, farm_code, depth_cm,
  k + ca + mg AS SB, (k + ca + mg) + al AS CTC_efetiva, ca + mg + k + h_al AS CTC_total,
  100.0 * ((k + ca + mg) / NULLIF(ca + mg + k + h_al, 0)) AS V,
  ((k / 10.0) * 391.0) * 2.0 AS K_kg_ha, ((ca / 10.0) * 200.4) * 2.0 AS Ca_kg_ha,
  ((mg / 10.0) * 230.0) * 2.0 AS Mg_kg_ha
FROM soil"""


def soil_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` soil-chemistry rows by sample id (a top-k, not a full sort)."""
    return preview(soil_chemistry_table(spark, data_dir), rows, ("sample_id",))


SOIL_PREVIEW_SQL = f"WITH {SOIL_INGEST_CTE} {SOIL_CHEMISTRY_SELECT} ORDER BY sample_id LIMIT 10"


def farm_soil_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exchange indices per farm and sampling depth."""
    idx = _chemistry(soil_samples(spark, data_dir))
    return idx.groupBy("farm_code", "depth_cm").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(present("SB")).alias("mean_sb"),
        F.avg(present("CTC_efetiva")).alias("mean_ctc_efetiva"),
        F.avg(present("CTC_total")).alias("mean_ctc_total"),
        F.avg(present("V")).alias("mean_v"),
    )


FARM_SOIL_SUMMARY_SQL = f"""
WITH {SOIL_INGEST_CTE}, chem AS (
  SELECT farm_code, depth_cm, sample_id, k + ca + mg AS SB, (k + ca + mg) + al AS CTC_efetiva,
    ca + mg + k + h_al AS CTC_total,
    100.0 * ((k + ca + mg) / NULLIF(ca + mg + k + h_al, 0)) AS V FROM soil)
SELECT farm_code, depth_cm, count(DISTINCT sample_id) AS samples, avg({nn('SB')}) AS mean_sb,
  avg({nn('CTC_efetiva')}) AS mean_ctc_efetiva, avg({nn('CTC_total')}) AS mean_ctc_total,
  avg({nn('V')}) AS mean_v
FROM chem GROUP BY farm_code, depth_cm"""


def farm_nutrient_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean K, Ca and Mg stocks in kg/ha per farm."""
    stocks = S.nutrient_stocks(soil_samples(spark, data_dir), STUDY_FACTORS)
    return stocks.groupBy("farm_code").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(present("k")).alias("k_kg_ha"),
        F.avg(present("ca")).alias("ca_kg_ha"),
        F.avg(present("mg")).alias("mg_kg_ha"),
    )


FARM_NUTRIENT_STOCKS_SQL = f"""
WITH {SOIL_INGEST_CTE}, st AS (
  SELECT farm_code, sample_id, ((k / 10.0) * 391.0) * 2.0 AS k,
    ((ca / 10.0) * 200.4) * 2.0 AS ca, ((mg / 10.0) * 230.0) * 2.0 AS mg FROM soil)
SELECT farm_code, count(DISTINCT sample_id) AS samples, avg({nn('k')}) AS k_kg_ha,
  avg({nn('ca')}) AS ca_kg_ha, avg({nn('mg')}) AS mg_kg_ha
FROM st GROUP BY farm_code"""


def soil_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic matter, pH, aluminium and base saturation by sampling depth."""
    idx = _chemistry(soil_samples(spark, data_dir))
    return idx.groupBy("depth_cm").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(present("mo")).alias("mean_mo"),
        F.avg(present("ph_cacl2")).alias("mean_ph"),
        F.avg(present("al")).alias("mean_al"),
        F.avg(present("V")).alias("mean_v"),
    )


SOIL_DEPTH_PROFILE_SQL = f"""
WITH {SOIL_INGEST_CTE}, chem AS (
  SELECT depth_cm, sample_id, mo, ph_cacl2, al,
    100.0 * ((k + ca + mg) / NULLIF(ca + mg + k + h_al, 0)) AS V FROM soil)
SELECT depth_cm, count(DISTINCT sample_id) AS samples, avg({nn('mo')}) AS mean_mo,
  avg({nn('ph_cacl2')}) AS mean_ph, avg({nn('al')}) AS mean_al, avg({nn('V')}) AS mean_v
FROM chem GROUP BY depth_cm"""


def soil_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of each soil chemistry column."""
    return five_number_summary(soil_samples(spark, data_dir), SOIL_MEASURES)


SOIL_NUMERIC_SUMMARY_SQL = f"WITH {SOIL_INGEST_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({nn(c)}) AS min, "
    f"quantile_cont({nn(c)}, 0.25) AS q1, quantile_cont({nn(c)}, 0.5) AS median, "
    f"avg({nn(c)}) AS mean, quantile_cont({nn(c)}, 0.75) AS q3, max({nn(c)}) AS max, "
    f"count(*) FILTER (WHERE {nn(c)} IS NULL) AS missing FROM soil"
    for c in SOIL_MEASURES
)


def numeric_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and not-a-number lab cells per table and column.

    Counts every stored row, repeats included, in one aggregate per table.
    """
    def report(df: DataFrame, table: str, cols) -> DataFrame:
        aggs = []
        for c in cols:
            st = lab_cell_status(c)
            aggs += [
                F.count_if(st == "null").alias(f"{c}__null"),
                F.count_if(st == "unreadable").alias(f"{c}__bad"),
                F.count_if(st == "nan").alias(f"{c}__nan"),
            ]
        wide = df.agg(F.count(F.lit(1)).alias("_cells"), *aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.col("_cells").alias("cells"), F.col(f"{c}__null").alias("null_cells"),
                    F.col(f"{c}__bad").alias("unreadable"), F.col(f"{c}__nan").alias("nan_cells"),
                )
                for c in cols
            ]
        )
        return wide.select(F.explode(rows).alias("r")).select("r.*")

    return report(read_soil(spark, data_dir), "soil_lab", SOIL_MEASURES).unionByName(
        report(read_nutrients(spark, data_dir), "nutrient_lab", NUTRIENTS)
    )


def _cast_report_sql(table: str, cols) -> str:
    parts = []
    for c in cols:
        t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        ok = f"regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS cells, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_cells, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} <> 'NaN' AND NOT {ok}) AS unreadable, "
            f"count(*) FILTER (WHERE {t} = 'NaN') AS nan_cells FROM {table}"
        )
    return " UNION ALL ".join(parts)


NUMERIC_CAST_REPORT_SQL = (
    _cast_report_sql("soil_lab", SOIL_MEASURES)
    + " UNION ALL "
    + _cast_report_sql("nutrient_lab", NUTRIENTS)
)


def lab_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ids stored more than once in either lab export, with copies and variants.

    Distinct rows are counted by a first aggregate over all columns (which also folds
    identical copies map-side); a second aggregate per sample sums them.
    """
    def repeats(df: DataFrame, table: str) -> DataFrame:
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = rows.groupBy("sample_id").agg(
            F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants")
        )
        return per_id.filter(F.col("copies") > 1).select(
            F.lit(table).alias("table_name"), "sample_id", "copies", "variants"
        )

    return repeats(read_soil(spark, data_dir), "soil_lab").unionByName(
        repeats(read_nutrients(spark, data_dir), "nutrient_lab")
    )


LAB_REPEAT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, sample_id, CAST(sum(_copies) AS BIGINT) AS copies,
  count(*) AS variants
FROM (SELECT *, count(*) AS _copies FROM {t} GROUP BY ALL)
GROUP BY sample_id HAVING sum(_copies) > 1"""
    for t in ("soil_lab", "nutrient_lab")
)
