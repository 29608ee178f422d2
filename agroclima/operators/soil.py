"""Soil chemistry: typed lab results, cation-exchange indices and nutrient stocks.

All of it is row-local arithmetic, so after the de-duplication of repeated export rows
these operators add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclima.config import NUTRIENTS, SOIL_MEASURES, STUDY_FACTORS, StockFactors
from agroclima.functions.numbers import is_present, parse_lab_number


def parse_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse the named lab text columns to doubles in one projection."""
    return df.withColumns({c: parse_lab_number(c) for c in cols})


def distinct_samples(raw: DataFrame, key: str = "sample_id") -> DataFrame:
    """Drop repeated export rows.

    Rows that share a sample id are identical copies, so de-duplicating on the id
    alone is exact; it hashes one column instead of all, and leaves the result
    clustered by sample for later per-sample joins.
    """
    return raw.dropDuplicates([key])


def soil_ingest(raw: DataFrame) -> DataFrame:
    """One typed row per sample: ids as given, the thirteen measures parsed."""
    return parse_columns(distinct_samples(raw), SOIL_MEASURES)


def nutrient_ingest(raw: DataFrame) -> DataFrame:
    """One typed row per nutrient sample; negative levels stay negative."""
    return parse_columns(distinct_samples(raw), NUTRIENTS).select(
        "sample_id", "farm_code", "sampled_on", *NUTRIENTS, "expert_class"
    )


def cast_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Parse the named text columns (all string columns by default) to doubles; text
    that is not a number becomes NULL, 'NaN' becomes NaN."""
    names = cols if cols is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"
    ]
    return parse_columns(df, names)


def select_nutrients(
    df: DataFrame, cols: Sequence[str] = ("k", "ca", "mg"), keep: Sequence[str] = ()
) -> DataFrame:
    """Project the nutrient columns, carrying ``keep`` (ids, farm) along."""
    return df.select(*keep, *cols)


def sum_of_bases(samples: DataFrame) -> DataFrame:
    """``SB = k + ca + mg`` (mmolc/dm3); NULL if any is NULL."""
    return samples.withColumn("SB", F.col("k") + F.col("ca") + F.col("mg"))


def effective_cec(samples: DataFrame) -> DataFrame:
    """``CTC_efetiva = SB + al``."""
    return samples.withColumn("CTC_efetiva", F.col("SB") + F.col("al"))


def total_cec(samples: DataFrame) -> DataFrame:
    """``CTC_total = ca + mg + k + h_al`` (H+Al is one measured column)."""
    return samples.withColumn(
        "CTC_total", F.col("ca") + F.col("mg") + F.col("k") + F.col("h_al")
    )


def base_saturation(samples: DataFrame) -> DataFrame:
    """``V = 100 * (SB / CTC_total)``, the division first; a zero total gives NULL."""
    return samples.withColumn("V", F.lit(100.0) * F.try_divide(F.col("SB"), F.col("CTC_total")))


def exchange_indices(samples: DataFrame) -> DataFrame:
    """Add SB, CTC_efetiva, CTC_total and V on the unconverted mmolc/dm3 values."""
    return (
        samples.transform(sum_of_bases)
        .transform(effective_cec)
        .transform(total_cec)
        .transform(base_saturation)
    )


def lime_need(samples: DataFrame, target: float = 50.0) -> DataFrame:
    """Add ``lime_t_ha``: full-strength lime that lifts base saturation to ``target`` percent.

    ``CTC_total * (target - V) / 1000``, and 0 for a sample above the target. NULL when either
    index is NULL or NaN.
    """
    short = F.greatest(F.lit(target) - F.col("V"), F.lit(0.0))
    known = is_present("CTC_total") & is_present("V")
    return samples.withColumn("lime_t_ha", F.when(known, F.col("CTC_total") * short / F.lit(1000.0)))


def latest_analysis(asked: DataFrame, analyses: DataFrame) -> DataFrame:
    """Each farm's latest soil analysis on or before the days it is asked for.

    ``asked`` has ``farm_code`` and ``on``, ``analyses`` one row per ``farm_code`` and
    ``collected_on`` with further columns. Returns one row per farm and day asked for, with the
    columns of the analysis, NULL if there is none. A farm's window holds two rows a calendar
    day at most, however many samples it sent.
    """
    found = F.struct(*[F.col(c) for c in analyses.columns if c != "farm_code"]).alias("_found")
    days = asked.select("farm_code", "on").distinct().withColumn("_asked", F.lit(True))
    both = days.unionByName(
        analyses.select("farm_code", F.col("collected_on").alias("on"), found), allowMissingColumns=True
    )
    until = Window.partitionBy("farm_code").orderBy("on").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("_latest", F.last("_found", ignorenulls=True).over(until))
        .filter("_asked")
        .select("farm_code", "on", "_latest.*")
    )


def mmolc_to_cmolc(df: DataFrame, cols: Sequence[str], per: float = 10.0) -> DataFrame:
    """mmolc/dm3 -> cmolc/dm3: ``x / 10``."""
    return df.withColumns({c: F.col(c) / F.lit(per) for c in cols})


def cmolc_to_mg(df: DataFrame, factors: dict[str, float]) -> DataFrame:
    """cmolc/dm3 -> mg/dm3: each column times its mass per cmolc."""
    return df.withColumns({c: F.col(c) * F.lit(f) for c, f in factors.items()})


def mg_to_kg_ha(df: DataFrame, cols: Sequence[str], factor: float = 2.0) -> DataFrame:
    """mg/dm3 -> kg/ha for a 20 cm layer: ``x * 2``."""
    return df.withColumns({c: F.col(c) * F.lit(factor) for c in cols})


def nutrient_stocks(samples: DataFrame, factors: StockFactors = STUDY_FACTORS) -> DataFrame:
    """K, Ca and Mg stocks in kg/ha: ((x / 10) * mass factor) * 2, step by step.

    The steps stay separate (not one fused factor) so every value rounds exactly as the
    three conversions do. The default Mg factor is 230; ``MG_CORRECTED_FACTORS``
    uses magnesium's own equivalent mass, 121.5.
    """
    cols = ("k", "ca", "mg")
    return (
        samples.transform(mmolc_to_cmolc, cols, factors.mmolc_per_cmolc)
        .transform(cmolc_to_mg, {"k": factors.k, "ca": factors.ca, "mg": factors.mg})
        .transform(mg_to_kg_ha, cols, factors.kg_ha_per_mg_dm3)
    )
