"""Fertility grading: five banded nutrient scores, a weighted score and a class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from agroclima.config import NUTRIENT_BANDS, NutrientBand
from agroclima.functions.scoring import band_score, fertility_class, weighted_score

SCORE_SUFFIX = "_value"


def score_nutrients(
    samples: DataFrame, bands: Sequence[NutrientBand] = NUTRIENT_BANDS
) -> DataFrame:
    """Add ``<nutrient>_value`` for every band table, in one projection.

    Raises ``ValueError`` if a nutrient of the band tables is not a column; other
    columns pass through untouched.
    """
    lower = {c.lower(): c for c in samples.columns}
    missing = [b.nutrient for b in bands if b.nutrient.lower() not in lower]
    if missing:
        raise ValueError(f"nutrient column(s) missing: {', '.join(missing)}")
    return samples.withColumns(
        {
            f"{b.nutrient}{SCORE_SUFFIX}": band_score(lower[b.nutrient.lower()], b.edges)
            for b in bands
        }
    )


def fertility_score(samples: DataFrame, bands: Sequence[NutrientBand] = NUTRIENT_BANDS) -> DataFrame:
    """Add ``mean_value``, the weighted mean of the band scores."""
    return samples.withColumn("mean_value", weighted_score(bands, SCORE_SUFFIX))


def classify(samples: DataFrame) -> DataFrame:
    """Add ``class`` from ``mean_value``."""
    return samples.withColumn("class", fertility_class("mean_value"))


def drop_scores(df: DataFrame, bands: Sequence[NutrientBand] = NUTRIENT_BANDS) -> DataFrame:
    """Drop the helper score columns, keeping inputs and ``class``."""
    return df.drop(*[f"{b.nutrient}{SCORE_SUFFIX}" for b in bands], "mean_value")


def grade_samples(samples: DataFrame, bands: Sequence[NutrientBand] = NUTRIENT_BANDS) -> DataFrame:
    """Scores, weighted score and class, keeping the score columns."""
    return classify(fertility_score(score_nutrients(samples, bands), bands))
