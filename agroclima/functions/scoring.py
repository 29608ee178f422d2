"""Banded nutrient scores and the fertility class, as generated CASE expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from agroclima.config import (
    BAND_SCORES,
    FERTILITY_CLASSES,
    FERTILITY_ERROR_CLASS,
    NutrientBand,
)
from agroclima.functions.numbers import col_of


def band_score(
    value: str | Column, edges: Sequence[float], scores: Sequence[float] = BAND_SCORES
) -> Column:
    """Score of ``value`` by bands that include their lower edge.

    NULL, NaN and negative values score 0 (NaN is tested explicitly because Spark ranks
    it above every number).
    """
    if len(scores) != len(edges) + 1:
        raise ValueError("a band table needs one more score than edges")
    x = col_of(value)
    expr = F.when(x.isNull() | F.isnan(x) | (x < F.lit(0.0)), F.lit(0.0))
    for edge, score in zip(edges, scores[:-1]):
        expr = expr.when(x < F.lit(float(edge)), F.lit(float(score)))
    return expr.otherwise(F.lit(float(scores[-1])))


def weighted_score(bands: Sequence[NutrientBand], suffix: str = "_value") -> Column:
    """(sum of weight * score) / (sum of weights), the sum formed before dividing."""
    total = None
    for b in bands:
        term = F.col(f"{b.nutrient}{suffix}") * F.lit(float(b.weight))
        total = term if total is None else total + term
    return total / F.lit(float(sum(b.weight for b in bands)))


def fertility_class(
    score: str | Column,
    classes: Sequence[tuple[float, str]] = FERTILITY_CLASSES,
    error_class: str = FERTILITY_ERROR_CLASS,
) -> Column:
    """Label a score by classes whose upper bound is included; the first starts at 0."""
    x = col_of(score)
    lower = 0.0
    expr = None
    for i, (upper, label) in enumerate(classes):
        low_ok = x >= F.lit(lower) if i == 0 else x > F.lit(lower)
        cond = low_ok & (x <= F.lit(float(upper)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = float(upper)
    return expr.otherwise(F.lit(error_class))
