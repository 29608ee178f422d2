"""A learned fertility grade: a random forest fitted to the agronomist's own classes.

Features are the five nutrient levels (a missing or NaN level becomes -1, below every
real level, so trees can split it off) plus the band scores and weighted score derived
from them. A fifth of the labelled samples is held out before training, chosen by a
seeded hash of the sample id, so the split is the same however the data is partitioned.
Training and prediction are MLlib's distributed tree learner and a row-local model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclima.config import FERTILITY_CLASSES, NUTRIENT_BANDS, NUTRIENTS
from agroclima.functions.numbers import is_present
from agroclima.operators.fertility import grade_samples

log = logging.getLogger(__name__)

CLASS_LABELS: tuple[str, ...] = tuple(label for _, label in FERTILITY_CLASSES)
HOLDOUT_BUCKETS = 5


@dataclass
class FittedClassifier:
    model: RandomForestClassificationModel
    predictions: DataFrame
    holdout_rows: int
    holdout_agreement: float | None

# Partitions that the forest is trained on.
TRAIN_PARTITIONS = 16


def feature_frame(samples: DataFrame) -> DataFrame:
    """Add the ``features`` vector from the five levels and their derived scores."""
    graded = grade_samples(samples)
    levels = {
        f"_f_{n}": F.when(is_present(n), F.col(n)).otherwise(F.lit(-1.0)) for n in NUTRIENTS
    }
    with_levels = graded.withColumns(levels)
    inputs = [*levels, *[f"{b.nutrient}_value" for b in NUTRIENT_BANDS], "mean_value"]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(with_levels)


def label_index(col: str = "expert_class"):
    """0..3 in class order; NULL for an unlabelled or unknown class."""
    expr = None
    for i, label in enumerate(CLASS_LABELS):
        cond = F.col(col) == F.lit(label)
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr


def is_holdout(seed: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("sample_id"), F.lit(seed)), F.lit(HOLDOUT_BUCKETS)) == 0


def fit_fertility_classifier(
    samples: DataFrame, seed: int = 7, num_trees: int = 60, max_depth: int = 6
) -> FittedClassifier:
    """Fit on labelled samples outside the holdout; predict every sample.

    Returns the model, one prediction per sample (``sample_id``, ``predicted_class``)
    and the share of held-out labelled samples whose prediction equals the expert's.
    """
    feats = feature_frame(samples).withColumn("label", label_index())
    labelled = feats.filter(F.col("label").isNotNull())
    # The forest draws its samples by partition and row order; fixing both makes the same
    # data and seed give the same model however the samples arrive.
    train = (
        labelled.filter(~is_holdout(seed))
        .repartition(TRAIN_PARTITIONS, "sample_id")
        .sortWithinPartitions("sample_id")
    )
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        seed=seed, predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw",
    )
    model = forest.fit(train)
    names = F.array(*[F.lit(c) for c in CLASS_LABELS])
    scored = model.transform(feats).withColumn(
        "predicted_class", F.element_at(names, F.col("_pred").cast("int") + 1)
    )
    check = scored.filter(F.col("label").isNotNull() & is_holdout(seed)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_class") == F.col("expert_class")).cast("double")).alias("a"),
    ).first()
    agreement = None if check is None else check["a"]
    n = 0 if check is None else int(check["n"])
    log.info("fertility classifier: %d held-out samples, agreement %s", n, agreement)
    return FittedClassifier(
        model=model,
        predictions=scored.select("sample_id", "predicted_class"),
        holdout_rows=n,
        holdout_agreement=agreement,
    )
