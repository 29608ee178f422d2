"""Quality classifier over learned vectors of hashed words and character n-grams.

A document is the average of its features' vectors; a softmax layer turns that into the
probability of each label. Vectors and layer are learned together by stochastic gradient
descent in numpy, on a bounded sample of labelled documents. For scoring, each feature's
vector is folded with the layer into one number, so a document's score is a mean of numbers
looked up in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm.words import Words, mix, slabs

#: Labelled documents to learn from at most: those whose hashed ids come first.
MAX_LABELLED = 3000
#: Hashed features share so many vectors of so many dimensions.
BUCKETS = 1 << 17
DIMENSIONS = 8
CHARACTER_RUNS = (3, 4)
DITTO_WORDS = 5
EPOCHS = 12
LEARNING_RATE = 0.4
#: Documents score as good from here on.
GOOD = 0.7

_U = np.uint64


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a slab of texts, and where each text's begin.

    Features are words as written, runs of three and four bytes, and one ditto mark per
    distance at which a word repeats. Case and punctuation count, as they tell prose from
    noise.
    """
    words = Words(data, offsets, lower=False)
    by_word = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    owners = [by_word]
    hashes = [words.hash]
    for back in range(1, DITTO_WORDS + 1):
        again = (words.hash[back:] == words.hash[:-back]) & (by_word[back:] == by_word[:-back])
        owners.append(by_word[back:][again])
        hashes.append(np.full(again.sum(), back, dtype=np.uint64))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    run = data.astype(np.uint64)
    code = run
    for size in range(2, max(CHARACTER_RUNS) + 1):
        code = (code[:-1] << _U(8)) | run[size - 1 :]
        if size in CHARACTER_RUNS:
            inside = text[: len(code)] == text[size - 1 :]
            hashes.append(mix(code[inside] + _U(size << 56)))
            owners.append(text[: len(code)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(hashes) % _U(BUCKETS)).astype(np.int32)
    return buckets[order], np.searchsorted(owner[order], np.arange(len(offsets)))


@dataclass
class QualityModel:
    """What scoring needs: one weight per feature bucket, and the layer's constant."""

    weights: np.ndarray
    constant: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of the good label for each text of a slab."""
        buckets, first = _features(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-(mean + self.constant)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 7) -> QualityModel:
    """Learn from documents given as distinct feature buckets and their shares.

    The rarer label's documents weigh more, so that both labels weigh the same in total.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((2, DIMENSIONS), dtype=np.float32)
    constant = np.zeros(2, dtype=np.float32)
    counts = np.maximum(np.bincount(labels, minlength=2), 1)
    weight = len(labels) / (2 * counts)
    steps = EPOCHS * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        i = order[step % len(examples)]
        buckets, share = examples[i]
        rate = np.float32(LEARNING_RATE * (1 - step / steps) * min(weight[labels[i]], 5))
        hidden = share @ vectors[buckets]
        logits = layer @ hidden + constant
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = error @ layer
        layer -= rate * np.outer(error, hidden)
        constant -= rate * error
        # Averaging shrinks each vector's part of the gradient; the factor restores its pace.
        vectors[buckets] -= (rate * len(buckets) ** 0.5) * np.outer(share, back)
    return QualityModel(vectors @ (layer[1] - layer[0]), float(constant[1] - constant[0]))


def held_out() -> Column:
    """True for documents that are never learned from: a fixed quarter by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> QualityModel:
    """Fit the classifier on at most ``limit`` labelled documents outside the held-out part.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0 or
    1; other values and nulls are ignored; of repeated labels the lowest counts). With one
    label or none to learn from, every document scores alike.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(_examples, "doc_id long, quality int, buckets binary, shares binary")
        .orderBy("doc_id", "buckets")
        # One id may stand for many documents.
        .limit(limit)
        .toArrow()
    )
    examples = [
        (np.frombuffer(b.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.float32))
        for b, s in zip(rows.column("buckets"), rows.column("shares"))
    ]
    if not examples:
        return QualityModel(np.zeros(BUCKETS, dtype=np.float32), 0.0)
    return fit(examples, rows.column("quality").to_pylist())


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slabs(batch.column("text")):
            buckets, first = _features(data, offsets)
            packed = []
            for a, b in zip(first[:-1], first[1:]):
                distinct, times = np.unique(buckets[a:b], return_counts=True)
                packed.append((distinct.tobytes(), (times / max(b - a, 1)).astype(np.float32).tobytes()))
            n = len(packed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, n),
                    batch.column("quality").slice(row, n),
                    pa.array([p[0] for p in packed], pa.binary()),
                    pa.array([p[1] for p in packed], pa.binary()),
                ],
                ["doc_id", "quality", "buckets", "shares"],
            )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability of good quality) to documents, from their whole texts.

    All rows and columns are kept; an existing ``score`` is replaced. A null or empty text
    gets the score of a text without features.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slabs(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                scores = pa.array(shared.value.scores(data, offsets))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "score"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*columns, "score double"]))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
