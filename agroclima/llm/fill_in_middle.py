"""Fill-in-the-middle examples: cut texts in three and move the middle to the end.

A text's units (code points, or matches of a pattern such as words) stand in an indexable
skip list. The bottom lane has one node a unit; each express lane above keeps about one node
in ``STEP``, chosen at random. Every node knows how many units and how many code points lie
between it and the next node of its lane. Walking from the top lane down while the summed
units stay within a rank reaches any cut in a number of steps that grows with the logarithm
of the text's length, and the summed code points say where to cut the text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm.batches import with_columns

#: Marks before the prefix, the suffix and the middle. Texts that hold one stay plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane for each node of the lane above, on average.
STEP = 16

ADDED = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "formatted": "string"}


class SkipList:
    """Finds the code point at which a given unit of a text starts.

    ``chars`` holds the code points of each unit, in text order.
    """

    def __init__(self, chars: np.ndarray):
        units = np.ones(len(chars), dtype=np.uint8)
        #: From the bottom lane up: widths in units, widths in code points, and where each
        #: node stands in the lane below.
        self._lanes = [(units, chars, None)]
        self.n_units = len(chars)
        coin = np.random.default_rng(len(chars))
        while len(units) > 2 * STEP:
            jumps = np.cumsum(coin.geometric(1 / STEP, 2 * len(units) // STEP + STEP))
            below = np.concatenate([[0], jumps[jumps < len(units)]])
            units = np.add.reduceat(units, below, dtype=np.int64)
            chars = np.add.reduceat(chars, below, dtype=np.int64)
            self._lanes.append((units, chars, below))

    def offset(self, rank: int) -> int:
        """Code points before unit ``rank``; the whole text's if there are no more units."""
        passed = at = offset = 0
        for units, chars, below in reversed(self._lanes):
            while at < len(units) and passed + int(units[at]) <= rank:
                passed += int(units[at])
                offset += int(chars[at])
                at += 1
            if passed == self.n_units:
                break
            if below is not None:
                at = int(below[at])
        return offset


def unit_widths(text: str, unit: re.Pattern | None = None) -> np.ndarray:
    """Code points of each unit: one each, or up to the next match of ``unit``.

    What stands before the first match belongs to the first unit.
    """
    if unit is None:
        return np.ones(len(text), dtype=np.uint8)
    starts = [m.start() for m in unit.finditer(text)] or [0] * bool(text)
    return np.diff([0, *starts[1:], len(text)]) if starts else np.zeros(0, dtype=np.int64)


def cut(text: str, key: str, plain_percent: int, spm_percent: int, unit: re.Pattern | None = None) -> tuple:
    """Number of units, form, code points of prefix and middle, and the formatted text.

    ``key`` decides everything that is drawn. The form is ``plain`` (the text as it is),
    ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle).
    """
    units = SkipList(unit_widths(text, unit))
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or plain % 100 >= 100 - plain_percent:
        return units.n_units, "plain", None, None, text
    ranks = sorted((one % (units.n_units + 1), two % (units.n_units + 1)))
    a, b = map(units.offset, ranks)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_percent:
        return units.n_units, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.n_units, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, unit: str | None = None
) -> DataFrame:
    """Turn documents into fill-in-the-middle training texts.

    ``docs`` needs ``doc_id`` and ``text``. All rows and columns are kept; columns named like
    those added (``ADDED``) are replaced. Adds ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points; null in plain texts) and ``formatted``. ``unit`` is a
    pattern whose matches begin a unit, so that words or lines are not cut; without one, any
    two code points may be parted. About ``plain_percent`` of the texts stay plain, and so
    do null and empty ones (as an empty text) and those that hold a mark. Seed and doc_id
    alone decide the cuts, so reruns agree, and rows with one doc_id draw the same numbers.
    A text is held in memory whole, with about one byte more for each code point.
    """
    pattern = re.compile(unit) if unit else None

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        # One decoded text is held at a time.
        examples = [
            cut(text.as_py() or "", f"{seed}:{doc_id}", plain_percent, spm_percent, pattern)
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text"))
        ]
        kinds = [pa.int64() if kind == "long" else pa.string() for kind in ADDED.values()]
        return [pa.array([example[i] for example in examples], kind) for i, kind in enumerate(kinds)]

    return with_columns(docs, "text", ADDED, make)


def restored(formatted: str | Column = "formatted", form: str | Column = "form") -> Column:
    """The text from which ``formatted`` was made."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    form = F.col(form) if isinstance(form, str) else form
    parts = F.split(formatted, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(formatted)
    )


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all documents at code points; digests of the examples and of the restored texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("formatted").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored().cast("binary"), 256).alias("restored_sha256"),
    )
