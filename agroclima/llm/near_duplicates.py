"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document is the set of its distinct runs of five words. Equal sets are folded into one
first, so thousands of exact copies cost no more than one document. The others are sketched
(``sketches.py``), and documents whose sketches agree in a whole band meet in a group named
after the smallest document of their bucket. Groups compare full sets, never sketches, and
report only which documents hang together, not all pairs. A group too large for one task is
dealt out in blocks, every pair of which is compared, so no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm import sketches
from agroclima.llm.components import connected_components
from agroclima.llm.scratch import written
from agroclima.llm.words import Words, distinct_sets, slabs

#: Bins of a sketch; bands are cut from them.
SKETCH_SIZE = 120
#: A pair at the required similarity may miss every band with at most this probability.
MISS = 1e-4
#: Shingles that one block of a group holds on average: 8 MB.
BLOCK_SHINGLES = 1_000_000


def rows_per_band(percent: int) -> int:
    """The widest bands that still find a pair of ``percent`` similarity."""
    return max(
        r
        for r in range(1, 13)
        if r == 1 or (1 - (percent / 100) ** r) ** (SKETCH_SIZE // r) <= MISS
    )


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` lower-cased
    words; a shorter text is one run), ``component_id`` (the smallest doc_id reachable over
    links, itself included) and ``kept`` (true for that document).

    Null, empty and blank texts have no shingles and link with nothing. Rows that share a
    doc_id count as one document, linked with whatever one of its texts is linked with. A
    null doc_id gives a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows_per_band(percent)
    sketched = written(
        docs.mapInArrow(
            lambda batches: _sketch(batches, words, rows),
            "doc_id long, n_shingles long, set_key binary, bands array<long>",
        ),
        "sketches",
    )
    # One document stands for all with the same set.
    sets = written(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
        "sets",
    )
    # Components are sought among sets; copies take that of the document which stands for them.
    members = written(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .join(sets.select("set_key", "rep"), "set_key")
        .select("doc_id", "rep")
        .distinct(),
        "members",
    )
    # Different texts under one doc_id hang together.
    several = members.groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a != b")
    together = members.join(several.select("doc_id"), "doc_id")
    links = _links(docs, _groups(sets), percent, words)
    component = connected_components(links.union(together), "a", "b")
    named = (
        members.join(component, F.col("rep") == F.col("node"), "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("component", "rep")).alias("component"))
    )
    return (
        sketched.join(named, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def _sketch(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slabs(batch.column("text")):
            sets, first = distinct_sets(*Words(data, offsets).shingles(words))
            bands = sketches.band_keys(sketches.sketch(sets, first, SKETCH_SIZE), rows)
            n = len(first) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, n),
                    pa.array(np.diff(first)),
                    pa.array([_set_key(sets[a:b]) for a, b in zip(first[:-1], first[1:])], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(
                        pa.array(bands.view(np.int64).ravel()), bands.shape[1]
                    ).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )


def _set_key(members: np.ndarray) -> bytes:
    """Sixteen bytes that tell sets apart: their size and sums of rescrambled members."""
    other = sketches.mix(members ^ np.uint64(0x5851F42D4C957F2D))
    total = np.array([members.sum(dtype=np.uint64) + np.uint64(len(members)), other.sum(dtype=np.uint64)])
    return total.tobytes()


def _groups(sets: DataFrame) -> DataFrame:
    """``leader``, ``doc`` and ``size``: documents to compare with one another.

    Two documents that agree in a band have the same leader in it: the bucket's smallest.
    """
    banded = sets.select("rep", "size", F.posexplode("bands").alias("band", "key"))
    leaders = (
        banded.groupBy("band", "key")
        .agg(F.min("rep").alias("leader"), F.max("rep").alias("other"))
        .where("leader != other")
        .drop("other")
    )
    return written(
        banded.join(leaders, ["band", "key"])
        .select("leader", F.col("rep").alias("doc"), "size")
        .distinct(),
        "groups",
    )


def _links(docs: DataFrame, groups: DataFrame, percent: int, words: int) -> DataFrame:
    """Verified links ``a``, ``b`` that join all linked documents of every group."""
    blocks = groups.groupBy("leader").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    # A block meets every other: its documents go to the tasks of all pairs it is part of.
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = (
        groups.join(blocks, "leader")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .select("leader", "doc", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    # Grouped documents grow with the corpus: no broadcast, however few there are.
    grouped = groups.select(F.col("doc").alias("doc_id")).distinct().hint("merge")
    members = docs.join(grouped, "doc_id")
    full = members.mapInArrow(lambda batches: _full_sets(batches, words), "doc long, shingles binary")
    return (
        dealt.join(full, "doc")
        .groupBy("leader", "i", "j")
        .applyInArrow(lambda group: _linked(group, percent), "a long, b long")
    )


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slabs(batch.column("text")):
            sets, first = distinct_sets(*Words(data, offsets).shingles(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(first) - 1),
                    pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                ],
                ["doc", "shingles"],
            )


def _linked(group: pa.Table, percent: int) -> pa.Table:
    """Join each document to the smallest one that it can reach inside the group."""
    ids = group.column("doc").to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
    order = [i for i in np.argsort(ids, kind="stable") if len(sets[i])]
    found = reachable([sets[i] for i in order], percent)
    a = [ids[order[i]] for i, top in enumerate(found) if top != i]
    b = [ids[order[top]] for i, top in enumerate(found) if top != i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def reachable(sets: list[np.ndarray], percent: int) -> list[int]:
    """The first set that each set can reach over links of at least ``percent`` similarity.

    Walks each component from its first member. A set is compared with all that are not yet
    reached, at once: the members it has are marked, and marks are summed per set.
    """
    top = list(range(len(sets)))
    if len(sets) < 2:
        return top
    sizes = np.array([len(s) for s in sets])
    names, member = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(member, np.cumsum(sizes)[:-1])
    marks = np.zeros(len(names), dtype=np.uint8)
    left = np.arange(len(sets))
    open_ = np.ones(len(sets), dtype=bool)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed] = False
        queue = [seed]
        while queue:
            at = queue.pop()
            if 2 * open_[left].sum() < len(left):
                left = left[open_[left]]
                if not len(left):
                    break
                member = np.concatenate([own[i] for i in left])
                starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            marks[own[at]] = 1
            shared = np.add.reduceat(marks[member], starts, dtype=np.int64)
            marks[own[at]] = 0
            union = sizes[at] + sizes[left] - shared
            for i in left[(100 * shared >= percent * union) & open_[left]]:
                open_[i] = False
                top[i] = seed
                queue.append(int(i))
    return top


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 % shared five-word runs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
