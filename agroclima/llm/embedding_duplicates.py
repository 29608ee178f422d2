"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to signs against random directions and sorts all vectors by
them, first sign first. Vectors that point almost the same way share the leading signs and
end up close together. A pass cuts this order into stretches as large as one task can hold and
moves vectors once, in half precision. Its task then sorts its stretch anew by several further
sets of directions and compares each vector with the next ones in order. Where many unrelated
vectors point a similar way, pairs meet less often, so passes go on until a further batch of
them unites nothing.

The groups found are then settled exactly, in double precision: every distinct vector is
compared with every other of its group, in blocks if a group is large, so no group is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm.components import connected_components
from agroclima.llm.scratch import written

#: Vectors that each one is at least compared with whenever a stretch is sorted.
NEIGHBOURS = 128
#: Probability with which a pair at the required similarity may be missed by the sorts of one
#: stretch, and by one batch of passes, if vectors are spread evenly.
MISS_STRETCH = 0.1
MISS = 1e-2
#: Numbers (vectors times their length) in one stretch, on average.
STRETCH_NUMBERS = 12_000_000
#: The ends of stretches are set on a sample of at most so many vectors.
SAMPLE = 10_000
#: Vectors in one block of a group, on average.
BLOCK_VECTORS = 20_000
#: Half precision changes a cosine by less.
ROUNDING = 1.1e-3


def _meeting(n: int, together: int, cosine: float) -> float:
    """Chance that one sort of ``n`` evenly spread vectors brings two at this similarity together.

    A sign differs with probability angle / pi. Two vectors are among so many neighbours if
    they share about as many signs as it takes to tell that many neighbourhoods apart.
    """
    signs = math.log2(n / together) + 1 if n > together else 0
    return (1 - math.acos(cosine) / math.pi) ** signs


def _repeats(chance: float, miss: float) -> int:
    return 1 if chance >= 1 else math.ceil(math.log(miss) / math.log(1 - chance))


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 in double precision, padded to one width, and their widths.

    Arrays without a direction (null, zero, with null or non-finite parts) get width 0.
    """
    width = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(width), width.max(initial=0)))
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(out.shape[1]) < width[:, None]] = numbers
    top = np.abs(out).max(axis=1, initial=0)
    real = (top > 0) & np.isfinite(top)
    out[~real], width[~real], top[~real] = 0, 0, 1
    out /= top[:, None]
    out /= np.where(real, np.linalg.norm(out, axis=1), 1)[:, None]
    return out, width


def _signs(unit: np.ndarray, seed: tuple[int, ...], n: int) -> np.ndarray:
    """``n`` signs of each row as one whole number, first sign first."""
    directions = np.random.default_rng(seed).standard_normal((n, unit.shape[1])).astype(unit.dtype)
    bits = (unit @ directions.T > 0).astype(np.int64)
    return (bits << np.arange(n - 1, -1, -1)).sum(axis=1)


def _places(unit: np.ndarray, ids: np.ndarray, turn: int) -> np.ndarray:
    """Each row's place in the order of a pass: 31 signs, then a number drawn from its id.

    Vectors with the same signs so come in another order in every pass. Even very many equal
    ones spread over stretches, and are parted elsewhere each time.
    """
    tie = ids.astype(np.uint64) ^ np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)
    for _ in range(2):
        tie = (tie ^ (tie >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (_signs(unit, (turn,), 31) << 32) | (tie >> np.uint64(32)).astype(np.int64)


def _lowest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest of ``n`` rows that each one reaches by the links between ``a`` and ``b``."""
    top = np.arange(n)
    while len(a):
        left, right = top[a], top[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(top, np.maximum(left, right), np.minimum(left, right))
        while (top[top] != top).any():
            top = top[top]
    return top


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group vectors by links between those with at least this cosine similarity.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other
    columns are ignored. Returns one row per distinct ``vec_id``: ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest vec_id reachable, itself included) and
    ``kept`` (true for that vector). Vectors without a direction, and of different lengths,
    do not link. Of several vectors with one id the smallest counts.
    """
    vectors = written(
        vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding")),
        "vectors",
    )
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width")).first()
    stretch = max(2 * NEIGHBOURS, STRETCH_NUMBERS // max(size.width or 0, 1))
    sorts = _repeats(_meeting(min(size.n, stretch), NEIGHBOURS, cosine), MISS_STRETCH)
    passes = _repeats(_meeting(size.n, stretch, cosine) * (1 - MISS_STRETCH), MISS)
    stretches = math.ceil(size.n / stretch)
    sample = _sample(vectors, size.n) if stretches > 1 else None

    groups, joined, first = None, -1, 0
    while True:
        turns = range(first, first + passes)
        ends = _stretch_ends(sample, turns, stretches) if sample else {}
        links = _pass_links(vectors, ends, turns, sorts, cosine)
        if groups is not None:
            links = links.union(groups.select("node", "component"))
        groups = written(connected_components(links, "a", "b"), "vector-groups")
        # Each vector that is not the smallest of its group stands for one union of groups.
        before, joined, first = joined, groups.count(), first + passes
        if joined == before:
            break
    return vectors.select("vec_id").join(
        _settled(vectors, groups, cosine).withColumnRenamed("vec_id", "_member"), F.col("vec_id") == F.col("_member"), "left"
    ).select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )


def _sample(vectors: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, unit vectors and widths of about ``SAMPLE`` vectors."""
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(math.ceil(n / SAMPLE))) == 0
    rows = vectors.where(drawn & F.col("vec_id").isNotNull()).limit(2 * SAMPLE).toArrow()
    return rows.column("vec_id").to_numpy(), *_unit(rows.column("embedding").combine_chunks())


def _stretch_ends(
    sample: tuple[np.ndarray, np.ndarray, np.ndarray], turns: range, stretches: int
) -> dict[tuple[int, int], np.ndarray]:
    """Where the order of each pass is cut, by width and pass: stretches hold about equally many vectors."""
    ids, unit, width = sample
    ends = {}
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        for turn in turns:
            places = np.sort(_places(unit[rows, :w], ids[rows], turn))
            ends[w, turn] = places[np.arange(1, stretches) * len(places) // stretches]
    return ends


def _pass_links(
    vectors: DataFrame, ends: dict[tuple[int, int], np.ndarray], turns: range, sorts: int, cosine: float
) -> DataFrame:
    """Likely links ``a``, ``b`` between vectors that meet in these passes."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, width = _unit(batch.column("embedding"))
            ids = batch.column("vec_id").to_numpy()
            for w in np.unique(width[width > 0]).tolist():
                rows = np.flatnonzero(width == w)
                own = unit[rows, :w]
                codes = pa.array([code.tobytes() for code in own.astype("<f2")], pa.binary())
                for turn in turns:
                    stretch = np.searchsorted(ends.get((w, turn), []), _places(own, ids[rows], turn), side="right")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(turn * 2**32 + stretch), pa.array(ids[rows]), codes], ["stretch", "vec_id", "code"]
                    )

    def met(group: pa.Table) -> pa.Table:
        ids, codes = group.column("vec_id").to_numpy(), group.column("code").to_pylist()
        seed = group.column("stretch")[0].as_py()
        widths = np.array([len(code) for code in codes])
        found = []
        for w in np.unique(widths):
            rows = np.flatnonzero(widths == w)
            unit = np.frombuffer(b"".join(codes[i] for i in rows), "<f2").reshape(len(rows), -1).astype(np.float32)
            top = _linked_in_order(unit, sorts, seed, cosine - ROUNDING)
            joined = np.flatnonzero(top != np.arange(len(rows)))
            found.append((ids[rows[joined]], ids[rows[top[joined]]]))
        a, b = (np.concatenate(side) for side in zip(*found))
        return pa.table({"a": a, "b": b})

    return (
        vectors.where("vec_id is not null")
        .mapInArrow(dealt, "stretch long, vec_id long, code binary")
        .groupBy("stretch")
        .applyInArrow(met, "a long, b long")
    )


def _linked_in_order(unit: np.ndarray, sorts: int, seed: int, least: float) -> np.ndarray:
    """Sort rows by several sets of directions and link those that are close in order and alike."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for turn in range(sorts):
        order = np.argsort(_signs(unit, (seed, turn), 62))
        ordered = unit[order]
        for start in range(0, len(order), NEIGHBOURS):
            near = ordered[start : start + 2 * NEIGHBOURS]
            left, right = np.nonzero(near[:NEIGHBOURS] @ near.T >= least)
            if (left == right).all():
                continue
            top = _lowest(len(near), left, right)
            joined = np.flatnonzero(top != np.arange(len(near)))
            a.append(order[start + joined])
            b.append(order[start + top[joined]])
    return _lowest(len(unit), np.concatenate(a), np.concatenate(b))


def _compared(
    unit: np.ndarray, width: np.ndarray, copies: np.ndarray, in_left: np.ndarray, in_right: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the left block of a group with its right one, which may be the same.

    Returns each row's number of links, copies counted, and the lowest row that it reaches.
    """
    left, right = np.flatnonzero(in_left), np.flatnonzero(in_right)
    n, top = np.zeros(len(unit), dtype=np.int64), np.arange(len(unit))
    for start in range(0, len(left), 200):
        rows = left[start : start + 200]
        near = (unit[rows] @ unit[right].T >= cosine) & (width[rows][:, None] == width[right])
        near &= rows[:, None] != right
        n[rows] += near @ copies[right]
        if left[0] != right[0]:
            n[right] += copies[rows] @ near
        a, b = np.nonzero(near)
        joined = np.flatnonzero(top != np.arange(len(top)))
        top = _lowest(len(top), np.concatenate([rows[a], joined]), np.concatenate([right[b], top[joined]]))
    return n, top


def _settled(vectors: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """Count each grouped vector's links and name its ``component``, by comparing whole groups.

    Equal vectors are compared as one, which counts as often as it occurs.
    """
    members = groups.select("component", F.col("node").alias("vec_id")).union(
        groups.select("component", F.col("component").alias("vec_id")).distinct()
    )
    prints = vectors.select(
        "vec_id", F.xxhash64("embedding").alias("print"), F.xxhash64(F.lit(1), "embedding").alias("print2")
    )
    members = written(members.withColumnRenamed("component", "found").join(prints, "vec_id"), "vector-members")
    same = ["found", "print", "print2"]
    distinct = written(
        members.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    sizes = distinct.groupBy("found").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    # Every pair of blocks is one task; a vector goes to all tasks of its block. Groups of one
    # block share tasks, as there may be very many of them.
    shared = F.pmod(F.xxhash64("found"), F.lit(math.ceil((distinct.count() + 1) / BLOCK_VECTORS)))
    dealt = (
        distinct.join(sizes, "found")
        .withColumn("task", F.when(F.col("blocks") > 1, F.col("found")).otherwise(shared))
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .select("task", "i", "j", "found", "vec_id", "copies", "own")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("found")
        unit, width = _unit(group.column("embedding").combine_chunks())
        found, ids, copies, own = (group.column(c).to_numpy() for c in ("found", "vec_id", "copies", "own"))
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        n, low = np.zeros(len(own), dtype=np.int64), ids.copy()
        ends = [0, *(np.flatnonzero(np.diff(found)) + 1).tolist(), len(found)]
        for rows in map(slice, ends[:-1], ends[1:]):
            n[rows], top = _compared(unit[rows], width[rows], copies[rows], own[rows] == i, own[rows] == j, cosine)
            low[rows] = ids[rows][top]
        return pa.table({"vec_id": ids, "n": n, "low": low})

    compared = written(
        dealt.join(vectors, "vec_id").groupBy("task", "i", "j").applyInArrow(compare, "vec_id long, n long, low long"),
        "vector-links",
    )
    components = connected_components(compared, "vec_id", "low").withColumnRenamed("node", "vec_id")
    counted = (
        distinct.join(compared.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id")
        .join(components, "vec_id", "left")
        .select(*same, (F.col("n") + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("component"))
    )
    return members.join(counted, same).select("vec_id", "n", "component")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
