"""Hard negatives for training an embedding model, by threshold joins over norm bounds.

An anchor's hard negatives are rows of another label that score almost as high as its
positives do. Anchors are compared with all rows in blocks. Inside a block, an inverted index
holds the leading dimensions of each row only: the others are left out as soon as the length
of what remains is too small to reach the threshold alone. Scores are summed dimension group
by dimension group; a row goes on while its sum and the lengths that remain can still reach
the threshold, and only such rows are scored in full. Thresholds start high and are lowered
for the anchors whose lists are not full yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroclima.llm.scratch import written

#: Rows, and anchors, in one block: at 64 dimensions about 50 MB each.
BLOCK = 200_000
#: Small tables are cut into up to so many blocks of at least ``LEAST`` rows.
SMALL_BLOCKS, LEAST = 32, 2_000
#: Dimensions of an index group, and anchors compared at a time.
GROUP, TOGETHER = 8, 64
#: Thresholds as shares of the highest score that lengths allow, the last one without bound.
LEVELS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, -2.0)
#: Quantised components are held within this bound, which no single-precision number reaches,
#: so that lengths stay finite. Scores are held within 64 bits.
LARGEST = 2.0**480
MOST = 2**63 - 1


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; short ones end in zeros."""
    column = column.combine_chunks()
    out = np.zeros((len(column), width))
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class Block:
    """Rows of a block, by dimension groups, with the length of what follows each group."""

    def __init__(self, rows: np.ndarray):
        pad = -rows.shape[1] % GROUP
        #: Dimensions that carry most come first, so that lengths run out early.
        self.order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
        self.rows = np.pad(rows[:, self.order], ((0, 0), (0, pad)))
        squares = np.square(self.rows).reshape(len(rows), -1, GROUP).sum(axis=2)
        #: Column k: length of a row from its group k on; the last column is 0.
        self.rest = np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))
        self._indexes: dict[float, tuple[np.ndarray, list[np.ndarray], np.ndarray]] = {}

    @cached_property
    def longest(self) -> float:
        return float(self.rest[:, 0].max(initial=0))

    def turned(self, anchors: np.ndarray) -> np.ndarray:
        """Anchors with their dimensions in this block's order."""
        return np.pad(anchors[:, self.order], ((0, 0), (0, self.rows.shape[1] - anchors.shape[1])))

    def _index(self, reach: float) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Index for thresholds of ``reach`` times an anchor's length.

        Returns the rows, those with most indexed groups first, so that the ones listed under
        a group come first; each group's values; and the lengths left out of the index.
        """
        if reach not in self._indexes:
            # Thresholds only fall, so earlier indexes aren't needed again.
            self._indexes.clear()
            groups = (self.rest[:, :-1] >= reach).sum(axis=1)
            rows = np.argsort(-groups, kind="stable")
            listed = [self.rows[rows[: (groups > k).sum()], k * GROUP : (k + 1) * GROUP] for k in range(groups.max(initial=0))]
            self._indexes[reach] = rows, listed, self.rest[rows, groups[rows]]
        return self._indexes[reach]

    def reaching(self, anchors: np.ndarray, reach: float) -> list[np.ndarray]:
        """For each anchor, the rows that may score ``reach`` times its length or more."""
        rows, listed, omitted = self._index(reach)
        length = np.sqrt(np.square(anchors).sum(axis=1))
        least = reach * length - 1e-9 * self.longest * length - 1e-3
        left = np.arange(len(rows))
        sums = np.zeros((len(anchors), len(rows)))
        for k, values in enumerate(listed):
            here = left[: np.searchsorted(left, len(values))]
            part = anchors[:, k * GROUP : (k + 1) * GROUP]
            sums[:, : len(here)] += part @ (values if len(here) == len(values) else values[here]).T
            # What a row can still gain: everything after this group, or after its last indexed one.
            after = np.where(left < len(values), self.rest[rows[left], k + 1], omitted[left])
            able = sums + length[:, None] * after >= least[:, None]
            stay = able.any(axis=0)
            if 2 * stay.sum() < len(left):
                left, sums = left[stay], sums[:, stay]
        able = sums + length[:, None] * omitted[left] >= least[:, None]
        return [rows[left[a]] for a in able]

    def scores(self, near: list[np.ndarray], anchors: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """Exact inner products of each anchor with its rows, held within 64 bits."""
        wanted = np.zeros(len(self.rows), dtype=bool)
        for rows in near:
            wanted[rows] = True
        place = np.cumsum(wanted) - 1
        # One product for all anchors: they mostly share their rows.
        products = anchors @ (self.rows if wanted.all() else self.rows[wanted]).T
        for rows, anchor, length, product in zip(near, anchors, lengths, products):
            yield self._exact(rows, anchor, length, product[place[rows]])

    def _exact(self, near: np.ndarray, anchor: np.ndarray, length: float, products: np.ndarray) -> np.ndarray:
        # No partial sum exceeds the product of the lengths, which tells what is exact.
        if self.longest * length < 2.0**52:
            return products.astype(np.int64)
        bound = self.rest[near, 0] * length
        out = np.zeros(len(near), dtype=np.int64)
        small, large = bound < 2.0**52, bound >= 2.0**62
        out[small] = products[small]
        between = ~small & ~large
        if between.any():
            out[between] = self.rows[near[between]].astype(np.int64) @ anchor.astype(np.int64)
        if large.any():
            whole = [int(x) for x in anchor]
            for i in np.flatnonzero(large):
                score = sum(int(x) * y for x, y in zip(self.rows[near[i]], whole))
                out[i] = max(-MOST, min(MOST, score))
        return out


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > n:
        places = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return places[np.lexsort((ids[places], -scores[places]))][:n]


FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "ceiling", "vec_id", "score")])


def _search(rows: pa.Table, anchors: pa.Table, n: int, percent: int) -> pa.Table:
    """The block's ``n`` best rows for each window of each anchor.

    An anchor without ``ceilings`` has one window: rows of its own label, itself left out.
    Otherwise each ceiling c is a window: rows of other labels that score c at most, and
    ``percent`` of c at least.
    """
    if anchors.column("anchor_ceilings").null_count < len(anchors):
        return _search_together(rows, anchors, n, percent)
    # Rows of other labels can't be positives, so each label is searched by itself.
    labels, own_label = rows.column("label").to_numpy(), anchors.column("anchor_label").to_numpy()
    order, own_order = np.argsort(labels, kind="stable"), np.argsort(own_label, kind="stable")
    found = [FOUND.empty_table()]
    for label in np.intersect1d(labels, own_label):
        a, b = (np.searchsorted(labels, label, side, sorter=order) for side in ("left", "right"))
        c, d = (np.searchsorted(own_label, label, side, sorter=own_order) for side in ("left", "right"))
        found.append(_search_together(rows.take(order[a:b]), anchors.take(own_order[c:d]), n, percent))
    return pa.concat_tables(found)


def _search_together(rows: pa.Table, anchors: pa.Table, n: int, percent: int) -> pa.Table:
    both = rows.column("parts"), anchors.column("anchor_parts")
    width = max(pc.max(pc.list_value_length(parts)).as_py() or 0 for parts in both)
    block = Block(matrix(both[0], width))
    turned = block.turned(matrix(both[1], width))
    # The block has its own copy of the vectors.
    del both
    rows = rows.drop_columns("parts")
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    own, own_label = anchors.column("anchor_vec_id").to_numpy(), anchors.column("anchor_label").to_numpy()
    # The lowest window fills last.
    ceilings = [c and sorted(c) for c in anchors.column("anchor_ceilings").to_pylist()]
    length = np.sqrt(np.square(turned).sum(axis=1))

    found: list[tuple[int, int | None, np.ndarray, np.ndarray]] = []
    todo = np.arange(len(own))
    for level in LEVELS:
        reach = level * block.longest
        # No threshold above an anchor's highest ceiling finds anything.
        now = [a for a in todo if ceilings[a] is None or level < 0 or reach * length[a] <= max(ceilings[a])]
        full = set()
        for start in range(0, len(now), TOGETHER):
            some = now[start : start + TOGETHER]
            reaching = block.reaching(turned[some], reach)
            for a, near, scores in zip(some, reaching, block.scores(reaching, turned[some], length[some])):
                same = labels[near] == own_label[a]
                fit = same & (ids[near] != own[a]) if ceilings[a] is None else ~same
                fit &= (scores >= reach * length[a]) | (level < 0)
                near, scores = near[fit], scores[fit]
                lists = []
                for ceiling in ceilings[a] or [None]:
                    inside = np.arange(len(near))
                    if ceiling is not None:
                        # Whole numbers without a bound: a hundred times a score may not fit.
                        floor = -(-percent * ceiling // 100)
                        inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
                    # Below the window's lower end there is nothing to wait for.
                    over = ceiling is not None and 100 * reach * length[a] <= percent * ceiling * (1 - 1e-9)
                    if len(inside) < n and not over and level >= 0:
                        break
                    inside = inside[best(scores[inside], ids[near[inside]], n)]
                    lists.append((a, ceiling, ids[near[inside]], scores[inside]))
                else:
                    full.add(a)
                    found += lists
        todo = np.array([a for a in todo if a not in full], dtype=np.int64)
        if not len(todo):
            break
    sizes = [len(f[2]) for f in found]
    return pa.table(
        {
            "anchor_id": pa.array(np.repeat(own[[f[0] for f in found]], sizes) if found else [], pa.int64()),
            "ceiling": pa.array([f[1] for f, size in zip(found, sizes) for _ in range(size)], pa.int64()),
            "vec_id": pa.array(np.concatenate([f[2] for f in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([f[3] for f in found]) if found else [], pa.int64()),
        }
    )


def _best_rows(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], n: int, percent: int) -> DataFrame:
    """Each anchor's ``n`` best rows a window, with their ``rank``, over all blocks."""
    row_blocks, anchor_blocks = blocks

    def dealt(one: str, n_own: int, other: str, n_other: int) -> dict[str, Column]:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        return {one: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)), other: every}

    left = rows.withColumns(dealt("i", row_blocks, "j", anchor_blocks))
    right = anchors.withColumns(dealt("j", anchor_blocks, "i", row_blocks)).select(
        *(F.col(name).alias(f"anchor_{name}") for name in ("i", "j", "vec_id", "label", "parts", "ceilings"))
    )
    found = (
        left.groupBy("i", "j")
        .cogroup(right.groupBy("anchor_i", "anchor_j"))
        .applyInArrow(lambda a, b: _search(a, b, n, percent), "anchor_id long, ceiling long, vec_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame,
    anchors: str | Column = "vec_id % 100 = 0",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Mine the rows of other labels that score almost as high as an anchor's positives.

    ``vectors`` needs ``vec_id`` and ``label`` (integers) and ``embedding`` (array of
    numbers); other columns are ignored. A component x counts as floor(scale * x), and a
    score is the inner product of such integers. An anchor's positives are the first
    ``positives`` other rows of its label, by falling score, then vec_id. For each of them the
    first ``negatives`` rows of other labels are returned that score no more than it does and
    at least ``percent`` of that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or vector, or with a
    null or non-finite component, take no part. Of several rows with one vec_id the smallest
    counts. Short vectors end in zeros. Scores are exact; those beyond 64 bits count as the
    largest number that fits.
    """
    anchors = F.expr(anchors) if isinstance(anchors, str) else anchors
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def quantised(x: Column) -> Column:
        # ``floor`` gives a long, which large components do not fit.
        x = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))
        return F.rint(x) - (F.rint(x) > x).cast("double") + F.lit(0.0)

    parts = F.transform("embedding", quantised)
    rows = written(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", parts.alias("parts"))).alias("row"))
        .select("vec_id", "row.*"),
        "labelled-vectors",
    )
    chosen = rows.where(anchors)
    counted = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(anchors).alias("anchors")).first()
    blocks = (
        max(-(-counted["rows"] // BLOCK), min(SMALL_BLOCKS, counted["rows"] // LEAST), 1),
        max(-(-counted["anchors"] // BLOCK), 1),
    )
    alone = F.lit(None).cast("array<long>").alias("ceilings")
    near = written(
        _best_rows(rows, chosen.select("*", alone), blocks, positives, percent).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    ceilings = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("ceilings"))
    hard = _best_rows(rows, chosen.join(ceilings, "vec_id"), blocks, negatives, percent)
    return near.join(
        hard.select(
            "anchor_id",
            F.col("ceiling").alias("positive_score"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            F.col("score").alias("negative_score"),
        ),
        ["anchor_id", "positive_score"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
