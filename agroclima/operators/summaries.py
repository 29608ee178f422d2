"""Column summaries: exact five-number summaries, category tops and approximate quantiles.

Exact quartiles at scale
------------------------
Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a summary of a raw table would end in one task holding a whole column. The
exact summary here never does that:

1. One aggregate per (group, column) yields the count, min, max, mean, missing count and
   a KLL quantile sketch, merged in two levels (map partitions into buckets, then the
   buckets), so no final merge reads one sketch per map task.
2. Each order statistic the interpolation needs gets nested candidate brackets: the
   sketch's values at its rank plus and minus 0.5 %, plus and minus 5 %, and finally
   [min, max].
3. The column is folded into distinct values with their multiplicity, and one exact
   pass counts, for every candidate, the values below it and up to its top. The
   narrowest candidate that provably contains the order statistic is kept; [min, max]
   always does, so the result is exact whatever the sketch's error, and with a correct
   sketch a bracket holds about 1 % of the column, not the column.
4. A running count over the chosen bracket's distinct values finds the exact order
   statistic, and the quartile interpolates between adjacent order statistics at
   zero-based position (n - 1) p, as R's default and Spark's ``percentile`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclima.functions.numbers import present

QUARTILES: tuple[float, ...] = (0.25, 0.5, 0.75)
# Rank margins of the sketch brackets tried before [min, max]: several times the KLL
# sketch's rank error, so the first bracket holds the order statistic in practice.
BRACKET_MARGINS: tuple[float, ...] = (0.005, 0.05)

SUMMARY_COLUMNS = ("column_name", "min", "q1", "median", "mean", "q3", "max", "missing")


def to_long(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., column_name, value) with NaN as NULL; one row per input cell."""
    typed = df.select(*group_cols, *[present(F.col(c).cast("double")).alias(c) for c in cols])
    return typed.unpivot(
        ids=list(group_cols), values=list(cols), variableColumnName="column_name",
        valueColumnName="value",
    )


def exact_summary(
    df: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str] = (),
    probs: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Per (group, column): min, quantiles at ``probs``, mean, max and missing count.

    NULL and NaN are missing and left out of the statistics; with nothing present all
    statistics are NULL. Quantiles are exact (see the module notes). Output columns:
    ``group_cols``, ``column_name``, ``min``, ``q<i>`` per prob, ``mean``, ``max``,
    ``missing``.
    """
    g = list(group_cols)
    keys = [*g, "column_name"]
    long = to_long(df, cols, g).withColumn(
        "_bucket", F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN))
    )
    v = F.col("value")

    # Column statistics and a KLL sketch, merged in two levels like approx_quantiles.
    level1 = long.groupBy(*keys, "_bucket").agg(
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("missing"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(v).alias("total"),
        F.kll_sketch_agg_double(v, KLL_K).alias("_sketch"),
    )
    stats = level1.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("missing").alias("missing"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean"),
        F.kll_merge_agg_double("_sketch", KLL_K).alias("_sketch"),
    )

    # One target per order statistic the interpolation needs (two per prob), each with
    # nested candidate brackets: sketch quantiles at rank +- each margin, then [min, max].

    def sketch_at(rank: float):
        return F.kll_sketch_get_quantile_double(F.col("_sketch"), F.lit(min(1.0, max(0.0, rank))))

    targets = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        lo_pos = F.floor(h).cast("long")
        hi_pos = F.least(lo_pos + 1, F.col("n") - 1)
        for side, pos in (("lo", lo_pos), ("hi", hi_pos)):
            # Both positions lie within 1/n of rank p, far inside every margin.
            fields = [F.lit(f"{i}{side}").alias("target"), pos.alias("k")]
            for c, m in enumerate(BRACKET_MARGINS):
                fields += [
                    sketch_at(p - m).alias(f"lo{c}"),
                    sketch_at(p + m).alias(f"hi{c}"),
                ]
            last = len(BRACKET_MARGINS)
            fields += [F.col("min").alias(f"lo{last}"), F.col("max").alias(f"hi{last}")]
            targets.append(F.struct(*fields))
    target_rows = stats.filter(F.col("n") > 0).select(
        *keys, F.explode(F.array(*targets)).alias("t")
    ).select(*keys, "t.*")
    candidates = range(len(BRACKET_MARGINS) + 1)

    # Multiplicity of each distinct value: repeated lab values and measurements fold
    # map-side, so everything below works on distinct values, not on rows.
    counts = long.filter(v.isNotNull()).groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("mult")
    )
    # Exact check of every candidate bracket: values below it and up to its top. Targets
    # are (groups x columns x 2 per prob) rows, a size fixed by the request.
    matched = counts.join(F.broadcast(target_rows), keys)
    sums = [F.first("k").alias("k")]
    for c in candidates:
        sums += [
            F.first(f"lo{c}").alias(f"lo{c}"),
            F.first(f"hi{c}").alias(f"hi{c}"),
            F.coalesce(F.sum(F.when(v < F.col(f"lo{c}"), F.col("mult"))), F.lit(0)).alias(f"below{c}"),
            F.coalesce(F.sum(F.when(v <= F.col(f"hi{c}"), F.col("mult"))), F.lit(0)).alias(f"upto{c}"),
        ]
    checked = matched.groupBy(*keys, "target").agg(*sums)

    # The narrowest candidate that provably holds the order statistic; [min, max]
    # always does.
    def pick(name):
        expr = None
        for c in candidates:
            ok = (F.col(f"below{c}") <= F.col("k")) & (F.col(f"upto{c}") >= F.col("k") + 1)
            value = F.col(f"{name}{c}")
            expr = F.when(ok, value) if expr is None else expr.when(ok, value)
        return expr

    chosen = checked.select(
        *keys, "target", "k",
        pick("lo").alias("b_lo"), pick("hi").alias("b_hi"), pick("below").alias("below"),
    )
    in_bracket = (
        counts.join(F.broadcast(chosen), keys)
        .filter((v >= F.col("b_lo")) & (v <= F.col("b_hi")))
        .select(*keys, "target", "k", "below", "value", "mult")
    )
    w = Window.partitionBy(*keys, "target").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = in_bracket.withColumn("reach", F.col("below") + F.sum("mult").over(w))
    picked = (
        ranked.filter(F.col("reach") >= F.col("k") + 1)
        .groupBy(*keys, "target")
        .agg(F.min("value").alias("x"))
    )
    order_stats = picked.groupBy(*keys).pivot(
        "target", [f"{i}{s}" for i in range(len(probs)) for s in ("lo", "hi")]
    ).agg(F.first("x"))

    out = stats.drop("_sketch").join(order_stats, keys, "left")
    if not g:
        # An empty table has its columns' rows too.
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        out = names.join(out, "column_name", "left").fillna({"missing": 0})
    qcols = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        frac = h - F.floor(h)
        lo, hi = F.col(f"{i}lo"), F.col(f"{i}hi")
        qcols.append((lo + frac * (hi - lo)).alias(f"q{i}"))
    return out.select(
        *keys,
        F.when(F.col("n") > 0, F.col("min")).alias("min"),
        *qcols,
        "mean",
        F.when(F.col("n") > 0, F.col("max")).alias("max"),
        F.col("missing").cast("long").alias("missing"),
    )


def five_number_summary(
    df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Min, quartiles, mean, max and missing count per column (and group)."""
    s = exact_summary(df, cols, group_cols, QUARTILES)
    return s.select(
        *group_cols, "column_name", "min", F.col("q0").alias("q1"),
        F.col("q1").alias("median"), "mean", F.col("q2").alias("q3"), "max", "missing",
    )


def category_summary(
    df: DataFrame, col: str, top: int = 6, group_cols: Sequence[str] = (),
    other_label: str = "(Other)", count_name: str = "rows",
) -> DataFrame:
    """The ``top`` commonest values of ``col`` (ties by value) and the rest pooled.

    The counts are a partial/final aggregate; the ranking window runs over one row per
    distinct value, and the remainder is a second small aggregate.
    """
    g = list(group_cols)
    counts = df.groupBy(*g, col).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*g).orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_first())
    ranked = counts.withColumn("_rank", F.row_number().over(w))
    kept = ranked.filter(F.col("_rank") <= top).select(*g, col, count_name)
    rest = (
        ranked.filter(F.col("_rank") > top)
        .groupBy(*g)
        .agg(F.sum(count_name).alias(count_name))
        .select(*g, F.lit(other_label).alias(col), count_name)
    )
    return kept.unionByName(rest)


# KLL sketch size: normalized rank error about 0.2 % at k = 2000.
KLL_K = 2000
# Map partitions merged per first-level sketch; the second level merges the buckets.
MERGE_FAN_IN = 1024


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    group_cols: Sequence[str] = (),
    k: int = KLL_K,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Approximate quantiles of each column (per group), one output row per column.

    Mergeable KLL sketches are combined in two levels: each map partition contributes
    one sketch per column to the bucket ``partition id mod fan_in``, and the buckets are
    merged per column. A final merge therefore reads at most ``fan_in`` sketches, however
    many map tasks the scan has, and no rows are shuffled, only sketches. ``present``
    counts the non-NULL, non-NaN values exactly; quantiles are NULL when it is 0.
    Output: ``group_cols``, ``column_name``, ``present``, ``q`` (one value per prob).
    """
    g = list(group_cols)
    values = df.select(
        *g,
        *[present(F.col(c).cast("double")).alias(c) for c in cols],
        F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_bucket"),
    )
    level1 = values.groupBy(*g, "_bucket").agg(
        *[F.count(c).alias(f"{c}__n") for c in cols],
        *[F.kll_sketch_agg_double(c, k).alias(f"{c}__s") for c in cols],
    )
    merged = level1.groupBy(*g).agg(
        *[F.sum(f"{c}__n").alias(f"{c}__n") for c in cols],
        *[F.kll_merge_agg_double(f"{c}__s", k).alias(f"{c}__s") for c in cols],
    )

    def quantiles(c: str):
        return F.array(
            *[
                F.when(
                    F.col(f"{c}__n") > 0,
                    F.kll_sketch_get_quantile_double(F.col(f"{c}__s"), F.lit(float(p))),
                )
                for p in probs
            ]
        )

    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(f"{c}__n", F.lit(0)).cast("long").alias("present"),
                quantiles(c).alias("q"),
            )
            for c in cols
        ]
    )
    return merged.select(*g, F.explode(rows).alias("r")).select(*g, "r.*")


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report by ``keys``, ascending; do it once, just before writing."""
    return df.orderBy(*keys)


def row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row with the row count of each named stage, combined by a pivot."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
        for name, df in stages.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    names = list(stages)
    return union.groupBy().pivot("stage", names).agg(F.first("n")).select(
        *[F.col(n).cast("long").alias(n) for n in names]
    )
