"""Publishing sinks: write a result, then serve it from what was written.

Reading the result back from storage, with the schema it was computed with, cuts the
lineage (later actions do not recompute the job) and proves the written files hold
exactly the returned rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from agroclima.session import RunLog
from agroclima.sources.delimited import READ_FORMAT, write_delimited


def publish_delimited(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    sep: str = ";",
    log: RunLog | None = None,
) -> DataFrame:
    """Write ``df`` as header CSV at ``path`` (replacing earlier output), rows sorted by
    ``order_by``; return the written table read with ``df``'s schema.

    With a run ``log``, an output the log records as finished is kept as it is, and a
    new output is recorded once written.
    """
    schema = df.schema
    step = _step_name(path)
    if log is None or not log.done(step):
        write_delimited(df, path, sep=sep, order_by=order_by)
        if log is not None:
            log.mark(step)
    return spark.read.schema(schema).options(**READ_FORMAT).csv(path, sep=sep, enforceSchema=True)


def publish_parquet(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    log: RunLog | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned) and read it back with
    the original column order; ``log`` works as in ``publish_delimited``."""
    columns = df.columns
    step = _step_name(path)
    if log is None or not log.done(step):
        if partition_by:
            # Each partition's rows meet first, so it gets a few files, not one per task.
            writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(path)
        if log is not None:
            log.mark(step)
    return spark.read.parquet(path).select(*columns)


def _step_name(path: str) -> str:
    """A run-log step name from an output path: its last two path parts."""
    parts = [p for p in path.rstrip("/").split("/") if p]
    return "__".join(parts[-2:]).replace(":", "_")
