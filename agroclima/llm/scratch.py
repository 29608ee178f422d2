"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agroclima.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, whatever executor is
    lost, and nothing before them is computed twice.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
