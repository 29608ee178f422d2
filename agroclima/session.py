"""Shared-storage helpers: where jobs keep checkpoints and intermediate tables.

Operators never create a session or change its settings. Jobs that cut lineage or
keep restart state put it under the shared folder named by ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode (tests, a laptop) is a
fresh private folder created and recorded in the setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    On a cluster the folder must be configured (it has to be visible to every
    executor). In local mode an unset folder is created once per session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints"
        )
    root = tempfile.mkdtemp(prefix="agroclima-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:  # a session without a SparkContext (Spark Connect)
        pass
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Changes when a file under ``paths`` is added, removed or replaced."""
    row = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
        .agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"))
        .first()
    )
    return str(row["h"])


class RunLog:
    """Records which steps of a restartable job finished, in shared storage.

    Each finished step leaves one small record under ``<root>/_steps``. A run that stopped is
    taken up again by the next one with the same root and ``inputs`` (a text that names
    what the results depend on): recorded steps are skipped. With other inputs, or after
    ``finish``, a new run begins and every step is done afresh. A step is recorded only
    after its output was committed, so a stop between the two simply redoes the step.
    """

    SCHEMA = "step string, run string, inputs string, finished boolean"

    def __init__(self, spark: SparkSession, root: str, inputs: str = ""):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_steps"
        self.inputs = inputs
        # The first record creates the folder, so looking a step up never meets a missing path.
        self._record("_root", "", False)
        # One record per step: a handful of rows, read once per run.
        rows = (
            spark.read.schema(self.SCHEMA)
            .option("recursiveFileLookup", "true")
            .json(self.path)
            .collect()
        )
        last = next((r for r in rows if r["step"] == "_run"), None)
        if last is not None and last["inputs"] == inputs and not last["finished"]:
            self.run = last["run"]
        else:
            self.run = uuid.uuid4().hex
            self._record("_run", self.run, False)
        self._done = {r["step"] for r in rows if r["run"] == self.run}

    def _record(self, step: str, run: str, finished: bool) -> None:
        # Record folders must not start with '_' or '.', which Spark treats as hidden.
        self.spark.createDataFrame([(step, run, self.inputs, finished)], self.SCHEMA).coalesce(
            1
        ).write.mode("overwrite").json(f"{self.path}/step-{step}")

    def done(self, step: str) -> bool:
        return step in self._done

    def mark(self, step: str) -> None:
        self._record(step, self.run, False)
        self._done.add(step)

    def finish(self) -> None:
        """Close the run: the next one starts afresh."""
        self._record("_run", self.run, True)
