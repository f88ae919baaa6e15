"""Session settings and the shared scratch location.

Jobs never pick a machine-local temporary folder.  Anything they must
materialise (checkpoints that cut lineage, stream checkpoints, staged tables)
goes under the session's checkpoint directory, which on a cluster is a shared
filesystem named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins from runtime sizes
# (so a side is only broadcast once its measured size is small) and splits
# skewed shuffle partitions; UTC keeps date and window arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Checkpoints that cut lineage (dense ids, rankings) are deleted once no
    # DataFrame refers to them, so the shared folder does not fill up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "recflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    ``spark.checkpoint.dir`` or ``setCheckpointDir`` names it.  Where neither
    did, a session whose driver and executors are one local process gets a
    temporary folder.  On a cluster that folder would be another one on every
    machine, so there the call raises.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if re.fullmatch(r"local(\[.*\])?", context.master) is None:
            raise RuntimeError(
                "No checkpoint directory: set spark.checkpoint.dir to a shared "
                "folder (or call sparkContext.setCheckpointDir) before running "
                "jobs that materialise intermediate results.")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="recflow-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/recflow/{name}-{uuid.uuid4().hex[:12]}"
