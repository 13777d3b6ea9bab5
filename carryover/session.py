"""Session construction and shared scratch locations.

Jobs never create machine-local temporary folders. Anything they must
materialise (a new version of a keyed table, a cut in a long lineage,
a streaming checkpoint) goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session, where every task shares the
machine, gets a temporary folder when that setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app: str = "carryover",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; a cluster
    session without it raises, or returns None unless ``required``.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write intermediate versions need a shared folder")
        value = tempfile.mkdtemp(prefix="carryover-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def mounted_path(folder: str) -> str:
    """The folder as a path that Python code on every worker can open; created if missing."""
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"workers write to this folder themselves, so it must be mounted, not {where.scheme}://")
    os.makedirs(where.path, exist_ok=True)
    return where.path


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder.

    Used where an expensive intermediate (an aggregate over the largest
    table) is read by several later passes: it is computed once, written
    reliably, and survives the loss of the executors that produced it.
    """
    folder = shared_dir(df.sparkSession)
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
