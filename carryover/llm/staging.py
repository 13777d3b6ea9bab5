"""Shared-folder staging for jobs that read an intermediate result several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carryover.session import new_run_dir, shared_dir

__all__ = ["new_run_dir", "staged"]


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and go on from there.

    The files survive lost executors, and Spark removes them when the frame is
    no longer used. Raises if the session names no ``spark.checkpoint.dir``.
    """
    folder = shared_dir(df.sparkSession)
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return df.checkpoint()
