"""Lineage cuts in the cluster's shared checkpoint folder.

``reliable_checkpoint`` writes a DataFrame once as Parquet under ``spark.checkpoint.dir`` and
returns a DataFrame reading those files.  Unlike ``DataFrame.checkpoint`` on an unpersisted
frame, the plan is computed a single time, and the files survive the loss of any executor.
``ScratchFrames`` does the same for loops whose earlier frames are soon no longer read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")


def _new_path(spark: SparkSession, label: str) -> str:
    return f"{checkpoint_root(spark)}/matchmart-frames/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame, label: str = "frame") -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it back."""
    path = _new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchFrames:
    """Frames written by one computation, which deletes them once nothing reads them any more.

    ``keep_last(n)`` deletes all but the newest n; leaving the ``with`` block deletes the rest, so
    a result that is still lazy must be written elsewhere first.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label = spark, label
        self.paths: list[str] = []

    def __enter__(self) -> "ScratchFrames":
        return self

    def __exit__(self, *_) -> None:
        self.keep_last(0)

    def write(self, df: DataFrame) -> DataFrame:
        path = _new_path(self.spark, self.label)
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_last(self, n: int) -> None:
        old, self.paths = self.paths[:len(self.paths) - n], self.paths[len(self.paths) - n:]
        for path in old:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
