"""Published layers: write-audit-publish on plain Parquet.

A layer lives under ``{root}/{layer}/``.  Every build writes into its own run folder
``runs/{run_id}/{table}`` and, only after all of its checks pass, creates the marker file
``runs/{run_id}/_PUBLISHED``.  Readers always take the newest run that carries the marker, so
they see one complete version; a build that stops or fails leaves an unmarked run folder
that no reader looks at, and a rerun simply starts a new run.  Marker creation is a single
file create on the cluster file system.  Run ids sort by UTC time.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MARKER = "_PUBLISHED"


class _FS:
    """Minimal Hadoop file-system access through the session's JVM."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), False).close()

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory()]


class LayerRun:
    """One build attempt of a layer: tables are written apart from the published version."""

    def __init__(self, store: "LayerStore", layer: str, run_id: str):
        self.store = store
        self.layer = layer
        self.run_id = run_id
        self.path = f"{store.root}/{layer}/runs/{run_id}"
        self.rows: dict[str, int] = {}

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run, count its rows on the way, read it back."""
        obs = Observation(f"rows_{self.layer}_{name}_{self.run_id}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self.table_path(name))
        self.rows[name] = int(obs.get["rows"])
        return self.store.spark.read.parquet(self.table_path(name))

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.table_path(name))

    def publish(self) -> None:
        """Make this run the published version of its layer."""
        self.store.fs.touch(f"{self.path}/{MARKER}")


class LayerStore:
    """Root folder holding published layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FS(spark)

    def new_run(self, layer: str) -> LayerRun:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return LayerRun(self, layer, f"{stamp}-{uuid.uuid4().hex[:8]}")

    def published_run(self, layer: str) -> LayerRun | None:
        """The newest run of ``layer`` that carries the publish marker, or None."""
        runs = sorted(self.fs.list_dirs(f"{self.root}/{layer}/runs"), reverse=True)
        for r in runs:
            if self.fs.exists(f"{self.root}/{layer}/runs/{r}/{MARKER}"):
                return LayerRun(self, layer, r)
        return None

    def read(self, layer: str, table: str) -> DataFrame:
        run = self.published_run(layer)
        if run is None:
            raise FileNotFoundError(f"layer {layer!r} has no published version under {self.root}")
        return run.read(table)

    def read_layer(self, layer: str, tables: list[str]) -> dict[str, DataFrame]:
        run = self.published_run(layer)
        if run is None:
            raise FileNotFoundError(f"layer {layer!r} has no published version under {self.root}")
        return {t: run.read(t) for t in tables}
