"""Streaming results that are kept current by writing changed rows only.

Each micro-batch compares the keys that it touched with their stored rows and writes those that differ to
``{output}/changes_{batch}``.  A retried batch compares with the batches before it and so writes the same
rows again in the same place.  The current result is the newest row of every key; every so many batches it
is also written whole, so a reader never has more than that many files of changes to merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmart.streaming.aggregates import ROCKSDB, STATE_STORE

WHOLE_EVERY = 50


def _written(spark: SparkSession, output: str, kind: str) -> list[int]:
    """Batches whose folder of this kind is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(output).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(s.getPath().getParent().getName()) for s in fs.globStatus(path(f"{output}/{kind}_*/_SUCCESS")) or []]
    return sorted(int(name.removeprefix(f"{kind}_")) for name in found)


def read_latest(spark: SparkSession, output: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The newest row of every key, as of all batches or those ``before`` one; None if there is no batch."""
    known = lambda kind: [b for b in _written(spark, output, kind) if before is None or b < before]
    whole = known("whole")[-1:]
    parts = [(b, f"{output}/whole_{b:012d}") for b in whole] + [(b, f"{output}/changes_{b:012d}") for b in known("changes") if not whole or b > whole[0]]
    rows = None
    for batch, path in parts:
        part = spark.read.parquet(path).withColumn("_batch", F.lit(batch))
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        return None
    columns = [c for c in rows.columns if c != "_batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), "_batch").alias("row")).select(*keys, "row.*")
    return newest.select(*columns)


def start_changes(
    agg: DataFrame, output: str, keys: Sequence[str], checkpoint: str, available_now: bool = True, whole_every: int = WHOLE_EVERY,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing the rows whose values changed; ``keys`` identify a row."""

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_latest(spark, output, keys, before=batch_id)
        if stored is not None:
            values = F.struct(*[c for c in batch.columns if c not in keys])
            old = stored.select(*keys, F.struct(*[c for c in batch.columns if c not in keys]).alias("_old"))
            batch = batch.join(old, list(keys), "left").where(F.col("_old").isNull() | ~values.eqNullSafe(F.col("_old"))).select(*batch.columns)
        batch.write.mode("overwrite").parquet(f"{output}/changes_{batch_id:012d}")
        if (batch_id + 1) % whole_every == 0:
            read_latest(spark, output, keys, before=batch_id + 1).write.mode("overwrite").parquet(f"{output}/whole_{batch_id:012d}")

    writer = agg.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = agg.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings of its start
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)
