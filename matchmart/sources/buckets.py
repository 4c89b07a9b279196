"""Tables stored in hash buckets of a shared key, so that joins on it need no shuffle.

All tables of one ``BucketStore`` are cut by the same key into the same number of buckets, each one
sorted file.  Spark then joins and groups them by that key bucket by bucket.  The number of buckets is
part of the folder's name, so any later session can open the files as they were written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BucketStore:
    """Bucketed tables under ``{root}/{key}-{buckets}/``.

    ``buckets`` defaults to the session's shuffle partitions, which are sized for the data.  The key
    should have no value that holds a large share of the rows, as a bucket is read by one task.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None):
        self.spark, self.key = spark, key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = f"{root.rstrip('/')}/{key}-{self.buckets}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as table ``name``, which must not exist yet, and read it back."""
        entry = f"{name}_{uuid.uuid4().hex}"
        rows = df.repartition(self.buckets, self.key)  # the rows of a bucket meet in one task, which writes one file
        rows.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key).option("path", f"{self.path}/{name}").saveAsTable(entry)
        return self.spark.table(entry)

    def read(self, name: str) -> DataFrame:
        """Open a table that this or another session has written."""
        path, entry = f"{self.path}/{name}", f"{name}_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
        layout = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE {entry} ({columns}) USING parquet {layout} LOCATION '{path}'")
        return self.spark.table(entry)
