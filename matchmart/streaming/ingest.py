"""Continuous ingest of landing CSV exports into an append-only staging table.

Each table has a landing folder where export files arrive.  The stream reads them with the
table's fixed all-text schema (taken from the header of the first file) in arrival order and
appends every record to a Parquet staging table through the file sink, whose commit log and
the checkpoint's offset log make each file land exactly once across stops and restarts.
Readers of the staging folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchmart.sources.csv_text import csv_options, read_header, text_schema


def landing_stream(spark: SparkSession, landing: str, header_file: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the CSV files of ``landing``, schema fixed by ``header_file``."""
    schema = text_schema(read_header(spark, header_file))
    reader = spark.readStream.options(**csv_options()).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing)


def start_ingest(
    stream: DataFrame, staging_path: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append ``stream`` to the Parquet table at ``staging_path``, progress kept in ``checkpoint``."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(staging_path)
