"""Ordered sequences within groups, without sending a whole group through one task.

``running_totals`` numbers the rows of each group in a total order and carries running sums.
A plain ``Window.partitionBy(group)`` would put a hot group (a team holding a third of all
rows, say) into a single task.  Here the rows are range-partitioned on (group, order), so a hot
group is split across many partitions; each partition computes local running values per group,
small per-partition summaries give each piece its offset, and a join adds it back.

The range boundaries come from sampling, so the tagged rows are checkpointed once: every later
step then sees the same assignment of rows to partitions, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.sources.checkpoint import reliable_checkpoint

_PID = "_seq_pid"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    index: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index`` (1, 2, ... within each group in ``order_cols`` order) and running sums.

    ``order_cols`` must make the order total within a group.  ``sums`` maps an output name to a
    numeric column; the output holds its running sum up to and including the row.  With no
    ``group_cols`` the whole table is one sequence (a distributed global rank).
    """
    sums = dict(sums or {})
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value_cols = {f"_seq_v_{i}": c for i, c in enumerate(sums.values())}
    staged = df.select("*", *[c.alias(k) for k, c in value_cols.items()])
    ordered = staged.repartitionByRange(n, *group_cols, *order_cols).withColumn(
        _PID, F.spark_partition_id()
    )
    tagged = reliable_checkpoint(ordered, "sequence")

    local_w = (
        Window.partitionBy(_PID, *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.select(
        "*",
        F.count(F.lit(1)).over(local_w).alias("_seq_n"),
        *[F.sum(k).over(local_w).alias(f"{k}_run") for k in value_cols],
    )
    summary = tagged.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("_seq_pn"), *[F.sum(k).alias(f"{k}_p") for k in value_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        _PID,
        *group_cols,
        F.coalesce(F.sum("_seq_pn").over(before), F.lit(0)).alias("_seq_off"),
        *[F.sum(f"{k}_p").over(before).alias(f"{k}_off") for k in value_cols],
    )
    cond = [local[_PID] == offsets[_PID]] + [local[g].eqNullSafe(offsets[g]) for g in group_cols]
    joined = local.join(offsets, cond, "inner")
    out_cols = [local[c] for c in df.columns]
    out_cols.append((offsets["_seq_off"] + local["_seq_n"]).cast("long").alias(index))
    for (name, _), k in zip(sums.items(), value_cols):
        out_cols.append(
            (F.coalesce(offsets[f"{k}_off"], F.lit(0)) + F.coalesce(local[f"{k}_run"], F.lit(0))).alias(name)
        )
    return joined.select(*out_cols)
