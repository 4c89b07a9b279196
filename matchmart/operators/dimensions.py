"""Dimension builders shared by the normalised and warehouse layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import blank_to_null
from matchmart.operators.sequence import running_totals


def conform_dimension(sources: Sequence[tuple[DataFrame, Sequence[str]]], name: str) -> DataFrame:
    """Distinct trimmed, non-blank values gathered from several columns of several tables.

    Each table is read once: its columns are folded into one with ``explode(array(...))``,
    de-duplicated map-side, and the tables are then unioned and de-duplicated again.
    Comparison is case-sensitive and trims U+0020 only.
    """
    parts = []
    for df, cols in sources:
        vals = df.select(F.explode(F.array(*[blank_to_null(c) for c in cols])).alias(name))
        parts.append(vals.where(F.col(name).isNotNull()).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def with_surrogate_key(df: DataFrame, order_col: str, key: str) -> DataFrame:
    """Number rows 1, 2, 3, ... in ascending binary order of ``order_col`` (distinct values).

    Equal input always gives equal keys.  The numbering is a distributed rank (see
    ``running_totals``), so a large dimension is never sorted in one task.
    """
    ranked = running_totals(df, [], [order_col], index="_rank")
    return ranked.select(F.col("_rank").cast("int").alias(key), *[c for c in df.columns])


def labelled_dimension(
    keys: Sequence[DataFrame], labels: DataFrame, key: str, label: str
) -> DataFrame:
    """Union natural keys from several sources and attach the greatest non-NULL label.

    ``keys`` are one-column DataFrames named ``key``; ``labels`` has ``key`` and ``label``.
    NULL keys are skipped.  The label is the binary-order maximum, NULL when none.
    """
    parts = [k.select(F.col(key), F.lit(None).cast("string").alias(label)) for k in keys]
    parts.append(labels.select(key, label))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))


def date_spine(df: DataFrame, date_col: str, name: str = "full_date") -> DataFrame:
    """Every day from the minimum to the maximum of ``date_col``, both included.

    No non-NULL date gives no rows.  The bounds are one aggregate row; the days are generated
    by ``explode(sequence(lo, hi))`` on that row, so the output is bounded by the span.
    """
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 day"))).alias(name)
    )


def lookup(
    df: DataFrame, dim: DataFrame, expr: Column, dim_key: str, dim_id: str, out: str, how: str = "inner"
) -> DataFrame:
    """Attach ``dim[dim_id]`` as ``out`` by matching ``expr`` to ``dim[dim_key]``.

    Unmatched rows vanish for ``inner`` and get NULL for ``left``.  The join strategy is left to
    adaptive execution, which broadcasts the dimension when its measured size is small.
    """
    tmp = f"_lk_{out}"
    d = dim.select(F.col(dim_key).alias(tmp), F.col(dim_id).alias(out))
    return df.withColumn(tmp, expr).join(d, tmp, how).drop(tmp)
