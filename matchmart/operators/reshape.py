"""Wide-to-long reshaping without repeated scans.

A repeating column group (30 rounds, 3 map slots, 9 veto steps, 2 sides) becomes rows with one
``inline(array(struct, ...))`` generator, so the wide table is scanned once and no shuffle is
needed; cleaning expressions are then applied once to the long form instead of once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


def unpivot_groups(
    df: DataFrame,
    keep: Sequence[str | Column],
    groups: Sequence[Mapping[str, object]],
    index: str = "idx",
    index_values: Sequence[int] | None = None,
) -> DataFrame:
    """Turn N groups of columns into N rows per input row.

    ``groups[i]`` maps an output field name to a column name, a Column or a literal; every
    group must give the same fields with compatible types.  ``index`` numbers the groups with
    ``index_values`` (default 1..N).  Rows are not filtered: apply the keep rule afterwards.
    """
    if not groups:
        raise ValueError("unpivot_groups needs at least one group")
    fields = list(groups[0].keys())
    for g in groups:
        if list(g.keys()) != fields:
            raise ValueError("every group must define the same fields in the same order")
    values = list(index_values) if index_values is not None else list(range(1, len(groups) + 1))
    structs = [
        F.struct(F.lit(v).cast("int").alias(index), *[_as_col(g[f]).alias(f) for f in fields])
        for v, g in zip(values, groups)
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def unpivot_sequence(
    df: DataFrame,
    keep: Sequence[str | Column],
    steps: Sequence[Mapping[str, object]],
    index: str = "step",
) -> DataFrame:
    """Named columns become an ordered sequence of actions.

    Each step maps fields (for example the cell column, a constant action type and the acting
    side) to columns or literals; step numbers follow the list, gaps are left to the caller's
    filter so that numbering never shifts.
    """
    return unpivot_groups(df, keep, steps, index=index)


def mirror_sides(
    df: DataFrame,
    keep: Sequence[str | Column],
    side1: Mapping[str, object],
    side2: Mapping[str, object],
    slot: str = "slot",
) -> DataFrame:
    """One row per side of a two-sided row, own and opposing columns swapped.

    ``side1`` gives the fields as seen from side 1, ``side2`` the same fields from side 2;
    the output has ``slot`` 1 and 2.
    """
    return unpivot_groups(df, keep, [side1, side2], index=slot)
