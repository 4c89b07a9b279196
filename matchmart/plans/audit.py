"""Audits over staging and the layers: row counts and the two-teams-per-match rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.plans.staging import STAGING_TABLES, Staging
from matchmart.plans.specs import SPECS


def row_count_report(st: Staging, tables: Mapping[str, DataFrame]) -> DataFrame:
    """layer, table_name, rows for the staging tables (repeats counted) and every layer table."""
    parts = [
        st.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("staging").alias("layer"), F.lit(t).alias("table_name"), "rows"
        )
        for t in STAGING_TABLES
    ]
    parts += [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(SPECS[n].layer).alias("layer"), F.lit(n).alias("table_name"), "rows"
        )
        for n, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def teams_per_match(rel_match: DataFrame, rel_match_team: DataFrame) -> DataFrame:
    """match_id, nb_teams for every match whose number of match-team rows is not 2."""
    counts = rel_match_team.groupBy("match_id").agg(F.count(F.lit(1)).alias("nb_teams"))
    m = rel_match.select("match_id").join(counts, "match_id", "left")
    nb = F.coalesce(F.col("nb_teams"), F.lit(0)).cast("long")
    return m.select("match_id", nb.alias("nb_teams")).where(F.col("nb_teams") != 2)
