"""End-to-end rules on the hand-made exports: every count and KPI row was worked out by hand."""

from decimal import Decimal

import pytest


REL_COUNTS = {"rel_team": 5, "rel_map": 6, "rel_event": 4, "rel_match": 3, "rel_match_team": 5, "rel_match_map": 4,
              "rel_veto_action": 12, "rel_economy_round": 2, "rel_player": 3, "rel_player_map": 3}
DWH_COUNTS = {"dim_team": 5, "dim_map": 6, "dim_event": 4, "fact_match": 2, "fact_match_map": 3,
              "fact_veto_action": 10, "fact_economy_round": 3, "fact_player_map": 3, "dim_date": 3, "dim_player": 2,
              "fact_team_map_result": 6, "fact_player_map_star": 3}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_thresholds_are_inclusive(spark):
    from matchmart.plans.kpi import _win_stats
    from pyspark.sql import functions as F

    rows = [("A", True)] * 25 + [("A", False)] * 25 + [("B", True)] * 49
    df = spark.createDataFrame(rows, "team_name string, is_winner boolean")
    kept = _win_stats(df, ["team_name"]).where(F.col("games") >= 50).select("team_name").collect()
    assert [r[0] for r in kept] == ["A"]
