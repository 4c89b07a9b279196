"""What was known about each team before each map.

Everything earlier is counted by day first.  A team then has at most one row a day, however many maps it
plays, so running over its days is small work even for the busiest team, and a row of the same day can
never leak into another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.clean import date_key
from matchmart.operators.reshape import mirror_sides
from matchmart.plans.dwh import DwhLayer


def _earlier(days: Window) -> Window:
    return days.orderBy("date_sk").rowsBetween(Window.unboundedPreceding, -1)


def _record_before(results: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Rows and wins on earlier days, for every day on which the keys occur."""
    days = results.groupBy(*keys, "date_sk").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_winner").alias("w"))
    before = _earlier(Window.partitionBy(*keys))
    return days.select(*keys, "date_sk", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(prefix + name) for c, name in (("n", "games"), ("w", "wins"))])


def pre_match_features(dwh: DwhLayer) -> DataFrame:
    """One row per team and map: records on earlier days, days since the last of them, and the world rank.

    ``games`` and ``wins`` cover all earlier maps of the team, ``map_`` those on this map and ``met_`` those
    against this opponent.  Where a match has no rank for the team, its last known earlier one is carried
    forward, the smallest if that day has several.
    """
    results = dwh.fact_team_map_result.select("match_id", "map_id", "team_id", "opponent_id", "team_slot", "date_sk", "is_winner")
    ranks = mirror_sides(
        dwh.fact_match, ["match_id", "match_date"], {"team_id": F.col("team1_id"), "rank": F.col("rank_1")}, {"team_id": F.col("team2_id"), "rank": F.col("rank_2")},
        slot="team_slot")
    ranked_days = ranks.where("match_date is not null and rank is not null").groupBy("team_id", date_key("match_date").alias("date_sk")).agg(F.min("rank").alias("rank"))
    played = results.select("team_id", "date_sk", F.lit(None).cast("int").alias("rank"), F.col("date_sk").alias("played")).distinct()
    days = played.unionByName(ranked_days.withColumn("played", F.lit(None).cast("int"))).groupBy("team_id", "date_sk").agg(
        F.min("rank").alias("rank"), F.max("played").alias("played"))
    before = _earlier(Window.partitionBy("team_id"))
    known = days.select("team_id", "date_sk", F.last("rank", ignorenulls=True).over(before).alias("last_rank"), F.max("played").over(before).alias("last_played"))
    rows = results.join(ranks.select("match_id", F.col("team_slot").cast("smallint").alias("team_slot"), "rank"), ["match_id", "team_slot"])
    for keys, prefix in ((["team_id"], ""), (["team_id", "map_id"], "map_"), (["team_id", "opponent_id"], "met_")):
        rows = rows.join(_record_before(results, keys, prefix), [*keys, "date_sk"])
    day = lambda key: F.to_date(F.col(key).cast("string"), "yyyyMMdd")
    return rows.join(known, ["team_id", "date_sk"]).select(
        "match_id", "map_id", "team_id", "games", "wins", "map_games", "map_wins", "met_games", "met_wins",
        F.date_diff(day("date_sk"), day("last_played")).alias("days_off"), F.coalesce("rank", "last_rank").alias("rank"))
