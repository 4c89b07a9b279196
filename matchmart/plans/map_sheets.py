"""One wide row per played map: result, veto, economy and player form of both sides.

The sheet joins five facts by match.  They are stored in buckets of the match id first, so that this
sheet and every later join of them by match reads bucket after bucket without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.plans.dwh import DwhLayer
from matchmart.sources.buckets import BucketStore

MATCH_FACTS = ("fact_match", "fact_match_map", "fact_veto_action", "fact_economy_round", "fact_player_map")

MAP_SHEETS_SQL = """
SELECT p.match_id, p.map_id, m.match_date, m.team1_id, m.team2_id, p.result_1, p.result_2, p.map_winner,
       (SELECT min(v.team_id) FROM fact_veto_action v
        WHERE v.match_id = p.match_id AND v.map_id = p.map_id AND v.action_type = 'pick') AS picked_by,
       (SELECT count(*) FROM fact_economy_round e WHERE e.match_id = p.match_id AND e.map_id = p.map_id) AS economy_rounds,
       (SELECT sum(e.t1_value) FROM fact_economy_round e WHERE e.match_id = p.match_id AND e.map_id = p.map_id) AS equipment_1,
       (SELECT sum(e.t2_value) FROM fact_economy_round e WHERE e.match_id = p.match_id AND e.map_id = p.map_id) AS equipment_2,
       (SELECT max(f.rating) FROM fact_player_map f
        WHERE f.match_id = p.match_id AND f.map_id = p.map_id AND f.team_id = m.team1_id) AS best_rating_1,
       (SELECT max(f.rating) FROM fact_player_map f
        WHERE f.match_id = p.match_id AND f.map_id = p.map_id AND f.team_id = m.team2_id) AS best_rating_2
FROM fact_match_map p JOIN fact_match m ON m.match_id = p.match_id
"""


def store_match_facts(dwh: DwhLayer, store: BucketStore) -> dict[str, DataFrame]:
    """Write the facts that hold a match id into buckets of it."""
    return {name: store.write(name, dwh.table(name)) for name in MATCH_FACTS}


def _join_by_match(rows: DataFrame, part: DataFrame) -> DataFrame:
    """Left join on match and map, by way of each match's few maps: the buckets serve joins by match alone."""
    values = [c for c in part.columns if c not in ("match_id", "map_id")]
    entries = F.collect_list(F.struct("map_id", F.struct(*values)))
    by_map = part.where("map_id is not null").groupBy("match_id").agg(F.map_from_entries(entries).alias("by_map"))
    found = F.try_element_at("by_map", F.col("map_id"))
    return rows.join(by_map, "match_id", "left").select(*rows.columns, *[found.getField(v).alias(v) for v in values])


def map_sheets(facts: dict[str, DataFrame]) -> DataFrame:
    """One row per match and map.

    ``picked_by`` is the team that chose the map, null for a decider.  ``equipment_*`` add up the
    values of all recorded rounds, ``best_rating_*`` is the highest rating on each side.  What a match
    has no rows for is null, and 0 for ``economy_rounds``.
    """
    matches = facts["fact_match"].select("match_id", "match_date", "team1_id", "team2_id")
    keys = ["match_id", "map_id"]
    picks = facts["fact_veto_action"].where("action_type = 'pick'").groupBy(keys).agg(F.min("team_id").alias("picked_by"))
    economy = facts["fact_economy_round"].groupBy(keys).agg(
        F.count(F.lit(1)).alias("economy_rounds"), F.sum("t1_value").alias("equipment_1"), F.sum("t2_value").alias("equipment_2"))
    best = lambda side: F.max(F.when(F.col("team_id") == F.col(f"team{side}_id"), F.col("rating"))).alias(f"best_rating_{side}")
    players = facts["fact_player_map"].join(matches, "match_id").groupBy(keys).agg(best(1), best(2))
    rows = facts["fact_match_map"].join(matches, "match_id")
    for part in (picks, economy, players):
        rows = _join_by_match(rows, part)
    return rows.select(
        *keys, "match_date", "team1_id", "team2_id", "result_1", "result_2", "map_winner", "picked_by",
        F.coalesce("economy_rounds", F.lit(0)).alias("economy_rounds"), "equipment_1", "equipment_2", "best_rating_1", "best_rating_2",
    )
