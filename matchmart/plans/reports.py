"""Match reports: map pool, buy types, pistol rounds, picks, line-ups, standings and specialists.

Each report counts before it looks up names, so only small results meet the dimensions.  Keys that
may hold a large share of all rows (a busy team, a weekly event) are only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.clean import mean3_of_decimal_sum, rate3
from matchmart.operators.reshape import mirror_sides
from matchmart.operators.sequence import running_totals
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.rel import RelLayer

HALF_ROUNDS = 15


def map_pool_rotation(dwh: DwhLayer) -> DataFrame:
    """Per map and stay in the veto pool: the first day, and the last one unless it is still in.

    A map is in the pool in every month in which a veto names it; months without any veto are
    skipped.  What is ordered here is one row per map and month, never the vetoes.
    """
    days = dwh.fact_match.where("match_date is not null").select("match_id", "match_date")
    monthly = dwh.fact_veto_action.select("match_id", "map_id").join(days, "match_id").groupBy(
        "map_id", F.trunc("match_date", "month").alias("month")
    ).agg(F.min("match_date").alias("first_day"), F.max("match_date").alias("last_day"))
    calendar = Window.orderBy("month")
    months = monthly.select("month").distinct().select(
        "month", F.row_number().over(calendar).alias("n"), F.lead("month").over(calendar).isNull().alias("newest")
    )
    by_month = Window.partitionBy("map_id").orderBy("n")
    stays = (
        monthly.join(months, "month").withColumn("start", F.col("n") - F.row_number().over(by_month))
        .groupBy("map_id", "start")
        .agg(F.min("first_day").alias("entered_on"), F.max("last_day").alias("last_day"), F.bool_or("newest").alias("open"))
    )
    stay = F.row_number().over(Window.partitionBy("map_id").orderBy("start"))
    return stays.withColumn("stay", stay).join(dwh.dim_map, "map_id").select(
        "map_name", "stay", "entered_on", F.when(~F.col("open"), F.col("last_day")).alias("left_on")
    )


def _other_side(side: Column) -> Column:
    return F.when(side == "ct", "t").when(side == "t", "ct")


def team1_side() -> Column:
    """Side of team 1 in a round of ``rel_economy_round``, or NULL where it isn't known.

    A start column that names no side is filled from the other team's; two equal sides are unknown.
    """
    named = [F.lower(F.trim(c)) for c in ("t1_start", "t2_start")]
    first, second = [F.when(s.isin("ct", "t"), s) for s in named]
    start = F.when(first.isNull(), _other_side(second)).when(second.isNull() | (first != second), first)
    return F.when(F.col("round_number") <= HALF_ROUNDS, start).otherwise(_other_side(start))


def economy_buy_type_win_rate(rel: RelLayer, force_from: int = 5000, full_from: int = 10000) -> DataFrame:
    """Round win rate by side and both teams' buy types; every round counts once for either team."""

    def buy(value: str) -> Column:
        return F.when(F.col(value) < force_from, "eco").when(F.col(value) < full_from, "force").otherwise("full")

    rounds = rel.rel_economy_round.where("team1_value is not null and team2_value is not null and winner_slot is not null")
    seen = (
        rounds.select(team1_side().alias("side1"), buy("team1_value").alias("buy1"), buy("team2_value").alias("buy2"), "winner_slot")
        .where("side1 is not null")
        .groupBy("side1", "buy1", "buy2")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("winner_slot") == 1).alias("won"))
    )
    either = mirror_sides(
        seen, ["n"],
        {"side": F.col("side1"), "buy_type": F.col("buy1"), "opponent_buy_type": F.col("buy2"), "w": F.col("won")},
        {"side": _other_side(F.col("side1")), "buy_type": F.col("buy2"), "opponent_buy_type": F.col("buy1"), "w": F.col("n") - F.col("won")},
    )
    keys = ["side", "buy_type", "opponent_buy_type"]
    total = either.groupBy(*keys).agg(F.sum("n").alias("rounds"), F.sum("w").alias("wins"))
    return total.select(*keys, "rounds", "wins", rate3("wins", "rounds").alias("win_rate"))


def pistol_round_impact(rel: RelLayer) -> DataFrame:
    """How often the winner of a half's first round takes the next round and the map, by side."""
    number = F.col("round_number")
    openers = [1, HALF_ROUNDS + 1]
    opening = number.isin(openers)
    rounds = rel.rel_economy_round.where(F.col("winner_slot").isNotNull() & number.isin(*openers, *[n + 1 for n in openers]))
    first = lambda value: F.max(F.when(opening, value))
    halves = rounds.groupBy("match_id", "map_id", F.when(number <= HALF_ROUNDS, openers[0]).otherwise(openers[1]).alias("round_number")).agg(
        first(F.col("winner_slot")).alias("winner"), first(team1_side()).alias("side1"),
        F.max(F.when(~opening, F.col("winner_slot"))).alias("next_winner"),
    )
    halves = halves.where("winner is not null and side1 is not null")
    scores = rel.rel_match_map.where("team1_score <> team2_score").select(
        "match_id", "map_id", F.when(F.col("team1_score") > F.col("team2_score"), 1).otherwise(2).alias("map_winner")
    )
    side = F.when(F.col("winner") == 1, F.col("side1")).otherwise(_other_side(F.col("side1")))
    total = halves.join(scores, ["match_id", "map_id"], "left").groupBy("round_number", side.alias("side")).agg(
        F.count(F.lit(1)).alias("pistols"),
        F.count("next_winner").alias("next_rounds"),
        F.count_if(F.col("next_winner") == F.col("winner")).alias("next_wins"),
        F.count("map_winner").alias("maps"),
        F.count_if(F.col("map_winner") == F.col("winner")).alias("map_wins"),
    )
    return total.select(
        "round_number", "side", "pistols", "next_rounds", "next_wins", rate3("next_wins", "next_rounds").alias("next_win_rate"),
        "maps", "map_wins", rate3("map_wins", "maps").alias("map_win_rate"),
    )


def picked_map_win_rate(dwh: DwhLayer) -> DataFrame:
    """Win rate per map, by whether the team picked it, its opponent did, or it was the decider."""
    vetoes = dwh.fact_veto_action.where("action_type <> 'ban'").groupBy("match_id", "map_id").agg(
        F.collect_set(F.when(F.col("action_type") == "pick", F.col("team_id"))).alias("pickers"),
        F.bool_or(F.col("action_type") == "decider").alias("decider"),
    )
    picked_by = (
        F.when(F.array_contains("pickers", F.col("team_id")), "own")
        .when(F.array_contains("pickers", F.col("opponent_id")), "opponent")
        .when(F.col("decider"), "decider")
        .otherwise("none")
    )
    played = dwh.fact_team_map_result.join(vetoes, ["match_id", "map_id"], "left")
    total = played.groupBy("map_id", picked_by.alias("picked_by")).agg(
        F.count(F.lit(1)).alias("maps"), F.count_if("is_winner").alias("wins")
    )
    return total.join(dwh.dim_map, "map_id").select("map_name", "picked_by", "maps", "wins", rate3("wins", "maps").alias("win_rate"))


def player_map_specialists(dwh: DwhLayer, min_on_map: int = 10, min_maps: int = 30, min_lift: float = 0.1) -> DataFrame:
    """Players whose mean rating on a map is at least ``min_lift`` above their mean over all maps."""
    on_map = dwh.fact_player_map_star.where("rating is not null").groupBy("player_id", "map_id").agg(
        F.count(F.lit(1)).alias("maps_on_map"), F.sum("rating").alias("map_sum")
    )
    overall = on_map.groupBy("player_id").agg(F.sum("maps_on_map").alias("maps"), F.sum("map_sum").alias("all_sum"))
    rated = on_map.where(F.col("maps_on_map") >= min_on_map).join(overall.where(F.col("maps") >= min_maps), "player_id")
    rated = rated.withColumn("map_rating", mean3_of_decimal_sum("map_sum", "maps_on_map")).withColumn(
        "avg_rating", mean3_of_decimal_sum("all_sum", "maps")
    )
    rated = rated.withColumn("lift", F.round(F.col("map_rating") - F.col("avg_rating"), 3)).where(F.col("lift") >= min_lift)
    names = dwh.dim_player.groupBy("player_id").agg(F.max("player_name").alias("player_name"))
    return rated.join(dwh.dim_map, "map_id").join(names, "player_id").select(
        "player_id", "player_name", "map_name", "maps_on_map", "maps", "map_rating", "avg_rating", "lift"
    )


def event_standings(dwh: DwhLayer) -> DataFrame:
    """Final table of every event; teams equal in wins, map and round difference share a place.

    Places come from running totals over distinct records, so a large event is split across tasks.
    """
    gap = lambda a, b: F.coalesce(F.col(a) - F.col(b), F.lit(0))
    rounds = dwh.fact_match_map.groupBy("match_id").agg(F.sum(gap("result_1", "result_2")).alias("rounds"))
    matches = dwh.fact_match.where("event_id is not null").join(rounds, "match_id", "left")
    matches = matches.withColumn("maps", gap("map_wins_1", "map_wins_2")).withColumn("rounds", F.coalesce("rounds", F.lit(0)))
    sides = mirror_sides(
        matches, ["event_id"],
        {"team_id": F.col("team1_id"), "m": F.col("maps"), "r": F.col("rounds")},
        {"team_id": F.col("team2_id"), "m": -F.col("maps"), "r": -F.col("rounds")},
    )
    table = sides.groupBy("event_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("m") > 0).alias("wins"), F.count_if(F.col("m") < 0).alias("losses"),
        F.sum("m").alias("map_diff"), F.sum("r").alias("round_diff"),
    )
    record = ["event_id", "wins", "map_diff", "round_diff"]
    records = table.groupBy(*record).agg(F.count(F.lit(1)).alias("teams")).withColumns(
        {f"_{c}": -F.col(c) for c in record[1:]}
    )
    ranked = running_totals(records, ["event_id"], [f"_{c}" for c in record[1:]], sums={"upto": F.col("teams")})
    places = ranked.select(*record, (F.col("upto") - F.col("teams") + 1).cast("int").alias("place"))
    return table.join(places, record).join(dwh.dim_event, "event_id").join(dwh.dim_team, "team_id").select(
        "event_id", "event_name", "team_name", "matches", "wins", "losses", "map_diff", "round_diff", "place"
    )


def lineup_records(dwh: DwhLayer) -> DataFrame:
    """Maps, wins and dates of every set of players that played together for a team."""
    keys = ["match_id", "map_id", "team_id"]
    players = F.array_join(F.sort_array(F.collect_set("player_id")).cast("array<string>"), "-")
    lineups = dwh.fact_player_map_star.groupBy(*keys).agg(players.alias("lineup"))
    played = dwh.fact_team_map_result.select(*keys, "is_winner", "date_sk").join(lineups, keys)
    day = lambda key: F.to_date(key.cast("string"), "yyyyMMdd")
    total = played.groupBy("team_id", "lineup").agg(
        F.count(F.lit(1)).alias("maps"), F.count_if("is_winner").alias("wins"),
        day(F.min("date_sk")).alias("first_date"), day(F.max("date_sk")).alias("last_date"),
    )
    return total.join(dwh.dim_team, "team_id").select(
        "team_name", "lineup", "maps", "wins", rate3("wins", "maps").alias("win_rate"), "first_date", "last_date"
    )
