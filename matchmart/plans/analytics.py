"""Analytics over the warehouse (and one over the normalised layer).

Every query is grouped work with partial aggregation; the ordered ones (rolling form, team
stints) use ``running_totals`` so that a team or player holding a large share of the rows is
split across tasks; the team graph uses iterative label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import mean3_of_decimal_sum, rate3
from matchmart.operators.graph import connected_components
from matchmart.operators.sequence import running_totals
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.rel import RelLayer


def _player_names(dwh: DwhLayer) -> DataFrame:
    """One name per player id; an id with several dimension rows (a key violation that blocks
    publishing) takes the greatest name, so per-id reports keep one row per id."""
    return dwh.dim_player.groupBy("player_id").agg(F.max("player_name").alias("player_name"))


def map_veto_rates(dwh: DwhLayer) -> DataFrame:
    """Per map: bans, picks, deciders and the share of bans among its veto actions."""
    v = dwh.fact_veto_action.select("map_id", "action_type")
    g = v.groupBy("map_id").agg(
        F.count_if(F.col("action_type") == "ban").alias("bans"),
        F.count_if(F.col("action_type") == "pick").alias("picks"),
        F.count_if(F.col("action_type") == "decider").alias("deciders"),
        F.count(F.lit(1)).alias("_all"),
    )
    g = g.join(dwh.dim_map, "map_id")
    return g.select(
        "map_name", "bans", "picks", "deciders",
        rate3(F.col("bans"), F.col("bans") + F.col("picks") + F.col("deciders")).alias("ban_share"),
    )


def team_veto_profile(dwh: DwhLayer) -> DataFrame:
    """Per team and map: how often the team banned and picked it (deciders have no team)."""
    v = dwh.fact_veto_action.where(F.col("team_id").isNotNull()).select("team_id", "map_id", "action_type")
    g = v.groupBy("team_id", "map_id").agg(
        F.count_if(F.col("action_type") == "ban").alias("bans"),
        F.count_if(F.col("action_type") == "pick").alias("picks"),
    )
    g = g.join(dwh.dim_team, "team_id").join(dwh.dim_map, "map_id")
    return g.select("team_name", "map_name", "bans", "picks")


def map_ct_round_share(dwh: DwhLayer) -> DataFrame:
    """Per map: regulation rounds won on the CT and T sides and the CT share."""
    mm = dwh.fact_match_map.where(
        F.col("ct_1").isNotNull() & F.col("t_1").isNotNull() & F.col("ct_2").isNotNull() & F.col("t_2").isNotNull()
    )
    g = mm.groupBy("map_id").agg(
        F.count(F.lit(1)).alias("maps"),
        F.sum(F.col("ct_1") + F.col("ct_2")).cast("long").alias("ct_rounds"),
        F.sum(F.col("t_1") + F.col("t_2")).cast("long").alias("t_rounds"),
    )
    g = g.join(dwh.dim_map, "map_id")
    return g.select(
        "map_name", "maps", "ct_rounds", "t_rounds",
        rate3(F.col("ct_rounds"), F.col("ct_rounds") + F.col("t_rounds")).alias("ct_share"),
    )


def economy_advantage_win_rate(rel: RelLayer, band: int = 5000) -> DataFrame:
    """How often the richer side wins a round, by equipment value gap band."""
    r = rel.rel_economy_round.where(
        F.col("team1_value").isNotNull() & F.col("team2_value").isNotNull()
        & (F.col("team1_value") != F.col("team2_value")) & F.col("winner_slot").isNotNull()
    )
    gap = F.abs(F.col("team1_value").cast("long") - F.col("team2_value").cast("long"))
    richer = F.when(F.col("team1_value") > F.col("team2_value"), F.lit(1)).otherwise(F.lit(2))
    r = r.select(
        (F.floor(gap / band) * band).cast("int").alias("value_gap_band"),
        (F.col("winner_slot") == richer).alias("richer_won"),
    )
    g = r.groupBy("value_gap_band").agg(
        F.count(F.lit(1)).alias("rounds"), F.count_if(F.col("richer_won")).alias("richer_wins")
    )
    return g.select("value_gap_band", "rounds", "richer_wins", rate3(F.col("richer_wins"), F.col("rounds")).alias("richer_win_rate"))


def player_career_stats(dwh: DwhLayer) -> DataFrame:
    """Career totals per player id over the player star fact."""
    s = dwh.fact_player_map_star
    g = s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("maps"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("long").alias("kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("deaths"),
        F.coalesce(F.sum("assists"), F.lit(0)).cast("long").alias("assists"),
        F.sum("rating").alias("_rs"),
        F.count("rating").alias("_rn"),
        F.countDistinct("team_id").alias("teams"),
        F.min("date_sk").alias("_d0"),
        F.max("date_sk").alias("_d1"),
    )
    d0 = dwh.dim_date.select(F.col("date_sk").alias("_d0"), F.col("full_date").alias("first_date"))
    d1 = dwh.dim_date.select(F.col("date_sk").alias("_d1"), F.col("full_date").alias("last_date"))
    g = g.join(_player_names(dwh), "player_id", "left").join(d0, "_d0", "left").join(d1, "_d1", "left")
    return g.select(
        "player_id", "player_name", "maps", "kills", "deaths", "assists",
        mean3_of_decimal_sum(F.col("_rs"), F.col("_rn")).alias("avg_rating"),
        rate3(F.col("kills"), F.col("deaths")).alias("kd_ratio"),
        F.col("teams").cast("long").alias("teams"), "first_date", "last_date",
    )


def event_summary(dwh: DwhLayer) -> DataFrame:
    """Per event: matches, maps, teams, players and the date range of its warehouse matches."""
    m = dwh.fact_match.select("match_id", "event_id", "team1_id", "team2_id", "match_date").where(
        F.col("event_id").isNotNull()
    )
    per_match = m.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )
    ev = m.select("match_id", "event_id")
    maps = dwh.fact_match_map.select("match_id").join(ev, "match_id").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("maps")
    )
    teams = m.select("event_id", F.explode(F.array("team1_id", "team2_id")).alias("team_id")).groupBy(
        "event_id"
    ).agg(F.countDistinct("team_id").alias("teams"))
    players = dwh.fact_player_map.select("match_id", "player_id").join(ev, "match_id").groupBy(
        "event_id"
    ).agg(F.countDistinct("player_id").alias("players"))
    out = (
        dwh.dim_event.join(per_match, "event_id", "left")
        .join(maps, "event_id", "left")
        .join(teams, "event_id", "left")
        .join(players, "event_id", "left")
    )
    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "event_id", "event_name", zero("matches"), zero("maps"), zero("teams"), zero("players"),
        "first_date", "last_date",
    )


def player_kd_leaders(dwh: DwhLayer, min_maps: int = 30, k: int = 20) -> DataFrame:
    """Top ``k`` player ids by kill-death ratio among players with at least ``min_maps`` maps."""
    s = dwh.fact_player_map_star.where(F.col("kills").isNotNull() & F.col("deaths").isNotNull())
    g = s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("maps"), F.sum("kills").alias("_k"), F.sum("deaths").alias("_d")
    ).where(F.col("maps") >= min_maps)
    g = g.withColumn("kd_ratio", rate3(F.col("_k"), F.col("_d")))
    top = g.orderBy(F.desc_nulls_last("kd_ratio"), F.asc("player_id")).limit(k)
    top = top.join(_player_names(dwh), "player_id", "left")
    return top.select("player_id", "player_name", "maps", "kd_ratio").orderBy(
        F.desc_nulls_last("kd_ratio"), F.asc("player_id")
    )


def team_head_to_head(dwh: DwhLayer) -> DataFrame:
    """Per unordered pair of teams: maps played against each other and each side's wins."""
    f = dwh.fact_team_map_result.select("match_id", "map_id", "team_slot", "team_id", "is_winner")
    per_map = f.groupBy("match_id", "map_id").agg(
        F.max(F.when(F.col("team_slot") == 1, F.col("team_id"))).alias("t1"),
        F.max(F.when(F.col("team_slot") == 2, F.col("team_id"))).alias("t2"),
        F.max(F.when(F.col("team_slot") == 1, F.col("is_winner"))).alias("w1"),
        F.max(F.when(F.col("team_slot") == 2, F.col("is_winner"))).alias("w2"),
    )
    names = dwh.dim_team
    per_map = per_map.join(names.select(F.col("team_id").alias("t1"), F.col("team_name").alias("n1")), "t1").join(
        names.select(F.col("team_id").alias("t2"), F.col("team_name").alias("n2")), "t2"
    )
    a_first = F.col("n1") <= F.col("n2")
    pairs = per_map.select(
        F.when(a_first, F.col("n1")).otherwise(F.col("n2")).alias("team_a"),
        F.when(a_first, F.col("n2")).otherwise(F.col("n1")).alias("team_b"),
        F.when(a_first, F.col("w1")).otherwise(F.col("w2")).alias("wa"),
        F.when(a_first, F.col("w2")).otherwise(F.col("w1")).alias("wb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("maps"),
        F.count_if(F.col("wa")).alias("wins_a"),
        F.count_if(F.col("wb")).alias("wins_b"),
    )


def team_rolling_form(dwh: DwhLayer, window: int = 10) -> DataFrame:
    """Wins over each team's last ``window`` played maps, at every map it played."""
    f = dwh.fact_team_map_result.select("match_id", "map_id", "team_id", "date_sk", "is_winner").join(
        dwh.dim_date.select("date_sk", "full_date"), "date_sk"
    )
    seq = running_totals(
        f, ["team_id"], ["full_date", "match_id", "map_id"],
        sums={"cum_wins": F.col("is_winner").cast("long")},
    )
    back = seq.select(
        "team_id", (F.col("seq") + window).alias("seq"), F.col("cum_wins").alias("cum_wins_before")
    )
    j = seq.join(back, ["team_id", "seq"], "left")
    wins = (F.col("cum_wins") - F.coalesce(F.col("cum_wins_before"), F.lit(0))).cast("int")
    maps = F.least(F.col("seq"), F.lit(window)).cast("int")
    return j.select(
        "match_id", "map_id", "team_id", "full_date",
        maps.alias("maps_in_window"), wins.alias("wins_in_window"), rate3(wins, maps).alias("form"),
    )


def player_team_history(dwh: DwhLayer) -> DataFrame:
    """Consecutive stints of each player with one team, with validity dates."""
    s = dwh.fact_player_map_star.select("player_id", "match_id", "team_id", "date_sk").distinct()
    s = s.join(dwh.dim_date.select("date_sk", "full_date"), "date_sk")
    seq = running_totals(s, ["player_id"], ["full_date", "match_id", "team_id"])
    prev = seq.select("player_id", (F.col("seq") + 1).alias("seq"), F.col("team_id").alias("prev_team"))
    flagged = seq.join(prev, ["player_id", "seq"], "left").withColumn(
        "starts", F.when(F.col("prev_team").isNull() | (F.col("prev_team") != F.col("team_id")), 1).otherwise(0)
    )
    numbered = running_totals(
        flagged.drop("prev_team"), ["player_id"], ["seq"], sums={"stint": F.col("starts").cast("long")}, index="_pos"
    )
    stints = numbered.groupBy("player_id", "stint").agg(
        F.max("team_id").alias("team_id"),
        F.min("full_date").alias("valid_from"),
        F.max("full_date").alias("valid_to"),
        F.count(F.lit(1)).alias("matches"),
    )
    last = stints.groupBy("player_id").agg(F.max("stint").alias("_last"))
    out = stints.join(last, "player_id")
    return out.select(
        "player_id", F.col("stint").cast("int").alias("stint"), "team_id", "valid_from", "valid_to", "matches",
        (F.col("stint") == F.col("_last")).alias("is_current"),
    )


def approx_distinct_players_per_event(dwh: DwhLayer, rsd: float = 0.01) -> DataFrame:
    """Per event: exact star rows and a HyperLogLog++ estimate of distinct players."""
    s = dwh.fact_player_map_star.select("event_id", "player_id")
    return s.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("maps"),
        F.approx_count_distinct("player_id", rsd=rsd).cast("long").alias("players"),
    )


def rating_quantiles_per_map(dwh: DwhLayer, accuracy: int = 10000) -> DataFrame:
    """Per map: rated rows and approximate median and 90th percentile of rating."""
    s = dwh.fact_player_map_star.where(F.col("rating").isNotNull()).select("map_id", "rating")
    g = s.groupBy("map_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx(F.col("rating").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    g = g.join(dwh.dim_map, "map_id")
    return g.select("map_name", "ratings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def team_components(dwh: DwhLayer) -> DataFrame:
    """Teams connected through matches: each team's component (smallest name) and its size."""
    m = dwh.fact_match.select("team1_id", "team2_id")
    names = dwh.dim_team
    e = m.join(names.select(F.col("team_id").alias("team1_id"), F.col("team_name").alias("src")), "team1_id").join(
        names.select(F.col("team_id").alias("team2_id"), F.col("team_name").alias("dst")), "team2_id"
    )
    comp = connected_components(e.select("src", "dst"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("team_name"), "component", "component_size")


def map_pool_by_month(dwh: DwhLayer) -> DataFrame:
    """Which maps were in the veto pool each month: veto actions, matches vetoing it, and plays.

    One row per (year_month, map_name) with at least one veto action in a dated warehouse match
    of that month; plays counts the month's played maps of that name (0 when vetoed only).
    """
    months = dwh.fact_match.where(F.col("match_date").isNotNull()).select(
        "match_id", F.date_format("match_date", "yyyy-MM").alias("year_month")
    )
    vetoes = dwh.fact_veto_action.select("match_id", "map_id").join(months, "match_id").groupBy(
        "year_month", "map_id"
    ).agg(F.count(F.lit(1)).alias("vetoes"), F.countDistinct("match_id").alias("matches"))
    plays = dwh.fact_match_map.select("match_id", "map_id").join(months, "match_id").groupBy(
        "year_month", "map_id"
    ).agg(F.count(F.lit(1)).alias("plays"))
    out = vetoes.join(plays, ["year_month", "map_id"], "left").join(dwh.dim_map, "map_id")
    return out.select(
        "year_month", "map_name", "vetoes", F.col("matches").cast("long").alias("matches"),
        F.coalesce(F.col("plays"), F.lit(0)).cast("long").alias("plays"),
    )
