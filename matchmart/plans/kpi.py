"""KPI queries over the star schema (and two over the normalised layer).

Thresholds and limits are parameters with the published defaults.  Rates and means are
rounded half up to three decimals before sorting; "games" are maps, not matches.  Every
descending sort is broken by the group key ascending so results are deterministic; a
``limit`` after ``orderBy`` plans as a distributed top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import mean3_of_decimal_sum, rate3, year_month_label
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.rel import RelLayer


def _win_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("is_winner")).alias("wins"),
    )
    return g.withColumn("win_rate", rate3(F.col("wins"), F.col("games")))


def team_win_rate(dwh: DwhLayer, min_games: int = 50, k: int | None = 20) -> DataFrame:
    """Top ``k`` teams by map win rate among teams with at least ``min_games`` maps."""
    f = dwh.fact_team_map_result.join(dwh.dim_team, "team_id")
    g = _win_stats(f, ["team_name"]).where(F.col("games") >= min_games)
    out = g.orderBy(F.desc("win_rate"), F.asc("team_name"))
    if k is not None:
        out = out.limit(k)
    return out.select("team_name", "win_rate", "games")


def player_rating(dwh: DwhLayer, min_maps: int = 30, k: int = 20) -> DataFrame:
    """Top ``k`` player names by mean rating over at least ``min_maps`` rated maps.

    Grouped by name, so namesakes and all 'Unknown' players merge.
    """
    f = dwh.fact_player_map_star.where(F.col("rating").isNotNull()).select("player_id", "rating")
    f = f.join(dwh.dim_player.select("player_id", "player_name"), "player_id")
    g = f.groupBy("player_name").agg(F.count(F.lit(1)).alias("maps_played"), F.sum("rating").alias("_s"))
    g = g.where(F.col("maps_played") >= min_maps).withColumn(
        "avg_rating", mean3_of_decimal_sum(F.col("_s"), F.col("maps_played"))
    )
    return g.orderBy(F.desc("avg_rating"), F.asc("player_name")).limit(k).select(
        "player_name", "avg_rating", "maps_played"
    )


def map_popularity(dwh: DwhLayer, k: int | None = 15) -> DataFrame:
    """The ``k`` most played maps (undated matches included); ``k=None`` keeps all."""
    f = dwh.fact_match_map.select("map_id").join(dwh.dim_map, "map_id")
    g = f.groupBy("map_name").agg(F.count(F.lit(1)).alias("maps_played"))
    out = g.orderBy(F.desc("maps_played"), F.asc("map_name"))
    return out.limit(k) if k is not None else out


def monthly_win_rate(dwh: DwhLayer, min_games: int = 20) -> DataFrame:
    """Win rate per calendar month and team, for team-months with at least ``min_games`` maps."""
    f = (
        dwh.fact_team_map_result.select("date_sk", "team_id", "is_winner")
        .join(dwh.dim_date.select("date_sk", "year", "month"), "date_sk")
        .join(dwh.dim_team, "team_id")
        .withColumn("year_month", year_month_label(F.col("year"), F.col("month")))
    )
    g = _win_stats(f, ["year_month", "team_name"]).where(F.col("games") >= min_games)
    return g.orderBy("year_month", "team_name").select("year_month", "team_name", "win_rate", "games")


def team_map_win_rate(dwh: DwhLayer, min_games: int = 20) -> DataFrame:
    """Team x map win rates in long form, for pairs with at least ``min_games`` maps."""
    f = (
        dwh.fact_team_map_result.select("team_id", "map_id", "is_winner")
        .join(dwh.dim_team, "team_id")
        .join(dwh.dim_map, "map_id")
    )
    g = _win_stats(f, ["team_name", "map_name"]).where(F.col("games") >= min_games)
    return g.orderBy("team_name", "map_name").select("team_name", "map_name", "win_rate", "games")


def weekend_win_rate(dwh: DwhLayer, min_games: int = 50) -> DataFrame:
    """Win rate per map over weekend rows only, for maps with at least ``min_games`` rows."""
    weekend = dwh.dim_date.where(F.col("is_weekend")).select("date_sk")
    f = (
        dwh.fact_team_map_result.select("date_sk", "map_id", "is_winner")
        .join(weekend, "date_sk", "left_semi")
        .join(dwh.dim_map, "map_id")
    )
    g = _win_stats(f, ["map_name"]).where(F.col("games") >= min_games)
    return g.orderBy(F.desc("win_rate"), F.asc("map_name")).select(
        "map_name", F.col("win_rate").alias("win_rate_weekend"), F.col("games").alias("games_weekend")
    )


def rel_top_maps(rel: RelLayer, k: int = 10) -> DataFrame:
    """The ``k`` most played maps of the normalised layer."""
    f = rel.rel_match_map.select("map_id").join(rel.rel_map, "map_id")
    g = f.groupBy("map_name").agg(F.count(F.lit(1)).alias("maps_played"))
    return g.orderBy(F.desc("maps_played"), F.asc("map_name")).limit(k)


def rel_top_players(rel: RelLayer, min_maps: int = 30, k: int = 10) -> DataFrame:
    """Top ``k`` raw player names by mean rating on the normalised layer (NULL names last)."""
    f = rel.rel_player_map.where(F.col("rating").isNotNull()).select("player_id", "rating")
    f = f.join(rel.rel_player.select("player_id", "player_name"), "player_id")
    g = f.groupBy("player_name").agg(F.count(F.lit(1)).alias("maps_played"), F.sum("rating").alias("_s"))
    g = g.where(F.col("maps_played") >= min_maps).withColumn(
        "avg_rating", mean3_of_decimal_sum(F.col("_s"), F.col("maps_played"))
    )
    return g.orderBy(F.desc("avg_rating"), F.asc_nulls_last("player_name")).limit(k).select(
        "player_name", "maps_played", "avg_rating"
    )
