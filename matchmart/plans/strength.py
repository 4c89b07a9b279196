"""Strength of every team from all its maps at once.

A team of strength s beats one of strength o with probability s / (s + o).  The strengths that explain all
results best solve one equation per team.  They are found by repeated grouped sums over the pairs of teams
that met, so the order of the maps plays no part and no task sees all of them.  Each pass mixes the last few
approximations, which makes the number of passes small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.plans.dwh import DwhLayer
from matchmart.sources.checkpoint import ScratchFrames, reliable_checkpoint

MEMORY = 5  # approximations that are mixed


def _pair_results(results: DataFrame) -> DataFrame:
    """team, opponent, wins, n: maps that one of the two won."""
    won = results.where("is_winner").groupBy("team_id", "opponent_id").agg(F.count(F.lit(1)).alias("w"))
    own = won.select(F.col("team_id").alias("team"), F.col("opponent_id").alias("opponent"), F.col("w").alias("wins"), F.col("w").alias("n"))
    lost = won.select(F.col("opponent_id").alias("team"), F.col("team_id").alias("opponent"), F.lit(0).cast("long").alias("wins"), F.col("w").alias("n"))
    return own.unionByName(lost).groupBy("team", "opponent").agg(F.sum("wins").alias("wins"), F.sum("n").alias("n"))


def _improved(teams: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to each team's logarithm of strength ``x`` the ``step`` towards its equation, and how far it may be off.

    The step follows the slope of the team's expected wins, by at most 1.
    The imaginary team of strength 1 keeps every equation steep, which bounds the error by what is left of
    the equation.
    """
    strength = F.exp("x")
    other = teams.select(F.col("team").alias("opponent"), strength.alias("o"))
    met = pairs.select("team", "opponent", "n").join(other, "opponent").join(teams.select("team", strength.alias("s")), "team")
    both = F.col("s") + F.col("o")
    sums = met.groupBy("team").agg(F.sum(F.col("n") / both).alias("met"), F.sum(F.col("n") * F.col("o") / both ** 2).alias("bend"))
    expected = strength * (2 / (strength + 1) + F.col("met"))
    left = F.col("wins") + 1 - expected
    slope = strength * (2 / (strength + 1) ** 2 + F.col("bend"))  # of the expected wins by x
    step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), left / slope))
    return teams.join(sums, "team").select(
        "team", "wins", "maps", "x", step.alias("step"), "past",
        (F.abs(left) * (strength + 1) ** 2 / (2 * strength)).alias("off"))


def _mixing_weights(frame: DataFrame, n_past: int) -> list[float]:
    """Weights of the past changes whose sum comes closest to the present step."""
    if not n_past:
        return []
    columns = [F.col("step"), *[F.col("step") - F.col("past")[i]["step"] for i in range(n_past)]]
    sums = frame.agg(*[F.sum(a * b) for i, a in enumerate(columns) for b in columns[i:]]).first()
    table = np.zeros((n_past + 1, n_past + 1))
    table[np.triu_indices(n_past + 1)] = sums
    table = np.triu(table) + np.triu(table, 1).T
    return np.linalg.lstsq(table[1:, 1:], table[1:, 0], rcond=1e-10)[0].tolist()


def _next_point(weights: list[float]) -> Column:
    point = F.col("x") + F.col("step")
    for i, w in enumerate(weights):
        past = F.col("past")[i]
        point = point - F.lit(w) * (F.col("x") + F.col("step") - past["x"] - past["step"])
    return point


def team_strength(dwh: DwhLayer, error: float = 0.003, max_passes: int = 500) -> DataFrame:
    """team_name, strength, maps, wins: one row per team with a map that one side won.

    Every strength is positive and within the relative ``error`` of the exact one.  Each team also won and
    lost one map against an imaginary team of strength 1, which makes separate regions comparable and keeps
    the strength of teams without a win or a loss finite.
    """
    results = dwh.fact_team_map_result.select("team_id", "opponent_id", "is_winner")
    with ScratchFrames(results.sparkSession, "strength") as scratch:
        pairs = scratch.write(_pair_results(results))
        start = pairs.groupBy("team").agg(F.sum("wins").alias("wins"), F.sum("n").alias("maps"))
        none = F.array().cast("array<struct<x:double,step:double>>")
        teams = start.select("team", "wins", "maps", F.log((F.col("wins") + 1) / (F.col("maps") - F.col("wins") + 1)).alias("x"), none.alias("past"))
        n_past, least = 0, float("inf")
        for _ in range(max_passes):
            frame = scratch.write(_improved(teams, pairs))
            off = frame.agg(F.max("off")).first()[0] or 0.0
            if off <= error:
                break
            if off > 10 * least:  # the mix led astray; go on from here by plain steps
                frame, n_past = frame.withColumn("past", none), 0
            least = min(least, off)
            weights = _mixing_weights(frame, n_past)
            now = F.array(F.struct("x", "step"))
            teams = frame.select("team", "wins", "maps", _next_point(weights).alias("x"), F.slice(F.concat(now, "past"), 1, MEMORY).alias("past"))
            n_past = min(n_past + 1, MEMORY)
        else:
            raise RuntimeError(f"strengths are still up to {off:.2%} off after {max_passes} passes")
        found = frame.select(F.col("team").alias("team_id"), F.exp("x").alias("strength"), "maps", "wins")
        return reliable_checkpoint(found.join(dwh.dim_team, "team_id").select("team_name", "strength", "maps", "wins"), "team-strength")
