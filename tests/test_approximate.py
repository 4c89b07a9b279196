"""Approximate queries within their stated error against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from matchmart.plans import analytics
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.staging import Staging


@pytest.fixture(scope="module")
def dwh(spark, data_root):
    return DwhLayer(Staging.from_parquet(spark, f"{data_root}/sf0.01"))


def test_distinct_players_within_error(dwh):
    est = {r.event_id: (r.maps, r.players) for r in analytics.approx_distinct_players_per_event(dwh).collect()}
    exact = {
        r.event_id: (r.maps, r.players)
        for r in dwh.fact_player_map_star.groupBy("event_id").agg(
            F.count(F.lit(1)).alias("maps"), F.countDistinct("player_id").alias("players")
        ).collect()
    }
    assert est.keys() == exact.keys()
    for k, (maps, players) in exact.items():
        assert est[k][0] == maps
        allowed = 2 if players < 40 else 0.05 * players
        assert abs(est[k][1] - players) <= allowed


def test_rating_quantiles_within_error(dwh):
    got = {r.map_name: r for r in analytics.rating_quantiles_per_map(dwh).collect()}
    s = dwh.fact_player_map_star.where(F.col("rating").isNotNull()).join(dwh.dim_map, "map_id")
    ratings = {}
    for r in s.select("map_name", "rating").collect():
        ratings.setdefault(r.map_name, []).append(float(r.rating))
    assert got.keys() == ratings.keys()
    for m, vals in ratings.items():
        vals.sort()
        n = len(vals)
        assert got[m].ratings == n
        for q, est in ((0.5, got[m].p50), (0.9, got[m].p90)):
            exact = next(v for i, v in enumerate(vals, start=1) if i >= q * n)
            assert abs(est - exact) <= 0.02 * abs(exact)
