"""Features known before each map and stored monthly summaries, against plain versions on made-up facts."""

import datetime
import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from matchmart.plans.features import pre_match_features
from matchmart.plans.summaries import players_by_window, players_in_months, store_player_months
from matchmart.sources.layers import LayerStore


def test_features_know_earlier_days_only(spark):
    rnd = random.Random(4)
    start = datetime.date(2019, 12, 20)
    matches, results = [], []
    for m in range(400):  # team 0 plays in a third of all matches, often several times a day
        a, b = rnd.sample(range(1, 8), 2)
        a = 0 if m % 3 == 0 else a
        day = start + datetime.timedelta(rnd.randint(0, 60)) if m % 20 else None
        rank = lambda: rnd.choice([None, None, rnd.randint(1, 50)])
        matches.append((m, day, a, b, rank(), rank()))
        for map_id in rnd.sample(range(5), rnd.randint(0, 3)) if day else ():
            won = rnd.random() < 0.5
            key = day.year * 10000 + day.month * 100 + day.day
            results += [(m, map_id, key, a, b, 1, won), (m, map_id, key, b, a, 2, not won)]
    dwh = SimpleNamespace(
        fact_match=spark.createDataFrame(matches, "match_id int, match_date date, team1_id int, team2_id int, rank_1 int, rank_2 int"),
        fact_team_map_result=spark.createDataFrame(results, "match_id int, map_id int, date_sk int, team_id int, opponent_id int, team_slot smallint, is_winner boolean"))
    by_id = {m[0]: m for m in matches}
    expected = []
    for m, map_id, _, team, other, slot, _ in results:
        day = by_id[m][1]
        past = [r for r in results if r[3] == team and by_id[r[0]][1] < day]
        counts = []
        for rows in (past, [r for r in past if r[1] == map_id], [r for r in past if r[4] == other]):
            counts += [len(rows), sum(r[6] for r in rows)]
        last = max((by_id[r[0]][1] for r in past), default=None)
        known = [(d, -r) for _, d, a, b, ra, rb in matches if d and d < day for t, r in ((a, ra), (b, rb)) if t == team and r is not None]
        rank = by_id[m][3 + slot]
        expected.append((m, map_id, team, *counts, (day - last).days if last else None, rank if rank is not None else -max(known)[1] if known else None))
    got = pre_match_features(dwh).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_any_months_are_answered_from_summaries(spark, tmp_path):
    rnd = random.Random(6)
    rows = []
    for month, players in ((201911, 3), (201912, 900), (202002, 2500), (202101, 40)):  # some months have no maps
        rows += [(month * 100 + rnd.randint(1, 28), rnd.randint(0, players), rnd.choice([None, round(rnd.gauss(1.1, 0.3), 2)])) for _ in range(players * 3)]
    rows.append((20201105, 1, None))
    facts = spark.createDataFrame(rows, "date_sk int, player_id int, rating double")
    months = store_player_months(SimpleNamespace(fact_player_map_star=facts), LayerStore(spark, str(tmp_path))).cache()
    got = {(r["month"].year * 12 + r["month"].month, r["window_months"]): r for r in players_by_window(months).collect()}
    assert len(got) == 15 * 3
    number = lambda key: key // 10000 * 12 + key // 100 % 100

    def agrees(answer, inside):
        players, ratings = len({p for _, p, _ in inside}), sorted(r for *_, r in inside if r is not None)
        assert answer["maps"] == len(inside) and abs(answer["players"] - players) <= (2 if players < 40 else 0.05 * players)
        median = ratings[(len(ratings) - 1) // 2] if ratings else None
        assert (answer["median_rating"] is None) if median is None else abs(answer["median_rating"] - median) <= 0.02 * median

    for (month, length), answer in got.items():
        agrees(answer, [r for r in rows if month - length < number(r[0]) <= month])
    agrees(players_in_months(months, F.month("month").isin(11, 2)).first(), [r for r in rows if r[0] // 100 % 100 in (11, 2)])
    assert players_by_window(months.limit(0)).count() == 0
