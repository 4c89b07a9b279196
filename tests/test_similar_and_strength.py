"""Names within a small edit distance, and team strengths, against plain versions."""

import random
from types import SimpleNamespace

import numpy as np

from matchmart.operators.similar_text import pairs_within
from matchmart.plans.strength import team_strength


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_all_close_pairs_are_found(spark):
    rnd = random.Random(3)
    names = {"".join(rnd.choice("abcé😀") for _ in range(rnd.randint(0, 7))) for _ in range(250)}
    names |= {"kestrel" + "".join(rnd.choice("xyz") for _ in range(rnd.randint(1, 5))) for _ in range(60)}
    rows = spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string")
    for most in (1, 2):
        expected = sorted((a, b, distance(a, b)) for a in names for b in names if a.encode() < b.encode() and distance(a, b) <= most)
        assert sorted(map(tuple, pairs_within(rows, "name", most).collect())) == expected
    assert pairs_within(rows.limit(0), "name").count() == 0


def test_texts_that_share_a_word_are_not_all_compared(spark):
    # Made-up names: 200 million pairs share their ending, one pair is close.
    names = spark.range(20_000).selectExpr("concat(substring(sha1(cast(id as string)), 1, 16), 'esports') as name")
    close = spark.createDataFrame([("kestrelhollow" + "esports",), ("kestrelholow" + "esports",)], "name string")
    pairs = pairs_within(names.union(close), "name")
    assert "SortMergeJoin [left" in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.collect() == [("kestrelhollowesports", "kestrelholowesports", 1)]


def exact_strengths(wins, n):
    """The equations solved by Newton's method on the whole table."""
    x = np.zeros(len(wins))
    for _ in range(100):
        s = np.exp(x)
        chance = s[:, None] / (s[:, None] + s)
        left = wins + 1 - 2 * s / (s + 1) - (n * chance).sum(1)
        slope = n * chance * (1 - chance)
        x = x + np.clip(np.linalg.solve(np.diag(2 * s / (s + 1) ** 2 + slope.sum(1)) - slope, left), -1, 1)
    return np.exp(x)


def test_strengths_solve_their_equations(spark):
    rnd = random.Random(8)
    maps = []
    for i in range(3000):  # two regions that never meet, one team in a third of all maps, one that never wins
        a, b = rnd.sample(range(20), 2) if i % 3 else (0, rnd.randint(1, 19))
        if i % 5 == 0:
            a, b = rnd.sample(range(20, 30), 2)
        draw = rnd.random() < 0.05
        a_wins = not draw and b != 7 and (a == 0 or b == 3 or rnd.random() < 0.5 + (a - b) / 50 or a == 7)
        if a == 7 and not draw:
            a_wins = False
        b_wins = not draw and not a_wins
        maps += [(a, b, a_wins), (b, a, b_wins)]
    results = spark.createDataFrame(maps, "team_id int, opponent_id int, is_winner boolean").repartition(4)
    teams = spark.createDataFrame([(i, f"t{i:02d}") for i in range(31)], "team_id int, team_name string")
    rows = team_strength(SimpleNamespace(fact_team_map_result=results, dim_team=teams)).orderBy("team_name").collect()
    w, n = np.zeros((30, 30)), np.zeros((30, 30))
    for a, b, won in maps:
        w[a, b] += won
        n[a, b] += won
        n[b, a] += won
    assert [(r["team_name"], r["maps"], r["wins"]) for r in rows] == [(f"t{i:02d}", n[i].sum(), w[i].sum()) for i in range(30)]
    assert np.allclose([r["strength"] for r in rows], exact_strengths(w.sum(1), n), rtol=0.003)
    nobody = SimpleNamespace(fact_team_map_result=results.limit(0), dim_team=teams)
    assert team_strength(nobody).count() == 0


def test_few_passes_find_the_strength_of_a_team_that_always_wins(spark):
    n = np.zeros((8, 8))
    n[0, 1:] = n[1:, 0] = np.arange(1, 8) * 100  # made-up maps: team 0 wins them all
    won = [(0, i, True) for i in range(1, 8) for _ in range(i * 100)]
    results = spark.createDataFrame(won + [(b, a, False) for a, b, _ in won], "team_id int, opponent_id int, is_winner boolean")
    teams = spark.createDataFrame([(i, f"t{i}") for i in range(8)], "team_id int, team_name string")
    rows = team_strength(SimpleNamespace(fact_team_map_result=results, dim_team=teams), max_passes=30).orderBy("team_name").collect()
    assert np.allclose([r["strength"] for r in rows], exact_strengths(np.append(n[0].sum(), np.zeros(7)), n), rtol=0.003)
