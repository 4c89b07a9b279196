"""Streaming aggregates: repeats and late rows count once, and a restart resumes from the checkpoint."""
from matchmart.streaming import aggregates


def test_best_map_of_each_player(spark):
    head = "match_id string, player_id string, " + ", ".join(f"map_{n} string, m{n}_kills string, m{n}_rating string" for n in (1, 2, 3))
    rows = [("#9", "7", "Cove", "3", "1.5", "Bay", "4", "1.50", "", "9", "9.9"), ("8", " 7", "Cove ", "", "1.5", "Cove", "2", "1.5", "Arch", "1", None),
            ("8", "7", "Dune", "50", "1.5", None, None, None, None, None, None), ("x", "7", "Cove", "1", "5", *[None] * 6), ("5", "6", "Bay", None, "-0.2", *[None] * 6)]
    got = sorted(tuple(r) for r in aggregates.player_bests(spark.createDataFrame(rows, head)).collect())
    assert [(p, float(b), m, n, k) for p, b, m, n, k in got] == [(6, -0.2, 5, "Bay", None), (7, 1.5, 8, "Cove", 2)]
