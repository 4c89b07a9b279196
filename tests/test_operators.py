"""Operators against brute-force versions on small invented inputs, with hot groups and ties."""

import random

from pyspark.sql import functions as F

from matchmart.operators.dimensions import conform_dimension, date_spine, with_surrogate_key
from matchmart.operators.graph import connected_components
from matchmart.operators.reshape import mirror_sides, unpivot_groups
from matchmart.operators.sequence import running_totals


def test_running_totals_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        g = "hot" if i % 3 else f"g{rnd.randint(0, 20)}"
        rows.append((g, rnd.randint(0, 50), i, rnd.randint(0, 1)))
    rows.append((None, 1, 10_000, 1))
    df = spark.createDataFrame(rows, "g string, day int, id int, w int").repartition(5)
    got = {
        (r.g, r.id): (r.seq, r.cw)
        for r in running_totals(df, ["g"], ["day", "id"], sums={"cw": F.col("w")}, num_partitions=7).collect()
    }
    expected = {}
    by_group = {}
    for g, day, i, w in rows:
        by_group.setdefault(g, []).append((day, i, w))
    for g, items in by_group.items():
        total = 0
        for n, (day, i, w) in enumerate(sorted(items), start=1):
            total += w
            expected[(g, i)] = (n, total)
    assert got == expected


def test_surrogate_keys_are_binary_order_ranks(spark):
    names = ["b", "a", "B", "Alpha ", "Alpha", "é", "z"] + [f"n{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.k for r in with_surrogate_key(df, "name", "k").collect()}
    expected = {n: i for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")), start=1)}
    assert got == expected


def test_conform_dimension_trims_and_skips_blanks(spark):
    a = spark.createDataFrame([(" x ", "y"), ("", None), ("x", "  ")], "c1 string, c2 string")
    b = spark.createDataFrame([("y ",)], "c string")
    got = sorted(r.v for r in conform_dimension([(a, ["c1", "c2"]), (b, ["c"])], "v").collect())
    assert got == ["x", "y", "y "]


def test_unpivot_and_mirror(spark):
    df = spark.createDataFrame([(1, "a", "b", 3, 4)], "id int, t1 string, t2 string, s1 int, s2 int")
    long = unpivot_groups(df, ["id"], [{"v": "s1"}, {"v": "s2"}], index="n").collect()
    assert [(r.id, r.n, r.v) for r in long] == [(1, 1, 3), (1, 2, 4)]
    sides = mirror_sides(df, ["id"], {"team": "t1", "own": "s1"}, {"team": "t2", "own": "s2"}).collect()
    assert [(r.slot, r.team, r.own) for r in sides] == [(1, "a", 3), (2, "b", 4)]


def test_unpivot_reads_the_table_once(spark, tmp_path):
    path = str(tmp_path / "wide")
    spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").write.parquet(path)
    df = spark.read.parquet(path)
    plan = unpivot_groups(df, [], [{"v": "a"}, {"v": "b"}, {"v": "c"}])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_date_spine(spark):
    import datetime

    df = spark.createDataFrame([(datetime.date(2020, 2, 27),), (None,), (datetime.date(2020, 3, 1),)], "d date")
    got = [r.full_date.isoformat() for r in date_spine(df, "d").collect()]
    assert got == ["2020-02-27", "2020-02-28", "2020-02-29", "2020-03-01"]
    empty = spark.createDataFrame([(None,)], "d date")
    assert date_spine(empty, "d").count() == 0


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"t{rnd.randint(0, 40):02d}", f"t{rnd.randint(0, 40):02d}") for _ in range(45)]
    edges += [("hub", f"x{i}") for i in range(30)] + [("solo", "solo")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components_brute(edges)
