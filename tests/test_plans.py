"""Physical plan properties: built-in expressions only, no Cartesian products, pruned scans."""

import pytest

from matchmart.plans import kpi, model
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.quarantine import quarantine
from matchmart.plans.rel import RelLayer
from matchmart.plans.staging import Staging


@pytest.fixture(scope="module")
def layers(spark, data_root):
    st = Staging.from_parquet(spark, f"{data_root}/sf0.001")
    return RelLayer(st), DwhLayer(st)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_player_map_star", "fact_team_map_result", "rel_economy_round", "rel_player_map"])
def test_no_python_and_no_cartesian(layers, name):
    layer = layers[0] if name.startswith("rel_") else layers[1]
    plan = _plan(layer.table(name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_kpi_reads_only_needed_columns(layers):
    plan = _plan(kpi.team_win_rate(layers[1]))
    assert "TakeOrderedAndProject" in plan or "AdaptiveSparkPlan" in plan
    assert "round30_winner" not in plan


def test_economy_rows_are_filtered_before_they_grow(layers):
    plan = layers[0].table("rel_economy_round")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join LeftSemi"), "the semi-join stands below the unpivot"


def test_repeats_are_removed_after_one_shuffle_by_match(layers):
    plan = _plan(layers[0].st.economy_rows)
    assert plan.count("Exchange hashpartitioning(_mid") == 1 and plan.count("Exchange") == 1


def test_economy_values_are_cleaned_once(layers):
    plan = layers[1].table("fact_economy_round")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert "regexp_replace(v1" in plan and not any("regexp_replace(v1" in line for line in filters)


def test_rows_are_judged_without_a_shuffle(layers):
    for table, rows in quarantine(layers[1].st).items():
        assert "Exchange hashpartitioning(" not in _plan(rows), table


def test_rounds_without_a_digit_are_dropped(spark):
    """Made-up values: only those with a digit count."""
    values = {"round1_t1": "$4,500", "round1_t2": "n/a", "round2_t1": "-", "round2_t2": "", "round3_t2": " 12 "}
    columns = [f"round{n}_{c}" for n in range(1, 31) for c in ("t1", "t2", "winner")]
    fixed = {"_mid": "1", "_map": "Cove", "team_1": "A", "team_2": "B", "t1_start": "ct", "t2_start": "t"}
    rows = spark.createDataFrame([(*fixed.values(), *[values.get(c) for c in columns])], ", ".join(f"{c} string" for c in [*fixed, *columns]))
    got = model.economy_rounds(rows, spark.createDataFrame([(5, "Cove")], "map_id int, map_name string")).collect()
    assert sorted((r["round_number"], r["v1"], r["v2"]) for r in got) == [(1, 4500, None), (3, None, 12)]
