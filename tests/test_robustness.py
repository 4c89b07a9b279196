"""Cases that once went wrong: rounding at size, CSV headers, long chains, interrupted merges."""

import pytest
from pyspark.sql import functions as F

from matchmart import jobs
from matchmart.functions.clean import clean_int, mean3_of_decimal_sum, rate3
from matchmart.operators.graph import connected_components


def test_mean_just_below_a_half_rounds_down(spark):
    total, n = "2751015.130000", 2000011  # the mean is 1.37549999975
    row = spark.range(1).select(
        mean3_of_decimal_sum(F.lit(total).cast("decimal(18,6)"), F.lit(n)), rate3(F.lit(201), F.lit(400)), rate3(F.lit(1), F.lit(0))
    ).first()
    assert tuple(row) == (1.375, 0.503, None)


def _write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_long_chain_is_one_component(spark):
    chain = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rows = connected_components(chain).collect()
    assert len(rows) == 2001 and {r["component"] for r in rows} == {0}


@pytest.mark.parametrize("model", [jobs.map_winner_model, jobs.round_winner_model])
def test_models_report_both_splits(spark, data_root, model):
    rows = {r["split"]: r for r in model(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {"train", "test"}
    assert all(r["rows"] > 0 and 0 <= r["accuracy"] <= 1 and r["log_loss"] > 0 for r in rows.values())
