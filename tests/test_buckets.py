"""Facts in buckets of the match id: joins without a shuffle, equal to plain SQL."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from matchmart.plans.dwh import DwhLayer
from matchmart.plans.map_sheets import MAP_SHEETS_SQL, MATCH_FACTS, map_sheets, store_match_facts
from matchmart.plans.models import _fit_and_score
from matchmart.plans.staging import Staging
from matchmart.sources.buckets import BucketStore
from tests.helpers import norm_rows


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_map_sheets_join_without_a_shuffle(spark, data_root, tmp_path, no_broadcast, folder):
    dwh = DwhLayer(Staging.from_parquet(spark, f"{data_root}/{folder}"))
    store = BucketStore(spark, str(tmp_path), "match_id", 5)
    sheets = map_sheets(store_match_facts(dwh, store))
    reopened = map_sheets({name: store.read(name) for name in MATCH_FACTS})
    con = duckdb.connect()
    for name in MATCH_FACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{store.path}/{name}/*.parquet')")
    found = con.execute(MAP_SHEETS_SQL)
    columns = [c[0] for c in found.description]
    expected = norm_rows([dict(zip(columns, row)) for row in found.fetchall()], columns)
    assert expected
    for result in (sheets, reopened):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert result.columns == columns and norm_rows(result.collect(), columns) == expected


def test_models_find_a_planted_signal(spark):
    """Made-up rows: the label follows one feature in nine of ten cases, the baseline is a coin."""
    rnd = random.Random(8)
    rows = []
    for i in range(2000):
        strong = rnd.gauss(0, 1)
        label = float((strong > 0) != (rnd.random() < 0.1))
        rows.append(("test" if i % 5 == 0 else "train", strong, rnd.gauss(0, 1), label, float(rnd.random() < 0.5)))
    table = spark.createDataFrame(rows, "split string, strong double, noise double, label double, coin double")
    scored = {r["split"]: r for r in _fit_and_score(table, ["strong", "noise"], "planted", "coin").collect()}
    assert scored["test"]["accuracy"] > 0.85 > 0.6 > scored["test"]["baseline_accuracy"] and scored["test"]["auc"] > 0.85
    assert table.where(F.col("split") == "test").count() == scored["test"]["rows"]
