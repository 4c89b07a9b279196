"""Win-probability models trained with Spark ML on features built by DataFrame plans.

Both models are logistic regressions (distributed training via tree aggregation) evaluated on
held-out data: the most recent ``holdout`` share of match dates.  The date cut-off is one
approximate quantile, so no rows pass through the driver.  Features are written once to the
shared checkpoint folder before training, since every optimiser iteration re-reads them.

* ``map_winner_model`` predicts whether side 1 wins a map from pre-map information: world
  ranks, recent form (wins over the last ten earlier maps), experience, and each team's
  earlier record on that map.  Histories come from ``running_totals``, so a very active team
  is not one task.
* ``round_winner_model`` predicts whether side 1 wins a round from both equipment values,
  the round number, the side played and the score before the round (a window per map, at
  most 30 rows each).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.operators.sequence import running_totals
from matchmart.sources.checkpoint import reliable_checkpoint
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.rel import RelLayer

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("split", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("auc", T.DoubleType()), T.StructField("log_loss", T.DoubleType()),
    T.StructField("baseline_accuracy", T.DoubleType()),
])


def _split(df: DataFrame, date_col: str, holdout: float) -> DataFrame:
    """Mark the latest ``holdout`` of the dates as test; a table without dates has no rows to mark."""
    cut = next(iter(df.approxQuantile(date_col, [1.0 - holdout], 0.001)), None)
    return df.withColumn("split", F.when(F.col(date_col) >= F.lit(cut), "test").otherwise("train"))


def _fit_and_score(df: DataFrame, features: list[str], name: str, baseline: str) -> DataFrame:
    """Fit on the train split; accuracy, AUC, log loss and a simple baseline on both splits.

    Without rows to train on there is no model and no row.
    """
    if df.where(F.col("split") == "train").isEmpty():
        return df.sparkSession.createDataFrame([], METRICS_SCHEMA)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = lr.fit(assembler.transform(df.where(F.col("split") == "train")).select("features", "label"))
    # Plain arithmetic on the coefficients: the scored plan holds numbers, not a model object.
    margin = F.lit(float(model.intercept))
    for feature, weight in zip(features, model.coefficients.toArray().tolist()):
        margin = margin + F.col(feature) * F.lit(weight)
    scored = df.withColumn("p", 1 / (1 + F.exp(-margin))).withColumn("prediction", (F.col("p") > 0.5).cast("double"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p")
    p = F.least(F.greatest(F.col("p"), F.lit(1e-12)), F.lit(1 - 1e-12))
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col(baseline) == F.col("label")).cast("double")).alias("baseline_accuracy"),
    )
    aucs = {s: evaluator.evaluate(scored.where(F.col("split") == s)) for s in ("train", "test")}
    auc_df = df.sparkSession.createDataFrame(list(aucs.items()), "split string, auc double")
    return agg.join(auc_df, "split").select(
        F.lit(name).alias("model"), "split", F.col("rows").cast("long"), "accuracy", "auc", "log_loss",
        "baseline_accuracy",
    )


def map_winner_features(dwh: DwhLayer) -> DataFrame:
    """One row per decided, dated map with pre-map features of both sides and the label."""
    f = dwh.fact_team_map_result.join(dwh.dim_date.select("date_sk", "full_date"), "date_sk").join(
        dwh.fact_match_map.select("match_id", "map_id", "result_1", "result_2"), ["match_id", "map_id"]
    )
    hist = running_totals(
        f.select("match_id", "map_id", "team_id", "full_date", "is_winner"),
        ["team_id"], ["full_date", "match_id", "map_id"], sums={"cum_wins": F.col("is_winner").cast("long")},
    )
    # Every map of a match sees what was known before the match began.
    start = hist.groupBy("team_id", "match_id").agg(
        F.min("seq").alias("seq"), F.min(F.col("cum_wins") - F.col("is_winner").cast("long")).alias("won")
    )
    back = hist.select("team_id", (F.col("seq") + 11).alias("seq"), F.col("cum_wins").alias("w11"))
    hist = start.join(back, ["team_id", "seq"], "left")
    prior_maps = F.least(F.col("seq") - 1, F.lit(10))
    prior_wins = F.col("won") - F.coalesce(F.col("w11"), F.lit(0))
    hist = hist.select(
        "match_id", "team_id",
        F.when(prior_maps > 0, prior_wins / prior_maps).otherwise(F.lit(0.5)).alias("form"),
        F.log1p(F.col("seq") - 1).alias("experience"),
    )
    on_map = running_totals(
        f.select("match_id", "map_id", "team_id", "full_date", "is_winner"),
        ["team_id", "map_id"], ["full_date", "match_id"], sums={"cum_wins": F.col("is_winner").cast("long")},
        index="map_seq",
    ).select(
        "match_id", "map_id", "team_id",
        ((F.col("cum_wins") - F.col("is_winner").cast("long") + 1) / (F.col("map_seq") + 1)).alias("map_record"),
    )
    side = f.join(hist, ["match_id", "team_id"]).join(on_map, ["match_id", "map_id", "team_id"])
    m = dwh.fact_match.select("match_id", "rank_1", "rank_2")
    s1 = side.where(F.col("team_slot") == 1).select(
        "match_id", "map_id", "date_sk", "result_1", "result_2", *[F.col(c).alias(f"{c}_1") for c in ("form", "experience", "map_record")]
    )
    s2 = side.where(F.col("team_slot") == 2).select(
        "match_id", "map_id", *[F.col(c).alias(f"{c}_2") for c in ("form", "experience", "map_record")]
    )
    j = s1.join(s2, ["match_id", "map_id"]).join(m, "match_id", "left").where(
        F.col("result_1").isNotNull() & F.col("result_2").isNotNull() & (F.col("result_1") != F.col("result_2"))
    )
    r1 = F.coalesce(F.col("rank_1"), F.lit(1000)).cast("double")
    r2 = F.coalesce(F.col("rank_2"), F.lit(1000)).cast("double")
    return j.select(
        "match_id", "map_id", "date_sk",
        (F.col("result_1") > F.col("result_2")).cast("double").alias("label"),
        (F.log1p(r2) - F.log1p(r1)).alias("rank_gap"),
        (F.col("form_1") - F.col("form_2")).alias("form_gap"),
        (F.col("experience_1") - F.col("experience_2")).alias("experience_gap"),
        (F.col("map_record_1") - F.col("map_record_2")).alias("map_record_gap"),
        (r1 < r2).cast("double").alias("better_ranked_first"),
    )


def map_winner_model(dwh: DwhLayer, holdout: float = 0.2) -> DataFrame:
    """Metrics of the map winner model on the train and held-out (latest dates) maps."""
    feats = _split(reliable_checkpoint(map_winner_features(dwh), "map-winner-features"), "date_sk", holdout)
    cols = ["rank_gap", "form_gap", "experience_gap", "map_record_gap"]
    return _fit_and_score(feats, cols, "map_winner", "better_ranked_first")


def round_winner_features(rel: RelLayer) -> DataFrame:
    """One row per decided round with both values, the side, the score before it and the label."""
    before = Window.partitionBy("match_id", "map_id").orderBy("round_number").rowsBetween(Window.unboundedPreceding, -1)
    r = rel.rel_economy_round.select(
        "*",
        F.coalesce(F.sum((F.col("winner_slot") == 1).cast("int")).over(before), F.lit(0)).alias("score_1"),
        F.coalesce(F.sum((F.col("winner_slot") == 2).cast("int")).over(before), F.lit(0)).alias("score_2"),
    ).where(F.col("winner_slot").isNotNull() & F.col("team1_value").isNotNull() & F.col("team2_value").isNotNull())
    r = r.join(rel.rel_match.select("match_id", "match_date"), "match_id").where(F.col("match_date").isNotNull())
    first_half = F.col("round_number") <= 15
    starts_ct = F.lower(F.trim("t1_start")) == "ct"
    v1, v2 = F.col("team1_value").cast("double"), F.col("team2_value").cast("double")
    return r.select(
        "match_id", "map_id", "round_number", F.datediff("match_date", F.lit("1970-01-01")).alias("day"),
        (F.col("winner_slot") == 1).cast("double").alias("label"),
        (F.log1p(v1) - F.log1p(v2)).alias("value_log_ratio"),
        ((v1 - v2) / 10000.0).alias("value_gap"),
        ((v1 + v2) / 10000.0).alias("value_total"),
        (F.col("round_number") / 30.0).alias("round_pos"),
        F.col("round_number").isin(1, 16).cast("double").alias("pistol"),
        F.when(first_half == starts_ct, 1.0).otherwise(0.0).alias("side1_ct"),
        (F.col("score_1") - F.col("score_2")).cast("double").alias("score_gap"),
        (v1 > v2).cast("double").alias("richer_first"),
    )


def round_winner_model(rel: RelLayer, holdout: float = 0.2) -> DataFrame:
    """Metrics of the round winner model on the train and held-out (latest dates) rounds."""
    feats = _split(reliable_checkpoint(round_winner_features(rel), "round-winner-features"), "day", holdout)
    cols = ["value_log_ratio", "value_gap", "value_total", "round_pos", "pistol", "side1_ct", "score_gap"]
    return _fit_and_score(feats, cols, "round_winner", "richer_first")
