"""Monthly player summaries that can be merged: any set of months is answered without reading facts again.

Each calendar month is one row with a sketch of its distinct players and one of its ratings.  Merging the
sketches of several months counts a player who was active in more than one of them once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.plans.dwh import DwhLayer
from matchmart.sources.layers import LayerStore

LAYER, TABLE = "summaries", "player_months"
PLAYERS_LG = 14  # 2^14 registers: a standard error of 0.8 %
RATINGS_K = 1000  # a rank error of about 0.3 %


def store_player_months(dwh: DwhLayer, store: LayerStore) -> DataFrame:
    """Write and publish month (its first day), maps, players and ratings, the last two as sketches."""
    facts = dwh.fact_player_map_star.select("date_sk", "player_id", F.col("rating").cast("double").alias("rating"))
    month = F.make_date(F.floor(F.col("date_sk") / 10000).cast("int"), F.floor(F.col("date_sk") / 100).cast("int") % 100, F.lit(1))
    months = facts.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("maps"), F.hll_sketch_agg("player_id", PLAYERS_LG).alias("players"), F.kll_sketch_agg_double("rating", RATINGS_K).alias("ratings"))
    run = store.new_run(LAYER)
    written = run.write(TABLE, months)
    run.publish()
    return written


def _answers() -> list[Column]:
    rated = F.kll_merge_agg_double(F.when(F.kll_sketch_get_n_double("ratings") > 0, F.col("ratings")))
    return [F.sum("maps").alias("maps"), F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"), rated.alias("ratings")]


def _with_median(rows: DataFrame) -> DataFrame:
    some = F.when(F.kll_sketch_get_n_double("ratings") > 0, F.col("ratings"))
    return rows.withColumn("median_rating", F.kll_sketch_get_quantile_double(some, F.lit(0.5))).drop("ratings")


def players_in_months(months: DataFrame, chosen: Column) -> DataFrame:
    """One row for any set of months, named by a condition: maps, players and median_rating."""
    return _with_median(months.where(chosen).agg(*_answers()))


def players_by_window(months: DataFrame, lengths: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """month, window_months, maps, players, median_rating: each month with those before it in the window.

    There is a row for every month from the first to the last, also for those without a map; then an
    empty window has no maps and players, and no median.
    """
    reach = F.explode(F.array(*[F.struct(F.lit(n).alias("window_months"), F.lit(i).alias("later")) for n in lengths for i in range(n)]))
    seen = months.select("*", reach.alias("w")).withColumn("month", F.add_months("month", F.col("w.later")))
    found = _with_median(seen.groupBy("month", F.col("w.window_months").alias("window_months")).agg(*_answers()))
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"), F.array(*map(F.lit, lengths)).alias("n"))
    every = every.select("month", F.explode("n").alias("window_months"))
    none = F.lit(0).cast("long")
    return every.join(found, ["month", "window_months"], "left").select(
        "month", "window_months", F.coalesce("maps", none).alias("maps"), F.coalesce("players", none).alias("players"), "median_rating")
