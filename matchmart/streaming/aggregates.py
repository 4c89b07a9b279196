"""Continuously updated counts over export rows arriving as a stream.

Exact repeats are dropped by a digest of the whole row (32 bytes of state a row, kept on disk by RocksDB
and in the checkpoint, so a repeat arriving much later still adds nothing), late rows need no special
handling because nothing is windowed by time, and static inputs (the picks export) join as
stream-static joins.  Results are kept in complete mode and written per micro-batch into
``{output}/batch_{id}``; a retried batch rewrites the same folder, so the output is
idempotent and the newest folder with a ``_SUCCESS`` marker is the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmart.functions.clean import DECIMAL_TYPE, blank_to_null, clean_decimal, clean_int, rate3
from matchmart.operators.reshape import mirror_sides, unpivot_groups
from matchmart.plans import model
from matchmart.plans.staging import PLAYER_MAP_SLOTS, Staging

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _warehouse_matches(picks: DataFrame) -> DataFrame:
    """Match ids (with trimmed team names and date) that the warehouse keeps, from picks alone."""
    st = Staging(picks=picks, results=picks.limit(0), economy=picks.limit(0), players=picks.limit(0))
    m = model.typed_matches(st)
    return m.where(F.col("team1_name").isNotNull() & F.col("team2_name").isNotNull()).select(
        "match_id", "match_date", "team1_name", "team2_name"
    )


def _without_repeats(rows: DataFrame) -> DataFrame:
    """One of each group of equal rows; NULL and empty text differ."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def _played_maps(results: DataFrame) -> DataFrame:
    r = _without_repeats(results)
    return r.select(
        clean_int("match_id").alias("match_id"),
        blank_to_null("_map").alias("map_name"),
        clean_int("result_1").alias("result_1"),
        clean_int("result_2").alias("result_2"),
    ).where(F.col("match_id").isNotNull() & F.col("map_name").isNotNull())


def map_play_counts(results: DataFrame, picks: DataFrame) -> DataFrame:
    """Streaming plays per map name over the warehouse's matches."""
    maps = _played_maps(results).join(_warehouse_matches(picks).select("match_id"), "match_id", "left_semi")
    return maps.groupBy("map_name").agg(F.count(F.lit(1)).alias("maps_played"))


def team_win_rates(results: DataFrame, picks: DataFrame) -> DataFrame:
    """Streaming map win rate of every team over dated warehouse matches."""
    m = _warehouse_matches(picks).where(F.col("match_date").isNotNull())
    j = _played_maps(results).join(m, "match_id")
    sides = mirror_sides(
        j, ["match_id", "map_name"],
        {"team_name": F.col("team1_name"), "own": F.col("result_1"), "other": F.col("result_2")},
        {"team_name": F.col("team2_name"), "own": F.col("result_2"), "other": F.col("result_1")},
    )
    g = sides.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.coalesce(F.col("own") > F.col("other"), F.lit(False))).alias("wins"),
    )
    return g.select("team_name", rate3(F.col("wins"), F.col("games")).alias("win_rate"), "games")


def player_totals(players: DataFrame) -> DataFrame:
    """Streaming maps, kills and deaths per cleaned player id over all map slots."""
    p = _without_repeats(players).withColumn("_pid", clean_int("player_id")).where(F.col("_pid").isNotNull())
    groups = [
        {"map_name": blank_to_null(f"map_{n}"), "kills": F.col(f"m{n}_kills"), "deaths": F.col(f"m{n}_deaths")}
        for n in range(1, PLAYER_MAP_SLOTS + 1)
    ]
    long = unpivot_groups(p, [F.col("_pid").alias("player_id")], groups, index="slot").where(
        F.col("map_name").isNotNull()
    )
    g = long.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("maps"),
        F.sum(clean_int("kills")).alias("kills"),
        F.sum(clean_int("deaths")).alias("deaths"),
    )
    return g.select(
        "player_id", "maps",
        F.coalesce(F.col("kills"), F.lit(0)).cast("long").alias("kills"),
        F.coalesce(F.col("deaths"), F.lit(0)).cast("long").alias("deaths"),
    )


def player_bests(players: DataFrame) -> DataFrame:
    """Streaming best-rated map of every player, with the match, map and kills of that day.

    Of equal ratings the lowest match id counts, then the least map name, then the most kills, NULL last.
    Maps of matches without a pick count too.  Repeats and the order of arrival change nothing.
    """
    ids = [clean_int("match_id").alias("match_id"), clean_int("player_id").alias("player_id")]
    groups = [
        {"map_name": blank_to_null(f"map_{n}"), "kills": F.col(f"m{n}_kills"), "rating": F.col(f"m{n}_rating")}
        for n in range(1, PLAYER_MAP_SLOTS + 1)
    ]
    maps = unpivot_groups(players, ids, groups, index="slot").withColumn("rating", clean_decimal("rating")).withColumn("kills", clean_int("kills"))
    maps = maps.where("match_id is not null and player_id is not null and map_name is not null and rating is not null")
    # The least of these is the best: what should be high is negated.
    order = F.struct((-F.col("rating")).alias("rating"), "match_id", "map_name", F.col("kills").isNull().alias("unknown"), (-F.col("kills")).alias("kills"))
    best = maps.groupBy("player_id").agg(F.min(order).alias("b"))
    return best.select(
        "player_id", (-F.col("b.rating")).cast(DECIMAL_TYPE).alias("best_rating"), "b.match_id", "b.map_name", (-F.col("b.kills")).alias("kills"))


def start_complete(
    agg: DataFrame, output: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, writing each result version under ``output``."""

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_{batch_id:012d}")

    w = agg.writeStream.outputMode("complete").foreachBatch(write_version).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    conf = agg.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings of its start
    try:
        return w.start()
    finally:
        conf.set(STATE_STORE, before)


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete result version written by ``start_complete``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(conf)
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith("batch_")),
        reverse=True,
    )
    for n in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{output}/{n}/_SUCCESS")):
            return spark.read.parquet(f"{output}/{n}")
    raise FileNotFoundError(f"no complete result under {output}")
