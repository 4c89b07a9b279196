"""Builds that set faulty raw rows aside instead of failing on them.

A single raw row can block a whole layer: by a value that can't be read, or by contradicting another
row with the same key.  ``quarantine`` traces these violations back to the raw rows, with the reasons,
before anything is built.  ``build_with_quarantine`` publishes the warehouse of all other rows, and the
rows set aside with it, in the same version.

Reasons, judged on the full tables:

* ``value``: holds a value that would stop the build;
* ``key``: differs from another row with the same key, or names a map twice in a players row;
* ``team``: a picks row with the same team on both sides;
* ``event``: a picks row with a date but no event id;
* ``player``: name and country aren't those that the player has most often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import blank_to_null, non_blank
from matchmart.plans.build import LayerRejected, check_run, write_layer
from matchmart.plans.specs import DWH_TABLES
from matchmart.plans.staging import PLAYER_MAP_SLOTS, STAGING_TABLES, Staging
from matchmart.plans.staging_jobs import checked_columns, unreadable
from matchmart.sources.checkpoint import reliable_checkpoint
from matchmart.sources.layers import LayerRun, LayerStore

SET_ASIDE = "_set_aside_"  # prefix of the tables that hold them, within the warehouse's version


def _readable_id(column: str) -> Column:
    """The cleaned id, or NULL where it is blank or can't be read."""
    return F.regexp_replace(column, "[^0-9]", "").try_cast("int")


def _digest(rows: DataFrame) -> Column:
    """Tells apart the rows of one key; NULL and empty text differ.

    It is shuffled for every row, so it is a number and not a long text.
    """
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in rows.columns])))


def _contradicted(rows: DataFrame, key: dict[str, Column]) -> DataFrame:
    """Complete keys under which different rows stand."""
    keyed = rows.select(*[c.alias(k) for k, c in key.items()], _digest(rows).alias("digest")).dropna(subset=list(key))
    return keyed.groupBy(*key).agg((F.min("digest") != F.max("digest")).alias("_differs")).where("_differs")


def _usual_players(players: DataFrame) -> DataFrame:
    """For every player written in more than one way, the most frequent name and country over distinct rows.

    Of equally frequent ones the greatest name counts, then the greatest country, NULL being the least.
    """
    name = F.coalesce(blank_to_null("player_name"), F.lit("Unknown"))
    rows = players.select(_readable_id("player_id").alias("_pid"), F.struct(name.alias("name"), "country").alias("who"), _digest(players).alias("digest"))
    ways = rows.where("_pid is not null").distinct().groupBy("_pid", "who").agg(F.count(F.lit(1)).alias("n"))
    usual = ways.groupBy("_pid").agg(F.max(F.struct("n", "who")).alias("best"), F.count(F.lit(1)).alias("ways"))
    return usual.where("ways > 1").select("_pid", F.col("best.who").alias("_usual"))


def quarantine(st: Staging) -> dict[str, DataFrame]:
    """Each staging table with ``reasons``, an array that is empty for rows that may be built.

    Keys with contradictions and players written in several ways are few.  They are written before they are
    joined back: Spark then knows their size, and broadcasts them as long as they are small instead of
    shuffling all rows.
    """
    match = _readable_id("match_id")
    keys = {
        "picks": {"_mid": match}, "results": {"_mid": match, "_name": blank_to_null("_map")}, "economy": {"_mid": match, "_name": blank_to_null("_map")},
        "players": {"_mid": match, "_pid": _readable_id("player_id")},
    }
    out = {}
    for table in STAGING_TABLES:
        rows = st.table(table)
        bad_value = F.lit(False)
        for column, kind in checked_columns(table).items():
            bad_value = bad_value | unreadable(F.col(column), kind)
        reasons = {"value": bad_value, "key": F.col("_differs").isNotNull()}
        contradicted = reliable_checkpoint(_contradicted(rows, keys[table]), f"contradicted-{table}")
        tagged = rows.select("*", *[c.alias(k) for k, c in keys[table].items()]).join(contradicted, list(keys[table]), "left")
        if table == "picks":
            no_event = F.coalesce(F.regexp_replace("event_id", "[^0-9]", ""), F.lit("")) == ""
            reasons |= {"team": F.coalesce(blank_to_null("team_1") == blank_to_null("team_2"), F.lit(False)), "event": non_blank("date") & no_event}
        if table == "players":
            maps = F.array_compact(F.array(*[blank_to_null(f"map_{n}") for n in range(1, PLAYER_MAP_SLOTS + 1)]))
            reasons["key"] = reasons["key"] | (F.size(F.array_distinct(maps)) < F.size(maps))
            tagged = tagged.join(reliable_checkpoint(_usual_players(rows), "usual-players"), "_pid", "left")
            who = F.struct(F.coalesce(blank_to_null("player_name"), F.lit("Unknown")).alias("name"), "country")
            reasons["player"] = F.col("_usual").isNotNull() & ~who.eqNullSafe(F.col("_usual"))
        found = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in reasons.items()]))
        out[table] = tagged.select(*[F.col(f"`{c}`") for c in rows.columns], found.alias("reasons"))
    return out


def build_with_quarantine(store: LayerStore, st: Staging) -> LayerRun:
    """Build, check and publish the warehouse of all rows but those set aside.

    These are written unchanged, with their reasons, as tables of the same version, so one marker publishes
    both.  A constraint that is violated all the same publishes nothing.
    """
    judged = {t: reliable_checkpoint(df, f"judged-{t}") for t, df in quarantine(st).items()}
    run = write_layer(store, "dwh", Staging.from_tables({t: df.where(F.size("reasons") == 0).drop("reasons") for t, df in judged.items()}))
    findings = check_run(run, DWH_TABLES)
    if findings:
        raise LayerRejected("dwh", findings)
    for table, df in judged.items():
        run.write(SET_ASIDE + table, df.where(F.size("reasons") > 0))
    run.publish()
    return run


def quarantine_report(run: LayerRun) -> DataFrame:
    """status, table_name, reason, rows: published tables, and rows set aside under each of their reasons."""
    published = [("published", t, "none", run.rows[t]) for t in DWH_TABLES]
    out = run.store.spark.createDataFrame(published, "status string, table_name string, reason string, rows long")
    for table in STAGING_TABLES:
        rows = run.read(SET_ASIDE + table).select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        out = out.unionByName(rows.select(F.lit("quarantined").alias("status"), F.lit(table).alias("table_name"), "reason", "rows"))
    return out
