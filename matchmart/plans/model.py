"""Builders shared by the normalised (rel) and warehouse (dwh) layers.

Both layers read staging, number their dimensions by the same rule and unpivot the same
repeating groups; only the parent a fact must belong to and the final projection differ.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import (
    blank_to_null,
    clean_decimal,
    clean_int,
    parse_bool,
    parse_date,
)
from matchmart.operators.dimensions import (
    conform_dimension,
    labelled_dimension,
    lookup,
    with_surrogate_key,
)
from matchmart.operators.reshape import unpivot_groups, unpivot_sequence
from matchmart.plans.staging import (
    PLAYER_MAP_SLOTS,
    ROUND_VALUE_1,
    ROUND_VALUE_2,
    ROUND_WINNER,
    ROUNDS,
    VETO_STEPS,
    Staging,
)

def layer_table(fn):
    """Cache a layer table on its layer object and pass public tables through ``layer.freeze``.

    ``freeze(name, df)`` may checkpoint the table or write it and read it back; tables built
    later then read the frozen upstream tables instead of re-deriving them from staging.
    ``layer.overrides`` may supply finished tables by name (published or merged versions).
    """
    name = fn.__name__

    @functools.wraps(fn)
    def getter(self):
        built = self.__dict__.setdefault("_built", {})
        if name not in built and name in (self.overrides or {}):
            built[name] = self.overrides[name]
        if name not in built:
            df = fn(self)
            if self.freeze is not None and not name.startswith("_"):
                df = self.freeze(name, df)
            built[name] = df
        return built[name]

    return property(getter)


TEAM_COLUMNS = {
    "results": ["team_1", "team_2"],
    "picks": ["team_1", "team_2"],
    "economy": ["team_1", "team_2"],
    "players": ["team", "opponent"],
}
MAP_COLUMNS = {
    "results": ["_map"],
    "economy": ["_map"],
    "players": [f"map_{n}" for n in range(1, PLAYER_MAP_SLOTS + 1)],
    "picks": [c for c, _, _ in VETO_STEPS],
}


def team_dimension(st: Staging, known: DataFrame | None = None) -> DataFrame:
    """(team_id, team_name): distinct trimmed team names of the eight team columns, and of a ``known`` dimension."""
    earlier = [(known, ["team_name"])] if known is not None else []
    names = conform_dimension([*earlier, *[(st.table(t), cols) for t, cols in TEAM_COLUMNS.items()]], "team_name")
    return with_surrogate_key(names, "team_name", "team_id")


def map_dimension(st: Staging, known: DataFrame | None = None) -> DataFrame:
    """(map_id, map_name): distinct trimmed names of the fourteen map columns, and of a ``known`` dimension."""
    earlier = [(known, ["map_name"])] if known is not None else []
    names = conform_dimension([*earlier, *[(st.table(t), cols) for t, cols in MAP_COLUMNS.items()]], "map_name")
    return with_surrogate_key(names, "map_name", "map_id")


def event_dimension(st: Staging, known: DataFrame | None = None) -> DataFrame:
    """(event_id, event_name): every cleaned event id, named by the greatest players label.

    The events of a ``known`` dimension count as if their exports were read again.
    """
    keys = [st.table(t).select(clean_int("event_id").alias("event_id")) for t in ("picks", "results", "economy")]
    labels = st.players.select(
        clean_int("event_id").alias("event_id"), blank_to_null("event_name").alias("event_name")
    )
    if known is not None:
        labels = labels.unionByName(known.select("event_id", "event_name"))
    dim = labelled_dimension(keys, labels, "event_id", "event_name")
    return dim.select("event_id", "event_name")


def typed_matches(st: Staging) -> DataFrame:
    """Distinct picks rows with a usable id, typed, keeping the trimmed team names."""
    return st.picks_rows.where(F.col("_mid").isNotNull()).select(
        F.col("_mid").alias("match_id"),
        parse_date("date").alias("match_date"),
        clean_int("event_id").alias("event_id"),
        clean_int("best_of").alias("best_of"),
        F.col("system"),
        parse_bool("inverted_teams").alias("inverted_teams"),
        blank_to_null("team_1").alias("team1_name"),
        blank_to_null("team_2").alias("team2_name"),
        *[F.col(c) for c, _, _ in VETO_STEPS],
    )


def results_summary(st: Staging) -> DataFrame:
    """Per cleaned match id: maxima of ranks and map wins, and the greatest match winner.

    ``winner_trimmed`` skips blanks and trims; ``winner_raw`` is the raw text maximum.  Maxima
    ignore repeats, so the raw table is aggregated directly (partial aggregation map-side).
    """
    r = st.results
    return (
        r.select(
            clean_int("match_id").alias("match_id"),
            clean_int("rank_1").alias("rank_1"),
            clean_int("rank_2").alias("rank_2"),
            clean_int("map_wins_1").alias("map_wins_1"),
            clean_int("map_wins_2").alias("map_wins_2"),
            blank_to_null("match_winner").alias("winner_trimmed"),
            F.col("match_winner").alias("winner_raw"),
        )
        .where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.max("rank_1").alias("rank_1"),
            F.max("rank_2").alias("rank_2"),
            F.max("map_wins_1").alias("map_wins_1"),
            F.max("map_wins_2").alias("map_wins_2"),
            F.max("winner_trimmed").alias("winner_trimmed"),
            F.max("winner_raw").alias("winner_raw"),
        )
    )


def veto_actions(matches: DataFrame, teams: DataFrame, maps: DataFrame) -> DataFrame:
    """Nine fixed veto steps per match row; blank cells and steps of a blank side dropped.

    ``matches`` needs match_id, team1_name, team2_name and the nine veto columns.
    """
    steps = [
        {
            "action_type": F.lit(kind),
            "side": F.lit(side).cast("int"),
            "cell": F.col(col),
        }
        for col, kind, side in VETO_STEPS
    ]
    long = unpivot_sequence(matches, ["match_id", "team1_name", "team2_name"], steps, index="action_idx")
    acting = F.when(F.col("side") == 1, F.col("team1_name")).when(F.col("side") == 2, F.col("team2_name"))
    long = (
        long.withColumn("map_name", blank_to_null("cell"))
        .withColumn("team_name", acting)
        .where(F.col("map_name").isNotNull() & (F.col("side").isNull() | F.col("team_name").isNotNull()))
    )
    long = lookup(long, maps, F.col("map_name"), "map_name", "map_id", "map_id", "inner")
    long = lookup(long, teams, F.col("team_name"), "team_name", "team_id", "team_id", "left")
    return long.select("match_id", "action_idx", "action_type", "team_id", "map_id")


def economy_rounds(rows: DataFrame, maps: DataFrame, played: DataFrame | None = None) -> DataFrame:
    """Rounds 1..30 of distinct economy rows with a usable match id and a known map.

    Output: match_id, map_id, round_number, v1, v2 (cleaned values), winner (raw), team1_name,
    team2_name (trimmed names of the economy row), t1_start, t2_start.  A round is kept when
    either value is present.  ``played`` (match_id, map_id) keeps only the maps it lists, which is
    settled before the rows grow thirtyfold.
    """
    base = rows.where(F.col("_mid").isNotNull()).withColumn("_map_name", blank_to_null("_map"))
    base = base.where(F.col("_map_name").isNotNull())
    base = lookup(base, maps, F.col("_map_name"), "map_name", "map_id", "map_id", "inner")
    if played is not None:
        base = base.join(played.select(F.col("match_id").alias("_mid"), "map_id"), ["_mid", "map_id"], "left_semi")
    groups = [
        {
            "v1": F.col(ROUND_VALUE_1.format(n=n)),
            "v2": F.col(ROUND_VALUE_2.format(n=n)),
            "winner": F.col(ROUND_WINNER.format(n=n)),
        }
        for n in range(1, ROUNDS + 1)
    ]
    keep = [
        F.col("_mid").alias("match_id"),
        "map_id",
        F.trim("team_1").alias("team1_name"),
        F.trim("team_2").alias("team2_name"),
        "t1_start",
        "t2_start",
    ]
    long = unpivot_groups(base, keep, groups, index="round_number")
    # A value without a digit cleans to NULL.  Asking for digits is cheap, so only rounds that stay are cleaned.
    long = long.where(F.col("v1").rlike("[0-9]") | F.col("v2").rlike("[0-9]"))
    return long.withColumn("v1", clean_int("v1")).withColumn("v2", clean_int("v2"))


def player_maps(rows: DataFrame, maps: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per non-blank map slot of distinct players rows with match and player ids.

    Team is looked up by trimmed name (rows with a blank or unknown team vanish); the
    opponent is left as trimmed text in ``opponent_text`` and as ``opponent_name``.
    """
    base = rows.where(F.col("_mid").isNotNull() & F.col("_pid").isNotNull())
    groups = [
        {
            "map_raw": F.col(f"map_{n}"),
            "kills": F.col(f"m{n}_kills"),
            "assists": F.col(f"m{n}_assists"),
            "deaths": F.col(f"m{n}_deaths"),
            "kast": F.col(f"m{n}_kast"),
            "adr": F.col(f"m{n}_adr"),
            "rating": F.col(f"m{n}_rating"),
        }
        for n in range(1, PLAYER_MAP_SLOTS + 1)
    ]
    keep = [
        F.col("_mid").alias("match_id"),
        F.col("_pid").alias("player_id"),
        "player_name",
        "country",
        blank_to_null("team").alias("team_name"),
        F.trim("opponent").alias("opponent_trimmed"),
    ]
    long = unpivot_groups(base, keep, groups, index="slot")
    long = long.withColumn("map_name", blank_to_null("map_raw")).where(F.col("map_name").isNotNull())
    long = lookup(long, maps, F.col("map_name"), "map_name", "map_id", "map_id", "inner")
    long = lookup(long, teams, F.col("team_name"), "team_name", "team_id", "team_id", "inner")
    return long.select(
        "match_id",
        "map_id",
        "player_id",
        "player_name",
        "country",
        "team_id",
        "opponent_trimmed",
        clean_int("kills").alias("kills"),
        clean_int("assists").alias("assists"),
        clean_int("deaths").alias("deaths"),
        clean_decimal("kast").alias("kast"),
        clean_decimal("adr").alias("adr"),
        clean_decimal("rating").alias("rating"),
    )


def semi(df: DataFrame, col: Column | str, parent_ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is a match id of ``parent_ids`` (no duplication)."""
    c = F.col(col) if isinstance(col, str) else col
    return df.join(parent_ids.select(F.col("match_id").alias("_parent_mid")), c == F.col("_parent_mid"), "left_semi")
