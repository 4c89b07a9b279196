"""The warehouse layer: dimensions, facts and the two star facts, built from staging.

It never reads the normalised tables: both layers read staging and number their dimensions
by the same rule, so equal input gives equal keys.  ``dim_date``, ``dim_player`` and the star
facts derive from the warehouse tables of the same ``DwhLayer``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import (
    blank_to_null,
    clean_int,
    date_key,
    date_parts,
    safe_kd_ratio,
)
from matchmart.operators.dimensions import date_spine, lookup
from matchmart.operators.reshape import mirror_sides
from matchmart.plans import model
from matchmart.plans.model import layer_table
from matchmart.plans.specs import DWH_TABLES, SPECS, conform
from matchmart.plans.staging import Staging
from matchmart.sources.layers import LayerStore


class DwhLayer:
    """Lazily built warehouse tables over one ``Staging``."""

    def __init__(
        self,
        staging: Staging | None,
        freeze: Callable[[str, DataFrame], DataFrame] | None = None,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.st = staging
        self.overrides = dict(overrides or {})
        self.freeze = (lambda name, df: freeze(name, conform(df, SPECS[name]))) if freeze else None

    @classmethod
    def published(cls, store: LayerStore) -> "DwhLayer":
        """The tables of the version published now; later versions don't change them."""
        return cls(None, overrides=store.read_layer("dwh", DWH_TABLES))

    def table(self, name: str) -> DataFrame:
        return conform(getattr(self, name), SPECS[name])

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in DWH_TABLES}

    @layer_table
    def dim_team(self) -> DataFrame:
        return model.team_dimension(self.st)

    @layer_table
    def dim_map(self) -> DataFrame:
        return model.map_dimension(self.st)

    @layer_table
    def dim_event(self) -> DataFrame:
        return model.event_dimension(self.st)

    @layer_table
    def _matches(self) -> DataFrame:
        m = model.typed_matches(self.st)
        return m.where(F.col("team1_name").isNotNull() & F.col("team2_name").isNotNull())

    @layer_table
    def fact_match(self) -> DataFrame:
        m = lookup(self._matches, self.dim_team, F.col("team1_name"), "team_name", "team_id", "team1_id")
        m = lookup(m, self.dim_team, F.col("team2_name"), "team_name", "team_id", "team2_id")
        summary = model.results_summary(self.st)
        m = m.join(summary, "match_id", "left")
        return m.select(
            "match_id", "match_date", "event_id", "team1_id", "team2_id", "best_of", "system",
            "inverted_teams", F.col("winner_raw").alias("match_winner"),
            "map_wins_1", "map_wins_2", "rank_1", "rank_2",
        )

    @layer_table
    def fact_match_map(self) -> DataFrame:
        r = model.semi(self.st.results_rows, "_mid", self.fact_match)
        r = r.withColumn("_map_name", blank_to_null("_map")).where(F.col("_map_name").isNotNull())
        r = lookup(r, self.dim_map, F.col("_map_name"), "map_name", "map_id", "map_id", "inner")
        return r.select(
            F.col("_mid").alias("match_id"),
            "map_id",
            clean_int("result_1").alias("result_1"),
            clean_int("result_2").alias("result_2"),
            "map_winner",
            "starting_ct",
            clean_int("ct_1").alias("ct_1"),
            clean_int("t_1").alias("t_1"),
            clean_int("ct_2").alias("ct_2"),
            clean_int("t_2").alias("t_2"),
        )

    @layer_table
    def fact_veto_action(self) -> DataFrame:
        matches = model.semi(model.typed_matches(self.st), "match_id", self.fact_match)
        return model.veto_actions(matches, self.dim_team, self.dim_map)

    @layer_table
    def fact_economy_round(self) -> DataFrame:
        rows = model.semi(self.st.economy_rows, "_mid", self.fact_match)
        rounds = model.economy_rounds(rows, self.dim_map)
        return rounds.select(
            "match_id", "map_id", "round_number",
            F.col("v1").alias("t1_value"), F.col("v2").alias("t2_value"),
            F.col("winner").alias("round_winner"), "t1_start", "t2_start",
        )

    @layer_table
    def fact_player_map(self) -> DataFrame:
        rows = model.semi(self.st.players_rows, "_mid", self.fact_match)
        pm = model.player_maps(rows, self.dim_map, self.dim_team)
        return pm.select(
            "match_id", "map_id", "player_id", "player_name", "country", "team_id",
            F.col("opponent_trimmed").alias("opponent_name"),
            "kills", "assists", "deaths", "kast", "adr", "rating",
        )

    @layer_table
    def dim_date(self) -> DataFrame:
        days = date_spine(self.fact_match, "match_date", "full_date")
        return days.select(date_key("full_date").alias("date_sk"), "full_date", *date_parts("full_date"))

    @layer_table
    def dim_player(self) -> DataFrame:
        name = F.coalesce(blank_to_null("player_name"), F.lit("Unknown"))
        return self.fact_player_map.select("player_id", name.alias("player_name"), "country").distinct()

    @layer_table
    def _dated_matches(self) -> DataFrame:
        return self.fact_match.where(F.col("match_date").isNotNull()).select(
            "match_id", "event_id", date_key("match_date").alias("date_sk"), "team1_id", "team2_id"
        )

    @layer_table
    def fact_team_map_result(self) -> DataFrame:
        mm = self.fact_match_map.select("match_id", "map_id", "result_1", "result_2")
        j = mm.join(self._dated_matches, "match_id", "inner")
        s1, s2 = F.col("result_1"), F.col("result_2")
        sides = mirror_sides(
            j,
            ["match_id", "map_id", "event_id", "date_sk"],
            {"team_id": F.col("team1_id"), "opponent_id": F.col("team2_id"),
             "own": s1, "other": s2},
            {"team_id": F.col("team2_id"), "opponent_id": F.col("team1_id"),
             "own": s2, "other": s1},
            slot="team_slot",
        )
        score_for = F.coalesce(F.col("own"), F.lit(0))
        score_against = F.coalesce(F.col("other"), F.lit(0))
        return sides.select(
            "match_id", "map_id", "event_id", "date_sk", "team_id", "opponent_id",
            F.col("team_slot").cast("smallint").alias("team_slot"),
            score_for.cast("smallint").alias("score_for"),
            score_against.cast("smallint").alias("score_against"),
            (score_for - score_against).cast("smallint").alias("round_diff"),
            F.coalesce(F.col("own") > F.col("other"), F.lit(False)).alias("is_winner"),
        )

    @layer_table
    def fact_player_map_star(self) -> DataFrame:
        pm = self.fact_player_map.join(
            self._dated_matches.select("match_id", "event_id", "date_sk"), "match_id", "inner"
        )
        k, d = F.col("kills"), F.col("deaths")
        return pm.select(
            "match_id", "map_id", "event_id", "date_sk", "player_id", "team_id",
            "kills", "assists", "deaths", "kast", "adr", "rating",
            (k - d).alias("kdiff"),
            safe_kd_ratio(k, d).alias("kd_ratio"),
        )
