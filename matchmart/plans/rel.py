"""The normalised layer: ten tables built from staging.

``RelLayer`` builds each table lazily as a DataFrame; tables that feed others (dimensions,
``rel_match``, ``rel_match_map``) are built once per layer object and reused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import blank_to_null, clean_int, label_to_slot
from matchmart.operators.dimensions import lookup
from matchmart.operators.reshape import mirror_sides
from matchmart.plans import model
from matchmart.plans.model import layer_table
from matchmart.plans.specs import REL_TABLES, SPECS, conform
from matchmart.plans.staging import Staging
from matchmart.sources.layers import LayerStore


class RelLayer:
    """Lazily built normalised tables over one ``Staging``."""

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
    def published(cls, store: LayerStore) -> "RelLayer":
        """The tables of the version published now; later versions don't change them."""
        return cls(None, overrides=store.read_layer("rel", REL_TABLES))

    def table(self, name: str) -> DataFrame:
        return conform(getattr(self, name), SPECS[name])

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in REL_TABLES}

    @layer_table
    def rel_team(self) -> DataFrame:
        return model.team_dimension(self.st)

    @layer_table
    def rel_map(self) -> DataFrame:
        return model.map_dimension(self.st)

    @layer_table
    def rel_event(self) -> DataFrame:
        return model.event_dimension(self.st)

    @layer_table
    def _matches(self) -> DataFrame:
        return model.typed_matches(self.st)

    @layer_table
    def rel_match(self) -> DataFrame:
        return self._matches.select("match_id", "match_date", "event_id", "best_of", "system", "inverted_teams")

    @layer_table
    def rel_match_team(self) -> DataFrame:
        summary = model.results_summary(self.st)
        m = self._matches.select("match_id", "team1_name", "team2_name").join(summary, "match_id", "left")
        sides = mirror_sides(
            m,
            ["match_id", "winner_trimmed"],
            {"team_name": F.col("team1_name"), "other_name": F.col("team2_name"),
             "rank": F.col("rank_1"), "map_wins": F.col("map_wins_1")},
            {"team_name": F.col("team2_name"), "other_name": F.col("team1_name"),
             "rank": F.col("rank_2"), "map_wins": F.col("map_wins_2")},
            slot="team_slot",
        ).where(F.col("team_name").isNotNull())
        sides = lookup(sides, self.rel_team, F.col("team_name"), "team_name", "team_id", "team_id", "inner")
        w = F.col("winner_trimmed")
        is_winner = F.when(w == F.col("team_name"), F.lit(True)).when(w == F.col("other_name"), F.lit(False))
        return sides.select(
            "match_id", F.col("team_slot").cast("smallint").alias("team_slot"), "team_id", "rank", "map_wins",
            is_winner.alias("is_winner"),
        )

    @layer_table
    def rel_match_map(self) -> DataFrame:
        r = model.semi(self.st.results_rows, "_mid", self.rel_match)
        r = r.withColumn("_map_name", blank_to_null("_map")).where(F.col("_map_name").isNotNull())
        r = lookup(r, self.rel_map, F.col("_map_name"), "map_name", "map_id", "map_id", "inner")
        t1, t2 = F.trim("team_1"), F.trim("team_2")
        return r.select(
            F.col("_mid").alias("match_id"),
            "map_id",
            clean_int("result_1").alias("team1_score"),
            clean_int("result_2").alias("team2_score"),
            label_to_slot(F.col("starting_ct"), t1, t2).alias("starting_ct_slot"),
            label_to_slot(F.col("map_winner"), t1, t2).alias("winner_slot"),
            clean_int("ct_1").alias("team1_ct"),
            clean_int("t_1").alias("team1_t"),
            clean_int("ct_2").alias("team2_ct"),
            clean_int("t_2").alias("team2_t"),
        )

    @layer_table
    def rel_veto_action(self) -> DataFrame:
        return model.veto_actions(self._matches, self.rel_team, self.rel_map)

    @layer_table
    def rel_economy_round(self) -> DataFrame:
        rounds = model.economy_rounds(self.st.economy_rows, self.rel_map, self.rel_match_map)
        return rounds.select(
            "match_id",
            "map_id",
            "round_number",
            F.col("v1").alias("team1_value"),
            F.col("v2").alias("team2_value"),
            label_to_slot(F.col("winner"), F.col("team1_name"), F.col("team2_name")).alias("winner_slot"),
            "t1_start",
            "t2_start",
        )

    @layer_table
    def rel_player(self) -> DataFrame:
        p = self.st.players.select(clean_int("player_id").alias("player_id"), "player_name", "country")
        return p.where(F.col("player_id").isNotNull()).distinct()

    @layer_table
    def rel_player_map(self) -> DataFrame:
        rows = model.semi(self.st.players_rows, "_mid", self.rel_match)
        pm = model.player_maps(rows, self.rel_map, self.rel_team)
        pm = lookup(pm, self.rel_team, F.col("opponent_trimmed"), "team_name", "team_id", "opponent_team_id", "left")
        return pm.select(
            "match_id", "map_id", "player_id", "team_id", "opponent_team_id",
            "kills", "assists", "deaths", "kast", "adr", "rating",
        )
