"""Declared shape of every normalised and warehouse table: columns, keys and constraints.

Parquet enforces none of these, so the builds check them (see ``plans.checks``) before a
layer is published.  Foreign keys are (child columns, parent table, parent columns).
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[tuple[tuple[str, ...], str, tuple[str, ...]], ...] = ()
    slots: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, typ = part.split()
        out.append((name, typ))
    return tuple(out)


DEC = "decimal(18,6)"

REL = [
    TableSpec("rel_team", "rel", _cols("team_id int, team_name string"), ("team_id",),
              required=("team_name",), unique=(("team_name",),)),
    TableSpec("rel_map", "rel", _cols("map_id int, map_name string"), ("map_id",),
              required=("map_name",), unique=(("map_name",),)),
    TableSpec("rel_event", "rel", _cols("event_id int, event_name string"), ("event_id",)),
    TableSpec("rel_match", "rel",
              _cols("match_id int, match_date date, event_id int, best_of int, system string, "
                    "inverted_teams boolean"),
              ("match_id",), references=((("event_id",), "rel_event", ("event_id",)),)),
    TableSpec("rel_match_team", "rel",
              _cols("match_id int, team_slot smallint, team_id int, rank int, map_wins int, "
                    "is_winner boolean"),
              ("match_id", "team_slot"), required=("team_slot",),
              unique=(("match_id", "team_id"),),
              references=((("match_id",), "rel_match", ("match_id",)),
                          (("team_id",), "rel_team", ("team_id",))),
              slots=("team_slot",)),
    TableSpec("rel_match_map", "rel",
              _cols("match_id int, map_id int, team1_score int, team2_score int, "
                    "starting_ct_slot smallint, winner_slot smallint, team1_ct int, team1_t int, "
                    "team2_ct int, team2_t int"),
              ("match_id", "map_id"),
              references=((("match_id",), "rel_match", ("match_id",)),
                          (("map_id",), "rel_map", ("map_id",))),
              slots=("starting_ct_slot", "winner_slot")),
    TableSpec("rel_veto_action", "rel",
              _cols("match_id int, action_idx int, action_type string, team_id int, map_id int"),
              ("match_id", "action_idx"),
              references=((("match_id",), "rel_match", ("match_id",)),
                          (("team_id",), "rel_team", ("team_id",)),
                          (("map_id",), "rel_map", ("map_id",)))),
    TableSpec("rel_economy_round", "rel",
              _cols("match_id int, map_id int, round_number int, team1_value int, team2_value int, "
                    "winner_slot smallint, t1_start string, t2_start string"),
              ("match_id", "map_id", "round_number"),
              references=((("match_id", "map_id"), "rel_match_map", ("match_id", "map_id")),),
              slots=("winner_slot",)),
    TableSpec("rel_player", "rel", _cols("player_id int, player_name string, country string"),
              ("player_id",)),
    TableSpec("rel_player_map", "rel",
              _cols(f"match_id int, map_id int, player_id int, team_id int, opponent_team_id int, "
                    f"kills int, assists int, deaths int, kast {DEC}, adr {DEC}, rating {DEC}"),
              ("match_id", "map_id", "player_id"),
              references=((("match_id",), "rel_match", ("match_id",)),
                          (("map_id",), "rel_map", ("map_id",)),
                          (("player_id",), "rel_player", ("player_id",)),
                          (("team_id",), "rel_team", ("team_id",)),
                          (("opponent_team_id",), "rel_team", ("team_id",)))),
]

DWH = [
    TableSpec("dim_team", "dwh", _cols("team_id int, team_name string"), ("team_id",),
              required=("team_name",), unique=(("team_name",),)),
    TableSpec("dim_map", "dwh", _cols("map_id int, map_name string"), ("map_id",),
              required=("map_name",), unique=(("map_name",),)),
    TableSpec("dim_event", "dwh", _cols("event_id int, event_name string"), ("event_id",)),
    TableSpec("fact_match", "dwh",
              _cols("match_id int, match_date date, event_id int, team1_id int, team2_id int, "
                    "best_of int, system string, inverted_teams boolean, match_winner string, "
                    "map_wins_1 int, map_wins_2 int, rank_1 int, rank_2 int"),
              ("match_id",),
              references=((("event_id",), "dim_event", ("event_id",)),
                          (("team1_id",), "dim_team", ("team_id",)),
                          (("team2_id",), "dim_team", ("team_id",)))),
    TableSpec("fact_match_map", "dwh",
              _cols("match_id int, map_id int, result_1 int, result_2 int, map_winner string, "
                    "starting_ct string, ct_1 int, t_1 int, ct_2 int, t_2 int"),
              ("match_id", "map_id"),
              references=((("match_id",), "fact_match", ("match_id",)),
                          (("map_id",), "dim_map", ("map_id",)))),
    TableSpec("fact_veto_action", "dwh",
              _cols("match_id int, action_idx int, action_type string, team_id int, map_id int"),
              ("match_id", "action_idx"),
              references=((("match_id",), "fact_match", ("match_id",)),
                          (("team_id",), "dim_team", ("team_id",)),
                          (("map_id",), "dim_map", ("map_id",)))),
    TableSpec("fact_economy_round", "dwh",
              _cols("match_id int, map_id int, round_number int, t1_value int, t2_value int, "
                    "round_winner string, t1_start string, t2_start string"),
              ("match_id", "map_id", "round_number"),
              references=((("match_id",), "fact_match", ("match_id",)),
                          (("map_id",), "dim_map", ("map_id",)))),
    TableSpec("fact_player_map", "dwh",
              _cols(f"match_id int, map_id int, player_id int, player_name string, country string, "
                    f"team_id int, opponent_name string, kills int, assists int, deaths int, "
                    f"kast {DEC}, adr {DEC}, rating {DEC}"),
              ("match_id", "map_id", "player_id"),
              references=((("match_id",), "fact_match", ("match_id",)),
                          (("map_id",), "dim_map", ("map_id",)),
                          (("team_id",), "dim_team", ("team_id",)))),
    TableSpec("dim_date", "dwh",
              _cols("date_sk int, full_date date, day smallint, month smallint, year smallint, "
                    "iso_dow smallint, iso_week smallint, is_weekend boolean"),
              ("date_sk",),
              required=("date_sk", "full_date", "day", "month", "year", "iso_dow", "iso_week",
                        "is_weekend"),
              unique=(("full_date",),)),
    TableSpec("dim_player", "dwh", _cols("player_id int, player_name string, country string"),
              ("player_id",), required=("player_name",)),
    TableSpec("fact_team_map_result", "dwh",
              _cols("match_id int, map_id int, event_id int, date_sk int, team_id int, "
                    "opponent_id int, team_slot smallint, score_for smallint, "
                    "score_against smallint, round_diff smallint, is_winner boolean"),
              ("match_id", "map_id", "team_id"),
              required=("match_id", "map_id", "event_id", "date_sk", "team_id", "opponent_id",
                        "team_slot", "score_for", "score_against", "round_diff", "is_winner"),
              references=((("map_id",), "dim_map", ("map_id",)),
                          (("event_id",), "dim_event", ("event_id",)),
                          (("date_sk",), "dim_date", ("date_sk",)),
                          (("team_id",), "dim_team", ("team_id",)),
                          (("opponent_id",), "dim_team", ("team_id",))),
              slots=("team_slot",)),
    TableSpec("fact_player_map_star", "dwh",
              _cols(f"match_id int, map_id int, event_id int, date_sk int, player_id int, "
                    f"team_id int, kills int, assists int, deaths int, kast {DEC}, adr {DEC}, "
                    f"rating {DEC}, kdiff int, kd_ratio decimal(28,16)"),
              ("match_id", "map_id", "player_id"),
              required=("match_id", "map_id", "event_id", "date_sk", "player_id", "team_id"),
              references=((("map_id",), "dim_map", ("map_id",)),
                          (("event_id",), "dim_event", ("event_id",)),
                          (("date_sk",), "dim_date", ("date_sk",)),
                          (("player_id",), "dim_player", ("player_id",)),
                          (("team_id",), "dim_team", ("team_id",)))),
]

SPECS = {s.name: s for s in REL + DWH}
REL_TABLES = [s.name for s in REL]
DWH_TABLES = [s.name for s in DWH]


def conform(df, spec: TableSpec):
    """Project ``df`` onto the spec's columns, in order, with the declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
