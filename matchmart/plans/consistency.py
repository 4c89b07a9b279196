"""Consistency reports over the exports: names that differ only in writing, and contradictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.clean import blank_to_null, clean_int, is_blank, parse_date
from matchmart.operators.similar_text import pairs_within
from matchmart.plans.model import MAP_COLUMNS, TEAM_COLUMNS
from matchmart.plans.staging import Staging
from matchmart.sources.checkpoint import reliable_checkpoint


def _name_cells(st: Staging, columns: Mapping[str, list[str]]) -> DataFrame:
    """name, n, plain: every trimmed name, the cells holding it, and the name without case and white space."""
    cells = None
    for table, cols in columns.items():
        part = st.table(table).select(F.explode(F.array(*[blank_to_null(c) for c in cols])).alias("name"))
        cells = part if cells is None else cells.unionByName(part)
    names = cells.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return names.withColumn("plain", F.lower(F.regexp_replace("name", r"\p{IsWhite_Space}+", "")))


def _alike_names(st: Staging, kind: str, columns: Mapping[str, list[str]]) -> DataFrame:
    groups = _name_cells(st, columns).groupBy("plain").agg(
        F.min(F.struct(-F.col("n"), "name")).getField("name").alias("suggested"),
        F.sort_array(F.collect_list("name")).alias("variants"), F.sum("n").alias("cells"),
    )
    return groups.where(F.size("variants") > 1).select(F.lit(kind).alias("kind"), "suggested", "variants", "cells")


def name_variants(st: Staging) -> DataFrame:
    """Team and map names that differ only in case or white space, with the most used one first.

    White space is that of Unicode, non-breaking spaces included, anywhere in the name.
    """
    return _alike_names(st, "team", TEAM_COLUMNS).unionByName(_alike_names(st, "map", MAP_COLUMNS))


def misspelt_team_names(st: Staging) -> DataFrame:
    """Pairs of team names that are one or two typing slips apart, whatever their case and white space.

    The name in fewer cells is probably the slip.  Names that differ in nothing else are left to
    ``name_variants``.
    """
    names = reliable_checkpoint(_name_cells(st, TEAM_COLUMNS), "team-names")
    pairs = pairs_within(names, "plain", 2)
    for side in ("1", "2"):
        pairs = pairs.join(names.select(F.col("plain").alias(f"text_{side}"), F.struct("name", "n").alias(f"side_{side}")), f"text_{side}")
    first, second = F.least("side_1", "side_2"), F.greatest("side_1", "side_2")
    return pairs.select(
        first["name"].alias("name_1"), second["name"].alias("name_2"), F.col("distance").cast("int").alias("distance"),
        first["n"].alias("cells_1"), second["n"].alias("cells_2"))


def cross_export_conflicts(st: Staging) -> DataFrame:
    """Rows of the other exports that contradict their match's only picks row, per finding.

    Blank values contradict nothing, and differently written equal dates or ids agree.
    """

    def described(rows: DataFrame, team_1: str, team_2: str, prefix: str) -> DataFrame:
        values = {
            "a": blank_to_null(team_1), "b": blank_to_null(team_2), "dated": ~is_blank("date"),
            "day": parse_date("date", strict=False), "event": clean_int("event_id"),
        }
        return rows.select("_mid", *[v.alias(prefix + k) for k, v in values.items()])

    picks = described(st.picks_rows, "team_1", "team_2", "p_")
    columns = [c for c in picks.columns if c != "_mid"]
    picks = picks.groupBy("_mid").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in columns]).where("n = 1")
    same, crossed = F.expr("a = p_a and b = p_b"), F.expr("a = p_b and b = p_a")
    named = F.expr("a is not null and b is not null and p_a is not null and p_b is not null")
    parts = []
    for table, rows, teams in (
        ("results", st.results_rows, ("team_1", "team_2")), ("economy", st.economy_rows, ("team_1", "team_2")),
        ("players", st.players_rows, ("team", "opponent")),
    ):
        found = {
            "teams_swapped": named & crossed & ~same & F.lit(table != "players"),
            "teams_differ": named & ~crossed & ~same,
            "date": F.expr("dated and p_dated and not coalesce(day = p_day, false)"),
            "event": F.expr("event <> p_event"),
        }
        both = described(rows, *teams, "").join(picks, "_mid")
        findings = both.select("_mid", F.explode(F.array(*[F.when(c, F.lit(k)) for k, c in found.items()])).alias("finding"))
        parts.append(
            findings.where("finding is not null").groupBy(F.col("_mid").alias("match_id"), "finding")
            .agg(F.count(F.lit(1)).alias("rows")).select("match_id", F.lit(table).alias("table_name"), "finding", "rows")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
