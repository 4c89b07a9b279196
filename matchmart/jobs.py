"""Ready-to-run jobs: each takes a session and the folder holding the four staged exports.

Every function reads ``{source_dir}/{picks,results,economy,players}.parquet`` and returns the result as
a DataFrame.  Calling it may already run jobs: numbered dimensions and checked tables are written to
the checkpoint folder first.  The same builders are available on
``RelLayer`` / ``DwhLayer`` for callers that already hold staging DataFrames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans import analytics, audit, build, checks, consistency, features, kpi, map_sheets as sheets, models, quarantine, reports, staging_jobs, strength, summaries
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.rel import RelLayer
from matchmart.plans.specs import SPECS
from matchmart.plans.staging import Staging
from matchmart.sources.buckets import BucketStore
from matchmart.sources.checkpoint import checkpoint_root, reliable_checkpoint
from matchmart.sources.layers import LayerStore


def _rel(spark: SparkSession, source_dir: str) -> RelLayer:
    return RelLayer(Staging.from_parquet(spark, source_dir))


def _dwh(spark: SparkSession, source_dir: str) -> DwhLayer:
    return DwhLayer(Staging.from_parquet(spark, source_dir))


def rel_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_team``."""
    return _rel(spark, source_dir).table("rel_team")

def rel_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_map``."""
    return _rel(spark, source_dir).table("rel_map")

def rel_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_event``."""
    return _rel(spark, source_dir).table("rel_event")

def rel_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_match``."""
    return _rel(spark, source_dir).table("rel_match")

def rel_match_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_match_team``."""
    return _rel(spark, source_dir).table("rel_match_team")

def rel_match_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_match_map``."""
    return _rel(spark, source_dir).table("rel_match_map")

def rel_veto_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_veto_action``."""
    return _rel(spark, source_dir).table("rel_veto_action")

def rel_economy_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_economy_round``."""
    return _rel(spark, source_dir).table("rel_economy_round")

def rel_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_player``."""
    return _rel(spark, source_dir).table("rel_player")

def rel_player_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised table ``rel_player_map``."""
    return _rel(spark, source_dir).table("rel_player_map")

def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``dim_team``."""
    return _dwh(spark, source_dir).table("dim_team")

def dim_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``dim_map``."""
    return _dwh(spark, source_dir).table("dim_map")

def dim_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``dim_event``."""
    return _dwh(spark, source_dir).table("dim_event")

def fact_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``fact_match``."""
    return _dwh(spark, source_dir).table("fact_match")

def fact_match_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``fact_match_map``."""
    return _dwh(spark, source_dir).table("fact_match_map")

def fact_veto_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``fact_veto_action``."""
    return _dwh(spark, source_dir).table("fact_veto_action")

def fact_economy_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``fact_economy_round``."""
    return _dwh(spark, source_dir).table("fact_economy_round")

def fact_player_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``fact_player_map``."""
    return _dwh(spark, source_dir).table("fact_player_map")

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``dim_date``."""
    return _dwh(spark, source_dir).table("dim_date")

def dim_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``dim_player``."""
    return _dwh(spark, source_dir).table("dim_player")

def fact_team_map_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``fact_team_map_result``."""
    return _dwh(spark, source_dir).table("fact_team_map_result")

def fact_player_map_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse table ``fact_player_map_star``."""
    return _dwh(spark, source_dir).table("fact_player_map_star")


def kpi_team_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 teams by map win rate, at least 50 maps."""
    return kpi.team_win_rate(_dwh(spark, source_dir))


def kpi_player_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 player names by mean rating, at least 30 rated maps."""
    return kpi.player_rating(_dwh(spark, source_dir))


def kpi_map_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 most played maps."""
    return kpi.map_popularity(_dwh(spark, source_dir))


def kpi_monthly_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate per month and team, at least 20 maps."""
    return kpi.monthly_win_rate(_dwh(spark, source_dir))


def kpi_team_map_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team x map win rates, at least 20 maps."""
    return kpi.team_map_win_rate(_dwh(spark, source_dir))


def kpi_weekend_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend win rate per map, at least 50 weekend rows."""
    return kpi.weekend_win_rate(_dwh(spark, source_dir))


def rel_top_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 most played maps of the normalised layer."""
    return kpi.rel_top_maps(_rel(spark, source_dir))


def rel_top_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 raw player names by mean rating on the normalised layer."""
    return kpi.rel_top_players(_rel(spark, source_dir))


# Constraint reports and audits.  The tables a report needs, and those they derive from, are written
# once to the shared checkpoint folder; the report then reads them.

def _frozen_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> tuple[Staging, dict[str, DataFrame]]:
    st = Staging.from_parquet(spark, source_dir)

    def freeze(name: str, df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df, name)

    layers = {"rel": RelLayer(st, freeze), "dwh": DwhLayer(st, freeze)}
    return st, {n: getattr(layers[SPECS[n].layer], n) for n in names}


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and duplicate primary keys of all 22 layer tables."""
    return checks.primary_key_report(_frozen_tables(spark, source_dir, SPECS)[1])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the six alternate keys."""
    return checks.unique_report(_frozen_tables(spark, source_dir, [n for n, s in SPECS.items() if s.unique])[1])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required column."""
    return checks.not_null_report(_frozen_tables(spark, source_dir, [n for n, s in SPECS.items() if s.required])[1])


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose declared reference matches no parent row."""
    parents = {parent for s in SPECS.values() for _, parent, _ in s.references}
    return checks.foreign_key_report(_frozen_tables(spark, source_dir, [n for n, s in SPECS.items() if s.references or n in parents])[1])


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slot values outside 1 and 2."""
    return checks.domain_report(_frozen_tables(spark, source_dir, [n for n, s in SPECS.items() if s.slots])[1])


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every staging, normalised and warehouse table."""
    st, tables = _frozen_tables(spark, source_dir, SPECS)
    return audit.row_count_report(st, tables)


def audit_teams_per_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches that do not have exactly two match-team rows."""
    rel = _rel(spark, source_dir)
    return audit.teams_per_match(rel.rel_match, rel.rel_match_team)


# Whole-layer builds.  ``warehouse_root`` is where layers are published; by default a new
# folder under the shared checkpoint folder.

def _default_root(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_root(spark)}/matchmart-{kind}-{uuid.uuid4().hex[:12]}"


def rel_build(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build, check and publish the ten normalised tables; table_name and rows."""
    root = warehouse_root or _default_root(spark, "layers")
    return build.build_rel(spark, Staging.from_parquet(spark, source_dir), root)


def dwh_build(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build, check and publish the twelve warehouse tables; table_name and rows."""
    root = warehouse_root or _default_root(spark, "layers")
    return build.build_dwh(spark, Staging.from_parquet(spark, source_dir), root)


def quarantine_build(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the warehouse without the raw rows that would block it; rows published and set aside, by reason."""
    store = LayerStore(spark, warehouse_root or _default_root(spark, "layers"))
    return quarantine.quarantine_report(quarantine.build_with_quarantine(store, Staging.from_parquet(spark, source_dir)))


# Analytics.

def map_veto_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bans, picks, deciders and ban share per map."""
    return analytics.map_veto_rates(_dwh(spark, source_dir))


def team_veto_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bans and picks per team and map."""
    return analytics.team_veto_profile(_dwh(spark, source_dir))


def map_ct_round_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of regulation rounds won on the CT side, per map."""
    return analytics.map_ct_round_share(_dwh(spark, source_dir))


def economy_advantage_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round win rate of the richer side by equipment value gap band."""
    return analytics.economy_advantage_win_rate(_rel(spark, source_dir))


def player_career_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career totals per player."""
    return analytics.player_career_stats(_dwh(spark, source_dir))


def event_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, maps, teams, players and dates per event."""
    return analytics.event_summary(_dwh(spark, source_dir))


def player_kd_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 player ids by kill-death ratio, at least 30 maps."""
    return analytics.player_kd_leaders(_dwh(spark, source_dir))


def team_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head-to-head record of every pair of teams."""
    return analytics.team_head_to_head(_dwh(spark, source_dir))


def team_rolling_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins over each team's last ten maps, at every map."""
    return analytics.team_rolling_form(_dwh(spark, source_dir))


def player_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stints of players with teams, with validity dates."""
    return analytics.player_team_history(_dwh(spark, source_dir))


def approx_distinct_players_per_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star rows and approximate distinct players per event."""
    return analytics.approx_distinct_players_per_event(_dwh(spark, source_dir))


def rating_quantiles_per_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of rating per map."""
    return analytics.rating_quantiles_per_map(_dwh(spark, source_dir))


def team_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of teams that played each other."""
    return analytics.team_components(_dwh(spark, source_dir))


def team_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strength of every team from all its maps at once."""
    return strength.team_strength(_dwh(spark, source_dir))


def pre_match_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about each team before each map."""
    return features.pre_match_features(_dwh(spark, source_dir))


def active_players_by_window(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Store monthly player summaries, then answer the last month, quarter and year before each month from them."""
    store = LayerStore(spark, warehouse_root or _default_root(spark, "layers"))
    return summaries.players_by_window(summaries.store_player_months(_dwh(spark, source_dir), store))


def map_sheets(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Store the facts in buckets of the match id, then join them into one wide row per played map."""
    store = BucketStore(spark, warehouse_root or _default_root(spark, "buckets"), "match_id")
    return sheets.map_sheets(sheets.store_match_facts(_dwh(spark, source_dir), store))


# Staging profiles.

def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact repeats, unusable ids, orphans and undated rows of each export."""
    return staging_jobs.quality_report(Staging.from_parquet(spark, source_dir))


def staging_value_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that would make the layer builds fail."""
    return staging_jobs.value_violations(Staging.from_parquet(spark, source_dir))


# Models.

def map_winner_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and evaluate the map winner model; metrics per split."""
    return models.map_winner_model(_dwh(spark, source_dir))


def round_winner_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and evaluate the round winner model; metrics per split."""
    return models.round_winner_model(_rel(spark, source_dir))


def map_pool_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Veto actions, vetoing matches and plays per map and month."""
    return analytics.map_pool_by_month(_dwh(spark, source_dir))


# Match reports and consistency of the exports.

def map_pool_rotation(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each map entered and left the pool."""
    return reports.map_pool_rotation(_dwh(spark, source_dir))


def economy_buy_type_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round win rate by side and both teams' buy types."""
    return reports.economy_buy_type_win_rate(_rel(spark, source_dir))


def pistol_round_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What winning a half's first round is worth."""
    return reports.pistol_round_impact(_rel(spark, source_dir))


def picked_map_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate per map, by who picked it."""
    return reports.picked_map_win_rate(_dwh(spark, source_dir))


def player_map_specialists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players rated far above their own mean on one map."""
    return reports.player_map_specialists(_dwh(spark, source_dir))


def event_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final table of every event."""
    return reports.event_standings(_dwh(spark, source_dir))


def lineup_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record of every set of players that played together for a team."""
    return reports.lineup_records(_dwh(spark, source_dir))


def name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team and map names that differ only in case or white space."""
    return consistency.name_variants(Staging.from_parquet(spark, source_dir))


def cross_export_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose exports contradict each other."""
    return consistency.cross_export_conflicts(Staging.from_parquet(spark, source_dir))
