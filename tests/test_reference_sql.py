"""Every layer table, KPI and exact analytic against its independent DuckDB statement, on the
smallest scale and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from matchmart.plans import analytics, consistency, kpi, reports
from matchmart.plans import reference_sql as R
from matchmart.plans.dwh import DwhLayer
from matchmart.plans.rel import RelLayer
from matchmart.plans.staging import Staging
from matchmart.streaming import aggregates
from tests.helpers import assert_same, duckdb_on

FOLDERS = ["sf0.001", "odd"]

ORDERED = {"KPI_TEAM_WIN_RATE_SQL", "KPI_PLAYER_RATING_SQL", "KPI_MAP_POPULARITY_SQL", "KPI_MONTHLY_WIN_RATE_SQL",
           "KPI_TEAM_MAP_WIN_RATE_SQL", "KPI_WEEKEND_WIN_RATE_SQL", "REL_TOP_MAPS_SQL", "REL_TOP_PLAYERS_SQL",
           "PLAYER_KD_LEADERS_SQL"}

QUERIES = {
    "KPI_TEAM_WIN_RATE_SQL": lambda rel, dwh, st: kpi.team_win_rate(dwh),
    "KPI_PLAYER_RATING_SQL": lambda rel, dwh, st: kpi.player_rating(dwh),
    "KPI_MAP_POPULARITY_SQL": lambda rel, dwh, st: kpi.map_popularity(dwh),
    "KPI_MONTHLY_WIN_RATE_SQL": lambda rel, dwh, st: kpi.monthly_win_rate(dwh),
    "KPI_TEAM_MAP_WIN_RATE_SQL": lambda rel, dwh, st: kpi.team_map_win_rate(dwh),
    "KPI_WEEKEND_WIN_RATE_SQL": lambda rel, dwh, st: kpi.weekend_win_rate(dwh),
    "REL_TOP_MAPS_SQL": lambda rel, dwh, st: kpi.rel_top_maps(rel),
    "REL_TOP_PLAYERS_SQL": lambda rel, dwh, st: kpi.rel_top_players(rel),
    "MAP_VETO_RATES_SQL": lambda rel, dwh, st: analytics.map_veto_rates(dwh),
    "TEAM_VETO_PROFILE_SQL": lambda rel, dwh, st: analytics.team_veto_profile(dwh),
    "MAP_CT_ROUND_SHARE_SQL": lambda rel, dwh, st: analytics.map_ct_round_share(dwh),
    "ECONOMY_ADVANTAGE_WIN_RATE_SQL": lambda rel, dwh, st: analytics.economy_advantage_win_rate(rel),
    "PLAYER_CAREER_STATS_SQL": lambda rel, dwh, st: analytics.player_career_stats(dwh),
    "EVENT_SUMMARY_SQL": lambda rel, dwh, st: analytics.event_summary(dwh),
    "PLAYER_KD_LEADERS_SQL": lambda rel, dwh, st: analytics.player_kd_leaders(dwh),
    "TEAM_HEAD_TO_HEAD_SQL": lambda rel, dwh, st: analytics.team_head_to_head(dwh),
    "TEAM_ROLLING_FORM_SQL": lambda rel, dwh, st: analytics.team_rolling_form(dwh),
    "PLAYER_TEAM_HISTORY_SQL": lambda rel, dwh, st: analytics.player_team_history(dwh),
    "MAP_POOL_BY_MONTH_SQL": lambda rel, dwh, st: analytics.map_pool_by_month(dwh),
    "MAP_POOL_ROTATION_SQL": lambda rel, dwh, st: reports.map_pool_rotation(dwh),
    "ECONOMY_BUY_TYPE_WIN_RATE_SQL": lambda rel, dwh, st: reports.economy_buy_type_win_rate(rel),
    "PISTOL_ROUND_IMPACT_SQL": lambda rel, dwh, st: reports.pistol_round_impact(rel),
    "PICKED_MAP_WIN_RATE_SQL": lambda rel, dwh, st: reports.picked_map_win_rate(dwh),
    "PLAYER_MAP_SPECIALISTS_SQL": lambda rel, dwh, st: reports.player_map_specialists(dwh),
    "EVENT_STANDINGS_SQL": lambda rel, dwh, st: reports.event_standings(dwh),
    "LINEUP_RECORDS_SQL": lambda rel, dwh, st: reports.lineup_records(dwh),
    "NAME_VARIANTS_SQL": lambda rel, dwh, st: consistency.name_variants(st),
    "CROSS_EXPORT_CONFLICTS_SQL": lambda rel, dwh, st: consistency.cross_export_conflicts(st),
    "PLAYER_TOTALS_SQL": lambda rel, dwh, st: aggregates.player_totals(st.players),
    "MAP_PLAY_COUNTS_SQL": lambda rel, dwh, st: kpi.map_popularity(dwh, k=None),
    "TEAM_WIN_RATE_ALL_SQL": lambda rel, dwh, st: kpi.team_win_rate(dwh, 1, None),
}


@pytest.fixture(scope="module", params=FOLDERS)
def setup(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    st = Staging.from_parquet(spark, folder)
    return RelLayer(st), DwhLayer(st), st, duckdb_on(folder)


@pytest.mark.parametrize("table", R.LAYER_TABLES)
def test_layer_table(setup, table):
    rel, dwh, _, con = setup
    layer = rel if table.startswith("rel_") else dwh
    assert_same(layer.table(table), con, R.TABLE_SQL[table])


@pytest.mark.parametrize("name", list(QUERIES))
def test_query(setup, name):
    rel, dwh, st, con = setup
    assert_same(QUERIES[name](rel, dwh, st), con, getattr(R, name), ordered=name in ORDERED)
