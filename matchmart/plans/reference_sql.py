"""Reference SQL (DuckDB dialect) for the layer tables and KPIs, used to test the Spark plans.

The four staging tables are views named ``picks``, ``results``, ``economy`` and ``players``.
Each constant is one complete query: a shared chain of common table expressions that restates
the layer rules independently of the DataFrame code, followed by the final ``SELECT``.
DuckDB's ``regexp_replace`` needs the ``'g'`` flag to replace every match, its ``trim``
would also strip non-breaking spaces unless told to trim ``' '`` only, and its decimal
division returns doubles, so rates, means and ratios are computed with integer arithmetic.
"""

from __future__ import annotations


def _ci(x: str) -> str:
    return f"CAST(NULLIF(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS INTEGER)"


def _cd(x: str) -> str:
    return f"CAST(NULLIF(regexp_replace({x}, '[^0-9.\\-]', '', 'g'), '') AS DECIMAL(18,6))"


def _nb(x: str) -> str:
    return f"NULLIF(trim({x}, ' '), '')"


def _date(x: str) -> str:
    v = _nb(x)
    return f"CAST(COALESCE(try_strptime({v}, '%Y-%m-%d'), try_strptime({v}, '%d/%m/%Y')) AS DATE)"


def _bool(x: str) -> str:
    v = f"lower(trim({x}, ' '))"
    return (f"CASE WHEN {v} IN ('true','t','1','yes','y') THEN true "
            f"WHEN {v} IN ('false','f','0','no','n') THEN false END")


def _slot(label: str, a: str, b: str) -> str:
    return f"CAST(CASE WHEN {label} = {a} THEN 1 WHEN {label} = {b} THEN 2 END AS SMALLINT)"


def _rate(w: str, n: str) -> str:
    return f"CAST(((2000 * {w} + {n}) // (2 * {n})) / 1000.0 AS DOUBLE)"


def _mean3(s: str, n: str) -> str:
    micro = f"CAST({s} * 1000000 AS HUGEINT)"
    return f"CAST(sign({micro}) * ((2 * abs({micro}) + {n} * 1000) // (2 * {n} * 1000)) / 1000.0 AS DOUBLE)"


_VETO = [
    ("t1_removed_1", "ban", "1"), ("t2_removed_1", "ban", "2"), ("t1_removed_2", "ban", "1"),
    ("t2_removed_2", "ban", "2"), ("t1_removed_3", "ban", "1"), ("t2_removed_3", "ban", "2"),
    ("t1_picked_1", "pick", "1"), ("t2_picked_1", "pick", "2"), ("left_over", "decider", "NULL"),
]
_TEAM_COLS = [("results", "team_1"), ("results", "team_2"), ("picks", "team_1"), ("picks", "team_2"),
              ("economy", "team_1"), ("economy", "team_2"), ("players", "team"), ("players", "opponent")]
_MAP_COLS = ([("results", "_map"), ("economy", "_map")] + [("players", f"map_{n}") for n in (1, 2, 3)]
             + [("picks", c) for c, _, _ in _VETO])

_team_union = " UNION ALL ".join(f"SELECT {_nb(c)} AS n FROM {t}" for t, c in _TEAM_COLS)
_map_union = " UNION ALL ".join(f"SELECT {_nb(c)} AS n FROM {t}" for t, c in _MAP_COLS)
_veto_union = " UNION ALL ".join(
    f"SELECT match_id, t1n, t2n, {i} AS idx, '{k}' AS kind, CAST({s} AS INTEGER) AS side, {_nb(c)} AS cell "
    f"FROM matches" for i, (c, k, s) in enumerate(_VETO, start=1)
)
_econ_union = " UNION ALL ".join(
    f"SELECT match_id, map_id, {n} AS round_number, {_ci(f'round{n}_t1')} AS v1, {_ci(f'round{n}_t2')} AS v2, "
    f"round{n}_winner AS winner, t1n, t2n, t1_start, t2_start FROM econ_base" for n in range(1, 31)
)
_pl_union = " UNION ALL ".join(
    f"SELECT match_id, player_id, player_name, country, tn, opp, {n} AS slot, {_nb(f'map_{n}')} AS map_name, "
    f"{_ci(f'm{n}_kills')} AS kills, {_ci(f'm{n}_assists')} AS assists, {_ci(f'm{n}_deaths')} AS deaths, "
    f"{_cd(f'm{n}_kast')} AS kast, {_cd(f'm{n}_adr')} AS adr, {_cd(f'm{n}_rating')} AS rating FROM pl_base"
    for n in (1, 2, 3)
)
_veto_cols = ", ".join(c for c, _, _ in _VETO)

LAYER_CTES = f"""
WITH
rs AS (SELECT DISTINCT * FROM results),
ec AS (SELECT DISTINCT * FROM economy),
pl AS (SELECT DISTINCT * FROM players),
team_names AS (SELECT DISTINCT n AS team_name FROM ({_team_union}) WHERE n IS NOT NULL),
dim_team AS (SELECT CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS team_id, team_name FROM team_names),
map_names AS (SELECT DISTINCT n AS map_name FROM ({_map_union}) WHERE n IS NOT NULL),
dim_map AS (SELECT CAST(row_number() OVER (ORDER BY map_name) AS INTEGER) AS map_id, map_name FROM map_names),
dim_event AS (
  SELECT event_id, max(event_name) AS event_name FROM (
    SELECT {_ci('event_id')} AS event_id, CAST(NULL AS VARCHAR) AS event_name FROM picks
    UNION ALL SELECT {_ci('event_id')}, CAST(NULL AS VARCHAR) FROM results
    UNION ALL SELECT {_ci('event_id')}, CAST(NULL AS VARCHAR) FROM economy
    UNION ALL SELECT {_ci('event_id')}, {_nb('event_name')} FROM players
  ) WHERE event_id IS NOT NULL GROUP BY event_id),
matches AS (
  SELECT {_ci('match_id')} AS match_id, {_date('date')} AS match_date, {_ci('event_id')} AS event_id,
         {_ci('best_of')} AS best_of, system, {_bool('inverted_teams')} AS inverted_teams,
         {_nb('team_1')} AS t1n, {_nb('team_2')} AS t2n, {_veto_cols}
  FROM (SELECT DISTINCT * FROM picks) WHERE {_ci('match_id')} IS NOT NULL),
rsum AS (
  SELECT {_ci('match_id')} AS match_id, max({_ci('rank_1')}) AS rank_1, max({_ci('rank_2')}) AS rank_2,
         max({_ci('map_wins_1')}) AS map_wins_1, max({_ci('map_wins_2')}) AS map_wins_2,
         max({_nb('match_winner')}) AS w_trim, max(match_winner) AS w_raw
  FROM results WHERE {_ci('match_id')} IS NOT NULL GROUP BY 1),
rel_match AS (SELECT match_id, match_date, event_id, best_of, system, inverted_teams FROM matches),
mt_sides AS (
  SELECT m.match_id, 1 AS team_slot, m.t1n AS team_name, m.t2n AS other_name, r.rank_1 AS rank,
         r.map_wins_1 AS map_wins, r.w_trim AS w FROM matches m LEFT JOIN rsum r USING (match_id)
  UNION ALL
  SELECT m.match_id, 2, m.t2n, m.t1n, r.rank_2, r.map_wins_2, r.w_trim FROM matches m LEFT JOIN rsum r USING (match_id)),
rel_match_team AS (
  SELECT s.match_id, CAST(s.team_slot AS SMALLINT) AS team_slot, t.team_id, s.rank, s.map_wins,
         CASE WHEN s.w = s.team_name THEN true WHEN s.w = s.other_name THEN false END AS is_winner
  FROM mt_sides s JOIN dim_team t ON t.team_name = s.team_name),
rel_match_map AS (
  SELECT {_ci('r.match_id')} AS match_id, mp.map_id, {_ci('result_1')} AS team1_score, {_ci('result_2')} AS team2_score,
         {_slot('starting_ct', "trim(team_1, ' ')", "trim(team_2, ' ')")} AS starting_ct_slot,
         {_slot('map_winner', "trim(team_1, ' ')", "trim(team_2, ' ')")} AS winner_slot,
         {_ci('ct_1')} AS team1_ct, {_ci('t_1')} AS team1_t, {_ci('ct_2')} AS team2_ct, {_ci('t_2')} AS team2_t
  FROM rs r JOIN dim_map mp ON mp.map_name = {_nb('r._map')}
  WHERE {_ci('r.match_id')} IN (SELECT match_id FROM rel_match)),
veto_long AS (
  SELECT *, CASE WHEN side = 1 THEN t1n WHEN side = 2 THEN t2n END AS tn FROM ({_veto_union}) WHERE cell IS NOT NULL),
rel_veto_action AS (
  SELECT v.match_id, v.idx AS action_idx, v.kind AS action_type, t.team_id, mp.map_id
  FROM veto_long v JOIN dim_map mp ON mp.map_name = v.cell LEFT JOIN dim_team t ON t.team_name = v.tn
  WHERE v.side IS NULL OR v.tn IS NOT NULL),
econ_base AS (
  SELECT {_ci('e.match_id')} AS match_id, mp.map_id, trim(team_1, ' ') AS t1n, trim(team_2, ' ') AS t2n, e.*
  FROM ec e JOIN dim_map mp ON mp.map_name = {_nb('e._map')} WHERE {_ci('e.match_id')} IS NOT NULL),
econ_long AS (SELECT * FROM ({_econ_union}) WHERE v1 IS NOT NULL OR v2 IS NOT NULL),
rel_economy_round AS (
  SELECT e.match_id, e.map_id, e.round_number, e.v1 AS team1_value, e.v2 AS team2_value,
         {_slot('e.winner', 'e.t1n', 'e.t2n')} AS winner_slot, e.t1_start, e.t2_start
  FROM econ_long e WHERE EXISTS (SELECT 1 FROM rel_match_map x WHERE x.match_id = e.match_id AND x.map_id = e.map_id)),
rel_player AS (SELECT DISTINCT {_ci('player_id')} AS player_id, player_name, country FROM players WHERE {_ci('player_id')} IS NOT NULL),
pl_base AS (
  SELECT {_ci('match_id')} AS match_id, {_ci('player_id')} AS player_id, player_name, country,
         {_nb('team')} AS tn, trim(opponent, ' ') AS opp, *
  FROM pl WHERE {_ci('match_id')} IS NOT NULL AND {_ci('player_id')} IS NOT NULL),
pm_long AS (
  SELECT l.*, mp.map_id, t.team_id FROM ({_pl_union}) l
  JOIN dim_map mp ON mp.map_name = l.map_name JOIN dim_team t ON t.team_name = l.tn WHERE l.map_name IS NOT NULL),
rel_player_map AS (
  SELECT l.match_id, l.map_id, l.player_id, l.team_id, o.team_id AS opponent_team_id, l.kills, l.assists, l.deaths,
         l.kast, l.adr, l.rating
  FROM pm_long l LEFT JOIN dim_team o ON o.team_name = l.opp WHERE l.match_id IN (SELECT match_id FROM rel_match)),
rel_team AS (SELECT * FROM dim_team),
rel_map AS (SELECT * FROM dim_map),
rel_event AS (SELECT * FROM dim_event),
fact_match AS (
  SELECT m.match_id, m.match_date, m.event_id, a.team_id AS team1_id, b.team_id AS team2_id, m.best_of, m.system,
         m.inverted_teams, r.w_raw AS match_winner, r.map_wins_1, r.map_wins_2, r.rank_1, r.rank_2
  FROM matches m JOIN dim_team a ON a.team_name = m.t1n JOIN dim_team b ON b.team_name = m.t2n
  LEFT JOIN rsum r USING (match_id)),
fact_match_map AS (
  SELECT {_ci('r.match_id')} AS match_id, mp.map_id, {_ci('result_1')} AS result_1, {_ci('result_2')} AS result_2,
         map_winner, starting_ct, {_ci('ct_1')} AS ct_1, {_ci('t_1')} AS t_1, {_ci('ct_2')} AS ct_2, {_ci('t_2')} AS t_2
  FROM rs r JOIN dim_map mp ON mp.map_name = {_nb('r._map')}
  WHERE {_ci('r.match_id')} IN (SELECT match_id FROM fact_match)),
fact_veto_action AS (SELECT * FROM rel_veto_action WHERE match_id IN (SELECT match_id FROM fact_match)),
fact_economy_round AS (
  SELECT match_id, map_id, round_number, v1 AS t1_value, v2 AS t2_value, winner AS round_winner, t1_start, t2_start
  FROM econ_long WHERE match_id IN (SELECT match_id FROM fact_match)),
fact_player_map AS (
  SELECT match_id, map_id, player_id, player_name, country, team_id, opp AS opponent_name, kills, assists, deaths,
         kast, adr, rating
  FROM pm_long WHERE match_id IN (SELECT match_id FROM fact_match)),
days AS (SELECT CAST(unnest(generate_series(min(match_date), max(match_date), INTERVAL 1 DAY)) AS DATE) AS d FROM fact_match),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d AS full_date, CAST(day(d) AS SMALLINT) AS day,
         CAST(month(d) AS SMALLINT) AS month, CAST(year(d) AS SMALLINT) AS year, CAST(isodow(d) AS SMALLINT) AS iso_dow,
         CAST(weekofyear(d) AS SMALLINT) AS iso_week, isodow(d) IN (6, 7) AS is_weekend
  FROM days WHERE d IS NOT NULL),
dim_player AS (SELECT DISTINCT player_id, COALESCE({_nb('player_name')}, 'Unknown') AS player_name, country FROM fact_player_map),
dated AS (SELECT match_id, event_id, CAST(strftime(match_date, '%Y%m%d') AS INTEGER) AS date_sk, team1_id, team2_id
          FROM fact_match WHERE match_date IS NOT NULL),
fact_team_map_result AS (
  SELECT mm.match_id, mm.map_id, d.event_id, d.date_sk, d.team1_id AS team_id, d.team2_id AS opponent_id,
         CAST(1 AS SMALLINT) AS team_slot, CAST(COALESCE(result_1, 0) AS SMALLINT) AS score_for,
         CAST(COALESCE(result_2, 0) AS SMALLINT) AS score_against,
         CAST(COALESCE(result_1, 0) - COALESCE(result_2, 0) AS SMALLINT) AS round_diff,
         COALESCE(result_1 > result_2, false) AS is_winner
  FROM fact_match_map mm JOIN dated d USING (match_id)
  UNION ALL
  SELECT mm.match_id, mm.map_id, d.event_id, d.date_sk, d.team2_id, d.team1_id, CAST(2 AS SMALLINT),
         CAST(COALESCE(result_2, 0) AS SMALLINT), CAST(COALESCE(result_1, 0) AS SMALLINT),
         CAST(COALESCE(result_2, 0) - COALESCE(result_1, 0) AS SMALLINT), COALESCE(result_2 > result_1, false)
  FROM fact_match_map mm JOIN dated d USING (match_id)),
fact_player_map_star AS (
  SELECT p.match_id, p.map_id, d.event_id, d.date_sk, p.player_id, p.team_id, p.kills, p.assists, p.deaths,
         p.kast, p.adr, p.rating, p.kills - p.deaths AS kdiff,
         CASE WHEN p.deaths <> 0 THEN CAST(
           CAST((2 * CAST(p.kills AS HUGEINT) * CAST(10000000000000000 AS HUGEINT) + p.deaths) // (2 * p.deaths) AS DECIMAL(38,0))
           * CAST(0.0000000000000001 AS DECIMAL(17,16)) AS DECIMAL(28,16)) END AS kd_ratio
  FROM fact_player_map p JOIN dated d USING (match_id))
"""

LAYER_TABLES = [
    "rel_team", "rel_map", "rel_event", "rel_match", "rel_match_team", "rel_match_map", "rel_veto_action",
    "rel_economy_round", "rel_player", "rel_player_map",
    "dim_team", "dim_map", "dim_event", "fact_match", "fact_match_map", "fact_veto_action", "fact_economy_round",
    "fact_player_map", "dim_date", "dim_player", "fact_team_map_result", "fact_player_map_star",
]

# One query per layer table: the CTE chain followed by a SELECT of that table.
TABLE_SQL = {t: LAYER_CTES + f"SELECT * FROM {t}" for t in LAYER_TABLES}

KPI_TEAM_WIN_RATE_SQL = LAYER_CTES + f"""
SELECT t.team_name, {_rate('count_if(f.is_winner)', 'count(*)')} AS win_rate, count(*) AS games
FROM fact_team_map_result f JOIN dim_team t USING (team_id)
GROUP BY t.team_name HAVING count(*) >= 50 ORDER BY win_rate DESC, t.team_name LIMIT 20"""

KPI_PLAYER_RATING_SQL = LAYER_CTES + f"""
SELECT p.player_name, {_mean3('sum(f.rating)', 'count(*)')} AS avg_rating, count(*) AS maps_played
FROM fact_player_map_star f JOIN dim_player p USING (player_id) WHERE f.rating IS NOT NULL
GROUP BY p.player_name HAVING count(*) >= 30 ORDER BY avg_rating DESC, p.player_name LIMIT 20"""

KPI_MAP_POPULARITY_SQL = LAYER_CTES + """
SELECT m.map_name, count(*) AS maps_played FROM fact_match_map f JOIN dim_map m USING (map_id)
GROUP BY m.map_name ORDER BY maps_played DESC, m.map_name LIMIT 15"""

KPI_MONTHLY_WIN_RATE_SQL = LAYER_CTES + f"""
SELECT lpad(CAST(d.year AS VARCHAR), 4, '0') || '-' || lpad(CAST(d.month AS VARCHAR), 2, '0') AS year_month,
       t.team_name, {_rate('count_if(f.is_winner)', 'count(*)')} AS win_rate, count(*) AS games
FROM fact_team_map_result f JOIN dim_date d USING (date_sk) JOIN dim_team t USING (team_id)
GROUP BY 1, 2 HAVING count(*) >= 20 ORDER BY 1, 2"""

KPI_TEAM_MAP_WIN_RATE_SQL = LAYER_CTES + f"""
SELECT t.team_name, m.map_name, {_rate('count_if(f.is_winner)', 'count(*)')} AS win_rate, count(*) AS games
FROM fact_team_map_result f JOIN dim_team t USING (team_id) JOIN dim_map m USING (map_id)
GROUP BY 1, 2 HAVING count(*) >= 20 ORDER BY 1, 2"""

KPI_WEEKEND_WIN_RATE_SQL = LAYER_CTES + f"""
SELECT m.map_name, {_rate('count_if(f.is_winner)', 'count(*)')} AS win_rate_weekend, count(*) AS games_weekend
FROM fact_team_map_result f JOIN dim_date d USING (date_sk) JOIN dim_map m USING (map_id)
WHERE d.is_weekend GROUP BY 1 HAVING count(*) >= 50 ORDER BY 2 DESC, 1"""

REL_TOP_MAPS_SQL = LAYER_CTES + """
SELECT m.map_name, count(*) AS maps_played FROM rel_match_map f JOIN rel_map m USING (map_id)
GROUP BY m.map_name ORDER BY maps_played DESC, m.map_name LIMIT 10"""

REL_TOP_PLAYERS_SQL = LAYER_CTES + f"""
SELECT p.player_name, count(*) AS maps_played, {_mean3('sum(f.rating)', 'count(*)')} AS avg_rating
FROM rel_player_map f JOIN rel_player p USING (player_id) WHERE f.rating IS NOT NULL
GROUP BY p.player_name HAVING count(*) >= 30 ORDER BY avg_rating DESC, p.player_name ASC NULLS LAST LIMIT 10"""

MAP_VETO_RATES_SQL = LAYER_CTES + f"""
SELECT m.map_name, count_if(v.action_type = 'ban') AS bans, count_if(v.action_type = 'pick') AS picks,
       count_if(v.action_type = 'decider') AS deciders, {_rate("count_if(v.action_type = 'ban')", 'count(*)')} AS ban_share
FROM fact_veto_action v JOIN dim_map m USING (map_id) GROUP BY m.map_name"""

TEAM_VETO_PROFILE_SQL = LAYER_CTES + """
SELECT t.team_name, m.map_name, count_if(v.action_type = 'ban') AS bans, count_if(v.action_type = 'pick') AS picks
FROM fact_veto_action v JOIN dim_team t USING (team_id) JOIN dim_map m USING (map_id)
WHERE v.team_id IS NOT NULL GROUP BY 1, 2"""

MAP_CT_ROUND_SHARE_SQL = LAYER_CTES + f"""
SELECT m.map_name, count(*) AS maps, CAST(sum(ct_1 + ct_2) AS BIGINT) AS ct_rounds, CAST(sum(t_1 + t_2) AS BIGINT) AS t_rounds,
       CASE WHEN sum(ct_1 + ct_2 + t_1 + t_2) > 0 THEN {_rate('sum(ct_1 + ct_2)', 'sum(ct_1 + ct_2 + t_1 + t_2)')} END AS ct_share
FROM fact_match_map f JOIN dim_map m USING (map_id)
WHERE ct_1 IS NOT NULL AND t_1 IS NOT NULL AND ct_2 IS NOT NULL AND t_2 IS NOT NULL GROUP BY 1"""

ECONOMY_ADVANTAGE_WIN_RATE_SQL = LAYER_CTES + f"""
SELECT CAST(abs(CAST(team1_value AS BIGINT) - team2_value) // 5000 * 5000 AS INTEGER) AS value_gap_band, count(*) AS rounds,
       count_if(winner_slot = CASE WHEN team1_value > team2_value THEN 1 ELSE 2 END) AS richer_wins,
       {_rate('count_if(winner_slot = CASE WHEN team1_value > team2_value THEN 1 ELSE 2 END)', 'count(*)')} AS richer_win_rate
FROM rel_economy_round
WHERE team1_value IS NOT NULL AND team2_value IS NOT NULL AND team1_value <> team2_value AND winner_slot IS NOT NULL
GROUP BY 1"""

PLAYER_CAREER_STATS_SQL = LAYER_CTES + f"""
SELECT s.player_id, p.player_name, count(*) AS maps, CAST(COALESCE(sum(kills), 0) AS BIGINT) AS kills,
       CAST(COALESCE(sum(deaths), 0) AS BIGINT) AS deaths, CAST(COALESCE(sum(assists), 0) AS BIGINT) AS assists,
       CASE WHEN count(rating) > 0 THEN {_mean3('sum(rating)', 'count(rating)')} END AS avg_rating,
       CASE WHEN COALESCE(sum(deaths), 0) > 0 THEN {_rate('COALESCE(sum(kills), 0)', 'COALESCE(sum(deaths), 0)')} END AS kd_ratio,
       count(DISTINCT team_id) AS teams, min(d.full_date) AS first_date, max(d.full_date) AS last_date
FROM fact_player_map_star s JOIN dim_date d USING (date_sk)
LEFT JOIN (SELECT player_id, max(player_name) AS player_name FROM dim_player GROUP BY player_id) p USING (player_id)
GROUP BY s.player_id, p.player_name"""

EVENT_SUMMARY_SQL = LAYER_CTES + """
, em AS (SELECT * FROM fact_match WHERE event_id IS NOT NULL)
SELECT e.event_id, e.event_name,
  (SELECT count(*) FROM em WHERE em.event_id = e.event_id) AS matches,
  (SELECT count(*) FROM fact_match_map mm JOIN em USING (match_id) WHERE em.event_id = e.event_id) AS maps,
  (SELECT count(DISTINCT t) FROM (SELECT team1_id AS t FROM em WHERE em.event_id = e.event_id
                                  UNION ALL SELECT team2_id FROM em WHERE em.event_id = e.event_id)) AS teams,
  (SELECT count(DISTINCT player_id) FROM fact_player_map pm JOIN em USING (match_id) WHERE em.event_id = e.event_id) AS players,
  (SELECT min(match_date) FROM em WHERE em.event_id = e.event_id) AS first_date,
  (SELECT max(match_date) FROM em WHERE em.event_id = e.event_id) AS last_date
FROM dim_event e"""

PLAYER_KD_LEADERS_SQL = LAYER_CTES + f"""
, g AS (SELECT player_id, count(*) AS maps, sum(kills) AS k, sum(deaths) AS d FROM fact_player_map_star
        WHERE kills IS NOT NULL AND deaths IS NOT NULL GROUP BY player_id HAVING count(*) >= 30)
SELECT g.player_id, p.player_name, g.maps, CASE WHEN d > 0 THEN {_rate('k', 'd')} END AS kd_ratio
FROM g LEFT JOIN (SELECT player_id, max(player_name) AS player_name FROM dim_player GROUP BY player_id) p USING (player_id)
ORDER BY kd_ratio DESC NULLS LAST, g.player_id LIMIT 20"""

TEAM_HEAD_TO_HEAD_SQL = LAYER_CTES + """
, pm AS (SELECT match_id, map_id,
                max(CASE WHEN team_slot = 1 THEN team_id END) AS t1, max(CASE WHEN team_slot = 2 THEN team_id END) AS t2,
                bool_or(team_slot = 1 AND is_winner) AS w1, bool_or(team_slot = 2 AND is_winner) AS w2
         FROM fact_team_map_result GROUP BY match_id, map_id),
nm AS (SELECT a.team_name AS n1, b.team_name AS n2, w1, w2 FROM pm JOIN dim_team a ON a.team_id = pm.t1 JOIN dim_team b ON b.team_id = pm.t2)
SELECT least(n1, n2) AS team_a, greatest(n1, n2) AS team_b, count(*) AS maps,
       count_if(CASE WHEN n1 <= n2 THEN w1 ELSE w2 END) AS wins_a, count_if(CASE WHEN n1 <= n2 THEN w2 ELSE w1 END) AS wins_b
FROM nm GROUP BY 1, 2"""

TEAM_ROLLING_FORM_SQL = LAYER_CTES + f"""
, w AS (SELECT f.match_id, f.map_id, f.team_id, d.full_date,
               CAST(count(*) OVER win AS INTEGER) AS maps_in_window,
               CAST(count_if(f.is_winner) OVER win AS INTEGER) AS wins_in_window
        FROM fact_team_map_result f JOIN dim_date d USING (date_sk)
        WINDOW win AS (PARTITION BY f.team_id ORDER BY d.full_date, f.match_id, f.map_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT *, {_rate('wins_in_window', 'maps_in_window')} AS form FROM w"""

PLAYER_TEAM_HISTORY_SQL = LAYER_CTES + """
, ap AS (SELECT DISTINCT s.player_id, s.match_id, s.team_id, d.full_date FROM fact_player_map_star s JOIN dim_date d USING (date_sk)),
fl AS (SELECT *, CASE WHEN lag(team_id) OVER (PARTITION BY player_id ORDER BY full_date, match_id, team_id) IS DISTINCT FROM team_id
                 THEN 1 ELSE 0 END AS st FROM ap),
nb AS (SELECT *, sum(st) OVER (PARTITION BY player_id ORDER BY full_date, match_id, team_id ROWS UNBOUNDED PRECEDING) AS stint FROM fl),
g AS (SELECT player_id, CAST(stint AS INTEGER) AS stint, max(team_id) AS team_id, min(full_date) AS valid_from,
             max(full_date) AS valid_to, count(*) AS matches FROM nb GROUP BY player_id, stint)
SELECT g.*, g.stint = max(g.stint) OVER (PARTITION BY g.player_id) AS is_current FROM g"""

STAGING_QUALITY_REPORT_SQL = "WITH " + ",\n".join(
    f"""q_{t} AS (SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, count(*) AS distinct_rows,
        count_if({_ci('match_id')} IS NULL) AS unusable_ids,
        {"0" if t == "picks" else f"count_if({_ci('match_id')} IS NOT NULL AND {_ci('match_id')} NOT IN (SELECT {_ci('match_id')} FROM picks WHERE {_ci('match_id')} IS NOT NULL))"} AS orphan_rows,
        count_if({_nb('date')} IS NULL) AS undated_rows FROM (SELECT DISTINCT * FROM {t}))"""
    for t in ("picks", "results", "economy", "players")
) + "\nSELECT * FROM q_picks UNION ALL SELECT * FROM q_results UNION ALL SELECT * FROM q_economy UNION ALL SELECT * FROM q_players"

PLAYER_TOTALS_SQL = "WITH pd AS (SELECT DISTINCT * FROM players), sl AS (" + " UNION ALL ".join(
    f"SELECT {_ci('player_id')} AS player_id, {_nb(f'map_{n}')} AS map_name, {_ci(f'm{n}_kills')} AS kills, "
    f"{_ci(f'm{n}_deaths')} AS deaths FROM pd" for n in (1, 2, 3)
) + """)
SELECT player_id, count(*) AS maps, CAST(COALESCE(sum(kills), 0) AS BIGINT) AS kills,
       CAST(COALESCE(sum(deaths), 0) AS BIGINT) AS deaths
FROM sl WHERE player_id IS NOT NULL AND map_name IS NOT NULL GROUP BY player_id"""

MAP_PLAY_COUNTS_SQL = LAYER_CTES + """
SELECT m.map_name, count(*) AS maps_played FROM fact_match_map f JOIN dim_map m USING (map_id) GROUP BY m.map_name"""

TEAM_WIN_RATE_ALL_SQL = LAYER_CTES + f"""
SELECT t.team_name, {_rate('count_if(f.is_winner)', 'count(*)')} AS win_rate, count(*) AS games
FROM fact_team_map_result f JOIN dim_team t USING (team_id) GROUP BY t.team_name"""

MAP_POOL_BY_MONTH_SQL = LAYER_CTES + """
, mo AS (SELECT match_id, strftime(match_date, '%Y-%m') AS year_month FROM fact_match WHERE match_date IS NOT NULL),
v AS (SELECT year_month, map_id, count(*) AS vetoes, count(DISTINCT match_id) AS matches
      FROM fact_veto_action JOIN mo USING (match_id) GROUP BY 1, 2),
p AS (SELECT year_month, map_id, count(*) AS plays FROM fact_match_map JOIN mo USING (match_id) GROUP BY 1, 2)
SELECT v.year_month, m.map_name, v.vetoes, v.matches, CAST(COALESCE(p.plays, 0) AS BIGINT) AS plays
FROM v LEFT JOIN p USING (year_month, map_id) JOIN dim_map m USING (map_id)"""

MAP_POOL_ROTATION_SQL = LAYER_CTES + """
, v AS (SELECT map_id, match_date, date_trunc('month', match_date) AS mo FROM fact_veto_action JOIN fact_match USING (match_id)
        WHERE match_date IS NOT NULL),
n AS (SELECT *, dense_rank() OVER (ORDER BY mo) AS k FROM v),
s AS (SELECT *, CASE WHEN k - lag(k) OVER (PARTITION BY map_id ORDER BY k) <= 1 THEN 0 ELSE 1 END AS new FROM n),
t AS (SELECT *, sum(new) OVER (PARTITION BY map_id ORDER BY k) AS stay FROM s)
SELECT m.map_name, CAST(stay AS INTEGER) AS stay, min(match_date) AS entered_on,
       CASE WHEN max(k) < (SELECT max(k) FROM n) THEN max(match_date) END AS left_on
FROM t JOIN dim_map m USING (map_id) GROUP BY 1, 2"""

_ECONOMY_SIDES = """
, named AS (SELECT *, CASE WHEN lower(trim(t1_start, ' ')) IN ('ct', 't') THEN lower(trim(t1_start, ' ')) END AS a,
                   CASE WHEN lower(trim(t2_start, ' ')) IN ('ct', 't') THEN lower(trim(t2_start, ' ')) END AS b FROM rel_economy_round),
sided AS (SELECT *, CASE WHEN a = b OR (a IS NULL AND b IS NULL) THEN NULL
                         WHEN (COALESCE(a, CASE b WHEN 'ct' THEN 't' ELSE 'ct' END) = 'ct') = (round_number <= 15) THEN 'ct' ELSE 't' END AS side1
          FROM named)"""

ECONOMY_BUY_TYPE_WIN_RATE_SQL = LAYER_CTES + _ECONOMY_SIDES + f"""
, u AS (SELECT side1 AS side, team1_value AS own, team2_value AS other, winner_slot = 1 AS won FROM sided
        WHERE side1 IS NOT NULL AND team1_value IS NOT NULL AND team2_value IS NOT NULL AND winner_slot IS NOT NULL
        UNION ALL
        SELECT CASE side1 WHEN 'ct' THEN 't' ELSE 'ct' END, team2_value, team1_value, winner_slot = 2 FROM sided
        WHERE side1 IS NOT NULL AND team1_value IS NOT NULL AND team2_value IS NOT NULL AND winner_slot IS NOT NULL)
SELECT side, CASE WHEN own < 5000 THEN 'eco' WHEN own < 10000 THEN 'force' ELSE 'full' END AS buy_type,
       CASE WHEN other < 5000 THEN 'eco' WHEN other < 10000 THEN 'force' ELSE 'full' END AS opponent_buy_type,
       count(*) AS rounds, count_if(won) AS wins, {_rate('count_if(won)', 'count(*)')} AS win_rate
FROM u GROUP BY 1, 2, 3"""

PISTOL_ROUND_IMPACT_SQL = LAYER_CTES + _ECONOMY_SIDES + f"""
, p AS (SELECT p.round_number, p.winner_slot AS w, CASE WHEN p.winner_slot = 1 THEN p.side1 WHEN p.side1 = 'ct' THEN 't' ELSE 'ct' END AS side,
               n.winner_slot AS nw,
               CASE WHEN m.team1_score > m.team2_score THEN 1 WHEN m.team1_score < m.team2_score THEN 2 END AS mw
        FROM sided p
        LEFT JOIN rel_economy_round n ON n.match_id = p.match_id AND n.map_id = p.map_id AND n.round_number = p.round_number + 1
        LEFT JOIN rel_match_map m ON m.match_id = p.match_id AND m.map_id = p.map_id
        WHERE p.round_number IN (1, 16) AND p.winner_slot IS NOT NULL AND p.side1 IS NOT NULL)
SELECT round_number, side, count(*) AS pistols, count(nw) AS next_rounds, count_if(nw = w) AS next_wins,
       CASE WHEN count(nw) > 0 THEN {_rate('count_if(nw = w)', 'count(nw)')} END AS next_win_rate,
       count(mw) AS maps, count_if(mw = w) AS map_wins,
       CASE WHEN count(mw) > 0 THEN {_rate('count_if(mw = w)', 'count(mw)')} END AS map_win_rate
FROM p GROUP BY 1, 2"""

PICKED_MAP_WIN_RATE_SQL = LAYER_CTES + f"""
, c AS (SELECT f.map_id, f.is_winner, CASE
          WHEN EXISTS (SELECT 1 FROM fact_veto_action v WHERE v.match_id = f.match_id AND v.map_id = f.map_id
                       AND v.action_type = 'pick' AND v.team_id = f.team_id) THEN 'own'
          WHEN EXISTS (SELECT 1 FROM fact_veto_action v WHERE v.match_id = f.match_id AND v.map_id = f.map_id
                       AND v.action_type = 'pick' AND v.team_id = f.opponent_id) THEN 'opponent'
          WHEN EXISTS (SELECT 1 FROM fact_veto_action v WHERE v.match_id = f.match_id AND v.map_id = f.map_id
                       AND v.action_type = 'decider') THEN 'decider' ELSE 'none' END AS picked_by
        FROM fact_team_map_result f)
SELECT m.map_name, picked_by, count(*) AS maps, count_if(is_winner) AS wins, {_rate('count_if(is_winner)', 'count(*)')} AS win_rate
FROM c JOIN dim_map m USING (map_id) GROUP BY 1, 2"""

PLAYER_MAP_SPECIALISTS_SQL = LAYER_CTES + f"""
, r AS (SELECT player_id, map_id, rating FROM fact_player_map_star WHERE rating IS NOT NULL),
a AS (SELECT player_id, count(*) AS maps, {_mean3('sum(rating)', 'count(*)')} AS avg_rating FROM r GROUP BY 1),
b AS (SELECT player_id, map_id, count(*) AS maps_on_map, {_mean3('sum(rating)', 'count(*)')} AS map_rating FROM r GROUP BY 1, 2)
SELECT b.player_id, (SELECT max(player_name) FROM dim_player p WHERE p.player_id = b.player_id) AS player_name, m.map_name,
       maps_on_map, maps, map_rating, avg_rating, round(map_rating - avg_rating, 3) AS lift
FROM b JOIN a USING (player_id) JOIN dim_map m USING (map_id)
WHERE maps_on_map >= 10 AND maps >= 30 AND round(map_rating - avg_rating, 3) >= 0.1"""

EVENT_STANDINGS_SQL = LAYER_CTES + """
, rd AS (SELECT match_id, sum(COALESCE(result_1 - result_2, 0)) AS d FROM fact_match_map GROUP BY 1),
s AS (SELECT event_id, team1_id AS team_id, COALESCE(map_wins_1 - map_wins_2, 0) AS m, COALESCE(d, 0) AS r
      FROM fact_match LEFT JOIN rd USING (match_id) WHERE event_id IS NOT NULL
      UNION ALL SELECT event_id, team2_id, COALESCE(map_wins_2 - map_wins_1, 0), -COALESCE(d, 0)
      FROM fact_match LEFT JOIN rd USING (match_id) WHERE event_id IS NOT NULL),
g AS (SELECT event_id, team_id, count(*) AS matches, count_if(m > 0) AS wins, count_if(m < 0) AS losses,
             CAST(sum(m) AS BIGINT) AS map_diff, CAST(sum(r) AS BIGINT) AS round_diff FROM s GROUP BY 1, 2)
SELECT g.event_id, e.event_name, t.team_name, matches, wins, losses, map_diff, round_diff,
       CAST(rank() OVER (PARTITION BY g.event_id ORDER BY wins DESC, map_diff DESC, round_diff DESC) AS INTEGER) AS place
FROM g JOIN dim_event e USING (event_id) JOIN dim_team t USING (team_id)"""

LINEUP_RECORDS_SQL = LAYER_CTES + f"""
, l AS (SELECT match_id, map_id, team_id, string_agg(player_id, '-' ORDER BY player_id) AS lineup
        FROM (SELECT DISTINCT match_id, map_id, team_id, player_id FROM fact_player_map_star) GROUP BY 1, 2, 3)
SELECT t.team_name, lineup, count(*) AS maps, count_if(is_winner) AS wins, {_rate('count_if(is_winner)', 'count(*)')} AS win_rate,
       min(full_date) AS first_date, max(full_date) AS last_date
FROM l JOIN fact_team_map_result USING (match_id, map_id, team_id) JOIN dim_team t USING (team_id) JOIN dim_date USING (date_sk)
GROUP BY 1, 2"""


def _variants(kind: str, union: str) -> str:
    return f"""SELECT '{kind}' AS kind, arg_max(n, (c, -rk)) AS suggested, list(n ORDER BY n) AS variants, CAST(sum(c) AS BIGINT) AS cells
FROM (SELECT n, count(*) AS c, row_number() OVER (ORDER BY n) AS rk FROM ({union}) WHERE n IS NOT NULL GROUP BY n)
GROUP BY lower(regexp_replace(n, '[\\t-\\r\\x{{85}}\\p{{Z}}]', '', 'g')) HAVING count(*) > 1"""


NAME_VARIANTS_SQL = f"{_variants('team', _team_union)} UNION ALL {_variants('map', _map_union)}"


def _contradictions(table: str, a: str, b: str) -> str:
    same, crossed = "(a = pa AND b = pb)", "(a = pb AND b = pa)"
    rows = f"""(SELECT {_ci('x.match_id')} AS match_id, {_nb(f'x.{a}')} AS a, {_nb(f'x.{b}')} AS b, {_nb('x.date')} AS dt,
        {_date('x.date')} AS d, {_ci('x.event_id')} AS e, p.* EXCLUDE (match_id)
        FROM (SELECT DISTINCT * FROM {table}) x JOIN single p ON p.match_id = {_ci('x.match_id')})"""
    named = "a IS NOT NULL AND b IS NOT NULL AND pa IS NOT NULL AND pb IS NOT NULL"
    tests = {
        "teams_differ": f"{named} AND NOT {same} AND NOT {crossed}",
        "date": "dt IS NOT NULL AND pdt IS NOT NULL AND (d IS NULL OR pd IS NULL OR d <> pd)",
        "event": "e <> pe",
    }
    if table != "players":
        tests["teams_swapped"] = f"{named} AND NOT {same} AND {crossed}"
    return " UNION ALL ".join(
        f"SELECT match_id, '{table}' AS table_name, '{k}' AS finding, count(*) AS rows FROM {rows} WHERE {t} GROUP BY 1" for k, t in tests.items()
    )


CROSS_EXPORT_CONFLICTS_SQL = f"""
WITH single AS (
  SELECT {_ci('match_id')} AS match_id, any_value({_nb('team_1')}) AS pa, any_value({_nb('team_2')}) AS pb, any_value({_nb('date')}) AS pdt,
         any_value({_date('date')}) AS pd, any_value({_ci('event_id')}) AS pe
  FROM (SELECT DISTINCT * FROM picks) GROUP BY 1 HAVING count(*) = 1)
""" + " UNION ALL ".join([_contradictions("results", "team_1", "team_2"), _contradictions("economy", "team_1", "team_2"), _contradictions("players", "team", "opponent")])
