"""A small hand-made set of exports (invented rows) with every rule exercised at least once."""

from __future__ import annotations

PICKS = """match_id,date,event_id,team_1,team_2,best_of,system,inverted_teams,t1_removed_1,t2_removed_1,t1_removed_2,t2_removed_2,t1_removed_3,t2_removed_3,t1_picked_1,t2_picked_1,left_over
#1,2021-01-01,E10, Alpha ,Bravo,bo3,123412,no,Arch,Bay,,,,,Cove,Dune,Edge
2,2021-01-03,10,Bravo,Comet,1,121212,YES,Arch,Bay,Dune,Edge,,,,,Cove
3,2021-01-04,11,Alpha,,1,,maybe,Arch,Bay,,,,,,,Cove
n/a,2021-01-05,12,Delta,Alpha,1,,0,,,,,,,,,
"""

RESULTS = """match_id,event_id,team_1,team_2,_map,result_1,result_2,map_winner,starting_ct,ct_1,t_1,ct_2,t_2,rank_1,rank_2,map_wins_1,map_wins_2,match_winner
1,10,Alpha,Bravo,Cove,16,9,Alpha,Bravo,7,9,6,3,#4,12,2,0,Alpha
1,10,Alpha,Bravo,Dune,16,14,1,2,8,8,7,7,#4,12,2,0,Alpha
2,10,Bravo,Comet,Cove,15,15,,Comet,8,7,8,7,12,30,0,0,
3,11,Alpha,,Cove,16,,Alpha,Alpha,,,,,4,,1,0,Alpha
99,13,Echo,Alpha,Fort,16,2,Echo,Echo,13,3,0,2,50,4,1,0,Echo
"""

_ECON_HEAD = "match_id,event_id,team_1,team_2,_map,t1_start,t2_start"
_ECON_ROWS = [
    ("1,10,Alpha,Bravo,Cove,t,ct", ["4000,4200.0,Alpha", ",9000,Bravo"]),
    ("1,10,Alpha,Bravo,Edge,ct,t", ["3900,4100,Bravo", ",,Alpha"]),
]


def economy_csv() -> str:
    head = _ECON_HEAD + "".join(f",round{n}_t1,round{n}_t2,round{n}_winner" for n in range(1, 31))
    lines = [head]
    for base, rounds in _ECON_ROWS:
        cells = rounds + [",,"] * (30 - len(rounds))
        lines.append(base + "," + ",".join(cells))
    return "\n".join(lines) + "\n"


_PLAYER_HEAD = ("match_id,date,event_id,event_name,player_id,player_name,country,team,opponent,map_1,map_2,map_3,"
                + ",".join(f"m{n}_{s}" for n in (1, 2, 3) for s in ("kills", "assists", "deaths", "kast", "adr", "rating")))
_PLAYER_ROWS = [
    "1,2021-01-01,10,Winter Cup,7,ace,FR,Alpha,Bravo,Cove,Dune,,20,3,10,75.0%,90.5,1.30,18,2,0,80%,101,1.45,,,,,,",
    "2,2021-01-03,10,,8,,SE,Comet,,Cove,,,9,1,12,60%,55.2,,,,,,,,,,,,,",
    "99,2021-01-06,13,Open,9,ghost,DK,Echo,Alpha,Fort,,,25,0,5,90%,120,1.90,,,,,,,,,,,,",
]


def players_csv() -> str:
    return "\n".join([_PLAYER_HEAD] + _PLAYER_ROWS) + "\n"


def write_exports(folder) -> None:
    (folder / "picks.csv").write_text(PICKS)
    (folder / "results.csv").write_text(RESULTS)
    (folder / "economy.csv").write_text(economy_csv())
    (folder / "players.csv").write_text(players_csv())
