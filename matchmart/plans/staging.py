"""Staging: the four raw exports as all-text tables, plus their de-duplicated, keyed forms.

Every layer rule treats an exact repeat of a raw row as one row.  ``Staging`` keeps the raw
tables (dimension builders read them whole, since they de-duplicate anyway) and lazily derives
the de-duplicated rows with a cleaned match id ``_mid`` (and ``_pid`` for players) that the
fact builders share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.clean import clean_int

STAGING_TABLES = ("picks", "results", "economy", "players")

# Column-name patterns of the repeating groups of the exports.
ROUNDS = 30
PLAYER_MAP_SLOTS = 3
ROUND_VALUE_1 = "round{n}_t1"
ROUND_VALUE_2 = "round{n}_t2"
ROUND_WINNER = "round{n}_winner"

# Veto steps in their fixed order: (column, action type, acting side; None for the decider).
VETO_STEPS = [
    ("t1_removed_1", "ban", 1),
    ("t2_removed_1", "ban", 2),
    ("t1_removed_2", "ban", 1),
    ("t2_removed_2", "ban", 2),
    ("t1_removed_3", "ban", 1),
    ("t2_removed_3", "ban", 2),
    ("t1_picked_1", "pick", 1),
    ("t2_picked_1", "pick", 2),
    ("left_over", "decider", None),
]


@dataclass
class Staging:
    """The four staging tables of one load."""

    picks: DataFrame
    results: DataFrame
    economy: DataFrame
    players: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Staging":
        """Read ``{folder}/{table}.parquet`` for the four exports."""
        return cls(**{t: spark.read.parquet(f"{folder}/{t}.parquet") for t in STAGING_TABLES})

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Staging":
        return cls(**{t: tables[t] for t in STAGING_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in STAGING_TABLES}

    @property
    def spark(self) -> SparkSession:
        return self.picks.sparkSession

    # De-duplicated rows with a usable match id.  Repeats have equal ids, so one shuffle by id serves
    # the removal of repeats and the joins by match that follow.

    def _match_rows(self, name: str) -> DataFrame:
        rows = self.table(name).withColumn("_mid", clean_int("match_id")).where("_mid is not null")
        return rows.repartition("_mid").dropDuplicates()

    @cached_property
    def picks_rows(self) -> DataFrame:
        return self._match_rows("picks")

    @cached_property
    def results_rows(self) -> DataFrame:
        return self._match_rows("results")

    @cached_property
    def economy_rows(self) -> DataFrame:
        return self._match_rows("economy")

    @cached_property
    def players_rows(self) -> DataFrame:
        return self._match_rows("players").withColumn("_pid", clean_int("player_id"))
