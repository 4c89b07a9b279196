"""Pairs of short texts within a small edit distance, without comparing all pairs.

When d edits lie between two texts, deleting up to d characters from each can make them equal.  So every
text is filed under all that is left of it after up to d deletions, and only texts that meet there are
measured.  What is left keeps nearly the whole text, so texts that merely share a common word don't meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.sources.checkpoint import reliable_checkpoint


def _remainders(rows: DataFrame, distance: int) -> DataFrame:
    """id, left: a hash of each text that up to ``distance`` deletions leave of a row's ``text``."""
    level = rows.select("id", F.col("text").alias("left"), F.lit(1).alias("start"))
    out = level
    for _ in range(distance):
        # Deleting from left to right reaches every choice of characters once.
        cut = level.where("start <= length(left)").select("id", "left", F.explode(F.expr("sequence(start, length(left))")).alias("start"))
        level = cut.select("id", F.expr("concat(substring(left, 1, start - 1), substring(left, start + 1))").alias("left"), "start")
        out = out.unionByName(level)
    return out.select("id", F.xxhash64("left").alias("left")).distinct()


def pairs_within(texts: DataFrame, column: str, distance: int = 2) -> DataFrame:
    """text_1, text_2, distance: all pairs of different texts at most ``distance`` edits apart, text_1 being less.

    An edit inserts, deletes or replaces one character.  Nulls are ignored, repeats count once.  The work grows
    with the number of texts times their length to the power of ``distance``, so texts should be short.
    """
    rows = texts.select(F.col(column).alias("text")).where("text is not null").distinct()
    rows = reliable_checkpoint(rows.withColumn("id", F.monotonically_increasing_id()), "texts")
    # A small table of texts leaves very many remainders, so it is spread over all tasks first.
    spread = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    filed = _remainders(spread, distance)
    # They must not be broadcast, however small the table that they come from.
    others = filed.select(F.col("id").alias("other"), "left").hint("merge")
    met = filed.join(others, "left").where("id < other").select("id", "other").distinct()
    both = met.join(rows, "id").join(rows.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other")
    measured = both.select(
        F.least("text", "other_text").alias("text_1"), F.greatest("text", "other_text").alias("text_2"),
        F.levenshtein("text", "other_text", distance).alias("distance"))
    return measured.where("distance >= 0")
