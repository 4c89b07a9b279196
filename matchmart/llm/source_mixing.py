"""Mixing sources to target weights with exact quotas.

Every source is cut into blocks by a hash of the document id, so a block is a random part of it.
The sizes of a source's blocks tell how many of them meet its target: its quota.  A splitting tree
deals these exact quotas to the output shards: each node halves its sources and draws, by a
multivariate hypergeometric distribution, how much of every shard's room goes to either half, as if
single blocks had been drawn without replacement.  Each shard then takes as many blocks of a
source as it was dealt, disjoint from those of the others, from a random order, and shuffles its
documents locally.  What a mix takes of a document is the number of shards' draws of its block.

Sources may be as many as web hosts: sizes, quotas and draws stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.sequence import running_totals
from matchmart.sources.checkpoint import reliable_checkpoint

BLOCKS = 1024
GROUPS = 1024  # leaves of the tree's upper part, which the driver splits; tasks split each further


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Share ``total`` times all sizes among the sources; adds ``place`` (1, 2, ...) and ``target``.

    ``sizes`` has one row per source with its ``size``.  Sources in code-point order, null last, weigh
    ``weights``, repeating.  None gets more than ``most`` times its size; what lies above is shared
    again by weight until none is above.
    """
    rows = running_totals(sizes.withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"], index="place").drop("unnamed")
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = reliable_checkpoint(rows.withColumns({"weight": weight, "limit": F.col("size") * float(most)}), "source-sizes")
    level, full = 0.0, -1
    while True:  # the level per unit of weight rises until no further source is full
        above = F.col("limit") < F.col("weight") * level
        found = rows.agg(F.count_if(above), F.sum(F.when(above, F.col("limit")).otherwise(0.0)), F.sum(F.when(~above, F.col("weight"))), F.sum("size")).first()
        if found[0] <= full or found[2] is None:
            break
        full, level = found[0], (total * found[3] - found[1]) / found[2]
    return rows.select("source", "size", "place", F.least(F.col("limit"), F.col("weight") * level).alias("target"))


def drawn_blocks(blocks: np.ndarray, target: float) -> list[int]:
    """Blocks whose sizes come nearest to ``target``: whole rounds, then one circular stretch."""
    filled, size = np.flatnonzero(blocks), int(blocks.sum())
    if not size:
        return []
    rounds, rest = int(target // size), target % size
    ends = np.cumsum(np.tile(blocks[filled], 2))
    starts = np.concatenate([[0], ends])[:len(filled)]
    at = np.searchsorted(ends, starts + rest)
    stops = np.stack([np.maximum(at, np.arange(len(filled))), at + 1])  # just short of the rest, or just over
    error = np.abs(np.concatenate([[0], ends])[np.minimum(stops, len(ends))] - starts - rest)
    error[stops - np.arange(len(filled)) > len(filled)] = np.inf
    side, first = np.unravel_index(error.argmin(), error.shape)
    picked = np.arange(first, stops[side, first]) % len(filled)
    return filled.tolist() * rounds + filled[picked].tolist()


def deal_room(quotas: np.ndarray, room: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fill the shards' ``room`` with exactly ``quotas``; one row per quota, one column per shard."""
    if len(quotas) < 2:
        return np.broadcast_to(room, (len(quotas), len(room)))
    half = len(quotas) // 2
    part = rng.multivariate_hypergeometric(room, int(quotas[:half].sum()), method="marginals")
    return np.concatenate([deal_room(quotas[:half], part, rng), deal_room(quotas[half:], room - part, rng)])


def deal_to_shards(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split quotas among ``shards`` of nearly equal block counts; one row per shard."""
    each, more = divmod(int(quotas.sum()), shards)
    return deal_room(quotas, each + (np.arange(shards) < more), rng).T


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


class SourceMix:
    """The plan of one mix: a target for each source, and the shards that take each of its blocks.

    A document without text or words has size 0 and goes with its block; a source without words has
    target 0 and adds nothing.  Null is a source like any other.  Repeated rows share a block and are
    taken alike, rows without an id too.  An empty table gives an empty mix.  All columns of the
    documents are kept, whatever their names.  A mix draws fewer than a billion blocks.
    """

    def __init__(self, docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
                 shards: int = 64, seed: int = 0, id_col: str = "doc_id", source_col: str = "source"):
        self.docs, self.seed, self.id_col, self.source_col = docs, seed, id_col, source_col
        self.block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).cast("int")
        blocks = docs.groupBy(F.col(source_col).alias("source"), self.block.alias("block")).agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("words"))
        blocks = reliable_checkpoint(blocks, "block-sizes")
        targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("size")), weights, total, most)
        self.plan = reliable_checkpoint(self._dealt(self._drawn(blocks, targets), shards), "mix-plan")

    def _drawn(self, blocks: DataFrame, targets: DataFrame) -> DataFrame:
        """Per source its ``blocks``, and those ``drawn`` to meet its target."""

        def draw(rows: pd.DataFrame) -> pd.DataFrame:
            words = np.zeros(BLOCKS, np.int64)
            words[rows["block"]] = rows["words"]
            first = rows.iloc[:1][["place", "source", "size", "target"]]
            return first.assign(blocks=[rows["block"].tolist()], drawn=[drawn_blocks(words, first["target"].iloc[0])])

        named = targets.withColumnRenamed("source", "s")
        rows = blocks.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        drawn = rows.groupBy("place").applyInPandas(draw, "place long, source string, size long, target double, blocks array<int>, drawn array<int>")
        return reliable_checkpoint(drawn, "drawn-blocks")

    def _dealt(self, drawn: DataFrame, shards: int) -> DataFrame:
        """One row per source and block with the shards that take it."""
        seed = self.seed
        quotas = drawn.select("place", F.pmod("place", F.lit(GROUPS)).alias("group"), F.size("drawn").cast("long").alias("quota"))
        groups = sorted(tuple(r) for r in quotas.groupBy("group").agg(F.sum("quota")).collect())
        room = deal_to_shards(np.array([q for _, q in groups], np.int64), shards, np.random.default_rng(seed)).T
        rooms = drawn.sparkSession.createDataFrame([(g, r.tolist()) for (g, _), r in zip(groups, room)], "group long, room array<long>")

        def deal(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place")
            dealt = deal_room(rows["quota"].to_numpy(), np.array(rows["room"].iloc[0]), np.random.default_rng([seed, rows["group"].iloc[0]]))
            return pd.DataFrame({"place": rows["place"].to_numpy(), "takes": dealt.tolist()})

        def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for r in batch.itertuples():
                    takers: dict[int, list[int]] = {b: [] for b in r.blocks}
                    order = np.random.default_rng([seed, r.place]).permutation(np.array(r.drawn, np.int64))
                    for block, shard in zip(order.tolist(), np.repeat(np.arange(shards), r.takes).tolist()):
                        takers[block].append(shard)
                    yield pd.DataFrame({"source": r.source, "block": list(takers), "source_size": r.size, "target": r.target, "shards": list(takers.values())})

        takes = quotas.join(F.broadcast(rooms), "group").groupBy("group").applyInPandas(deal, "place long, takes array<long>")
        schema = "source string, block int, source_size long, target double, shards array<int>"
        return drawn.join(takes, "place").mapInPandas(take, schema)

    def _joined(self) -> DataFrame:
        docs = self.docs.select(F.struct("*").alias("doc"), F.col(self.source_col).alias("source"), self.block.alias("block"))
        plan = self.plan.withColumnsRenamed({"source": "s", "block": "b"})
        return docs.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))

    def copies(self) -> DataFrame:
        """``doc`` (the document's row), ``source_size``, ``target`` and ``copies`` in the mix."""
        return self._joined().select("doc", "source_size", "target", F.size("shards").alias("copies"))

    def mixed(self) -> DataFrame:
        """The mix itself: the documents' own columns, once per copy, shuffled within each shard."""
        rows = self._joined().select("doc", F.posexplode("shards").alias("copy", "shard"))
        place = F.xxhash64(F.lit(self.seed + 1), F.col(f"doc.`{self.id_col}`"), "copy")
        return rows.withColumn("place", place).repartition("shard").sortWithinPartitions("shard", "place").select("doc.*")
