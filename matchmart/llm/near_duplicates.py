"""Near-duplicate groups by MinHash.

Every document becomes the set of its word shingles and a signature of many universal hash
minima.  Documents with equal sets are folded into one first.  Signatures are cut into bands, and
documents that agree on a whole band are candidates.  Comparing all candidates of a band would
grow with the square of a group of copies, so each band group is compared with its centre, the
member that meets most others; what is not linked to its centre's component is then compared with
that component, block by block.  Candidates are linked by their full sets alone, however much their
signatures agree.  Components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.words import gather_runs, split_words, text_slices
from matchmart.operators.graph import connected_components
from matchmart.sources.checkpoint import ScratchFrames, reliable_checkpoint

# A pair of likeness 0.8 agrees on none of 40 bands of 6 minima in 5 of a million cases.
BANDS, ROWS = 40, 6
MINIMA = BANDS * ROWS
# Documents on either side of one block of comparisons.
BLOCK = 500

_SALTS = np.random.default_rng(20).integers(1, 1 << 32, (2, MINIMA, 1), np.uint64).astype(np.uint32)
_SALTS[0] |= 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of its word shingles, A-Z lower-cased.

    A text of fewer words has its whole word sequence as the one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = pd.util.hash_array(np.array([*words.vocabulary.to_pylist(), None], object)[:-1])[words.codes]
    for start, stop in zip(words.starts, words.starts[1:]):
        own = hashes[start:stop]
        size = min(shingle_words, len(own))
        total = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for k in range(size):
            total = (total ^ own[k:k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        yield np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the minima of all universal hash functions over the set."""
    lowest = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for start in range(0, len(folded), 2048):
        np.minimum(lowest, (_SALTS[0] * folded[start:start + 2048] + _SALTS[1]).min(1), out=lowest)
    return lowest.astype(np.uint16)


def _sketch(docs: DataFrame, shingle_words: int, with_sets: bool) -> DataFrame:
    """Size and key of every document's set, with either its signature or the set itself."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, keys, signatures, sets = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(shingles))
                odd = shingles * (shingles >> np.uint64(7) | np.uint64(1))
                keys.append(f"{len(shingles)}:{shingles.sum():x}:{odd.sum():x}" if len(shingles) else None)
                signatures.append(b"" if with_sets else signature(shingles).tobytes())
                sets.append(shingles.tobytes() if with_sets else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), pa.array(signatures, pa.binary()), pa.array(sets, pa.binary())],
                ["id", "n_shingles", "set_key", "signature", "shingles"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n_shingles long, set_key string, signature binary, shingles binary")


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` hundredths of the union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose full sets are alike."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets_a, sets_b = (batch.column(i).to_pylist() for i in (2, 3))
            keep = [_alike(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in zip(sets_a, sets_b)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    full = pairs
    for side in "ab":
        full = full.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"w{side}")), side)
    kind = pairs.schema["a"].dataType.simpleString()
    return full.select("a", "b", "wa", "wb").mapInArrow(confirm, f"a {kind}, b {kind}")


def _block_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the loose documents and all documents of one block that join components.

    Only links between documents not yet joined are kept, so a block gives fewer links than rows.
    """
    rows = rows.sort_values("id", kind="stable").reset_index(drop=True)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group = pd.factorize(rows["component"])[0]
    loose, ids = rows["loose"].to_numpy(), rows["id"].to_numpy()
    # Who holds each shingle, so that a document meets only those that share one with it.
    holders = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes))
    found = []
    for x in np.flatnonzero(loose):
        both = np.bincount(gather_runs(holders, ends, codes[starts[x]:starts[x + 1]])[0], minlength=len(ids))
        for y in np.flatnonzero((100 * both >= percent * (sizes + sizes[x] - both)) & (group != group[x])):
            if group[y] != group[x]:
                found.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    return pd.DataFrame(found, columns=["a", "b"]).astype({"a": ids.dtype, "b": ids.dtype})


def _loose_links(met: DataFrame, links: DataFrame, sets: DataFrame, scratch: ScratchFrames, percent: int) -> DataFrame:
    """Links of documents outside their centre's component with that component and each other."""
    labels = connected_components(links, "a", "b")
    label = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
    marked = met.join(label("id"), "id", "left").join(label("centre"), "centre", "left")
    marked = marked.select("id", F.coalesce("id_component", "id").alias("component"), F.coalesce("centre_component", "centre").alias("family"))
    loose = scratch.write(marked.where("component <> family").distinct())
    families = loose.select("family").distinct()
    bound = labels.select(F.col("node").alias("id"), F.col("component"), F.col("component").alias("family"))
    alone = families.select(F.col("family").alias("id"), F.col("family").alias("component"), "family")
    around = bound.join(families, "family", "left_semi").unionByName(alone).distinct()
    rows = loose.withColumn("loose", F.lit(True)).unionByName(around.withColumn("loose", F.lit(False)))

    blocks = rows.groupBy("family").agg(
        F.ceil(F.count_if("loose") / BLOCK).cast("int").alias("n_loose"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_all")
    )
    placed = rows.join(blocks, "family").withColumns({
        "i": F.pmod(F.xxhash64("id"), F.col("n_loose")).cast("int"), "j": F.pmod(F.xxhash64("id"), F.col("n_all")).cast("int")})
    left = placed.where("loose").withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n_all") - 1)))
    right = placed.withColumn("loose", F.lit(False)).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n_loose") - 1)))
    compared = left.unionByName(right).groupBy("family", "i", "j", "id", "component").agg(F.max("loose").alias("loose"))
    kind = sets.schema["id"].dataType.simpleString()
    return (
        compared.join(sets.select("id", "shingles"), "id")
        .groupBy("family", "i", "j")
        .applyInPandas(lambda block: _block_links(block, percent), f"a {kind}, b {kind}")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets have a Jaccard likeness of ``percent`` hundredths
    or more.  ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document of that id.  A text that is null or has no word is linked with nothing and kept.  Rows
    with one id are one document with several texts; a row without an id has no component and is
    kept.  Other columns are ignored.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sketches = reliable_checkpoint(_sketch(source, shingle_words, False).drop("shingles"), "sketches")
    with ScratchFrames(docs.sparkSession, "near-duplicates") as scratch:
        usable = sketches.where("set_key is not null and id is not null")
        firsts = reliable_checkpoint(usable.groupBy("set_key").agg(F.min("id").alias("first")), "equal-sets")
        single = usable.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
        width = 2 * ROWS
        band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("signature", b * width + 1, F.lit(width)))))
        bands = single.select("id", band.alias("band"))
        shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        members = scratch.write(bands.join(shared, "band"))
        popular = members.groupBy("id").agg(F.sum("size").alias("met"))
        centres = members.join(popular, "id").groupBy("band").agg(F.max(F.struct("met", "id")).getField("id").alias("centre"))
        met = scratch.write(members.join(centres, "band").where("id <> centre").select("id", "centre").distinct())
        texts = source.join(popular.select("id"), "id", "left_semi")
        sets = _sketch(texts, shingle_words, True).where("set_key is not null")
        sets = scratch.write(sets.drop("signature").join(firsts.withColumnRenamed("first", "id"), ["id", "set_key"], "left_semi"))

        links = scratch.write(_confirmed(met.select(F.col("id").alias("a"), F.col("centre").alias("b")), sets, percent))
        more = scratch.write(_loose_links(met, links, sets, scratch, percent))
        # Rows that share an id tie the sets of their texts together.
        ties = usable.join(firsts, "set_key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
        ties = ties.join(firsts.select(F.col("first").alias("a")).distinct(), "a", "left_semi")
        groups = connected_components(links.unionByName(more).unionByName(ties), "a", "b")

    named = sketches.join(firsts, "set_key", "left").withColumn("first", F.when(F.col("id").isNotNull(), F.coalesce("first", "id")))
    named = named.join(groups.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return named.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
