"""Document fingerprints from spot signatures.

Common words such as articles are spread evenly over prose and rare in menus and boilerplate.
Each one anchors a signature: the chain of content words that follows it.  A document's fingerprint
is the set of its signatures, and the likeness of two fingerprints is the Jaccard index of the sets.
Sets of very different lengths cannot be alike, so a search compares neighbouring lengths only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.expressions import let, word_text

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with",
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu",
    "au dans de des du en est et la le les par pas pour que qui sur un une",
    "al como con del el ella los las lo para por se su una y",
)
CHAIN = 3
_MARK = "\u0001"
# Ranges of documents that one task orders at once.
RANGE_ROWS = 2000
FAN = 100


def spot_signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """Sorted distinct hashes of the text's signatures.

    The start of the text is an anchor too.  A text without content words is one signature as a
    whole; a null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    common = "|".join(sorted({w for line in anchors for w in line.split()}))
    marked = F.regexp_replace(F.concat(F.lit(_MARK), F.ltrim(word_text(text))), f"(?<=[ {_MARK}])(?:{common}) ", _MARK)
    word = f"[^ {_MARK}]+"
    chains = F.regexp_extract_all(marked, F.lit(f"{_MARK}(?=({word}(?: {_MARK}*{word}){{0,{chain - 1}}}))"), F.lit(1))
    hashes = lambda found: F.array_sort(F.array_distinct(F.transform(found, lambda c: F.hash(F.replace(c, F.lit(_MARK), F.lit(""))))))
    whole = F.when(text == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    return let(chains, lambda found: F.when(F.size(found) > 0, hashes(found)).otherwise(whole))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two signature sets; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)


def similar_pairs(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs (a, b) of alike fingerprints with their likeness, and who shares each fingerprint.

    Equal fingerprints are folded into the document of the smallest id, so ``a`` and ``b`` stand for
    their classes; ``members`` says which ids those hold.  Sets are partitioned by length, a set
    meets its own and the next partition only, and there only sets that share one of its rarest
    signatures, of which two alike sets always have one in common.
    """
    sets = docs.select(F.col(id_col).alias("id"), spot_signatures(F.col(text_col)).alias("set")).where("id is not null and size(set) > 0")
    classes = sets.groupBy("set").agg(F.min("id").alias("id"), F.array_sort(F.collect_set("id")).alias("members"))
    classes = classes.withColumn("n", F.size("set")).withColumn("part", F.floor(F.log("n") / -math.log(threshold)).cast("int"))
    spots = classes.select("id", "n", "part", F.explode("set").alias("spot"))
    count = spots.groupBy("spot").agg(F.count(F.lit(1)).alias("documents"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("documents", "spot"))
    rare = spots.join(count, "spot").withColumn("rank", rank).where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * threshold) + 1)
    left = rare.select(F.col("id").alias("a"), "spot", F.explode(F.array("part", F.col("part") + 1)).alias("part"), F.col("n").alias("na"))
    right = rare.select(F.col("id").alias("b"), "spot", "part", F.col("n").alias("nb"))
    near = left.join(right, ["spot", "part"]).where((F.col("a") != F.col("b")) & (F.least("na", "nb") >= F.greatest("na", "nb") * threshold))
    pairs = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("set").alias(f"set_{side}"), F.col("members").alias(f"members_{side}")), side)
    return pairs.withColumn("likeness", likeness(F.col("set_a"), F.col("set_b"))).where(F.col("likeness") >= threshold).select("a", "b", "likeness", "members_a", "members_b")


def _range_of(key: Column, splits: list[int]) -> Column:
    """How many of the sorted splits are at most ``key``, found in two steps of ``FAN`` each."""
    below = lambda table: F.size(F.filter(table, lambda s: s <= key))
    heads = F.lit(splits[FAN - 1::FAN]) if len(splits) >= FAN else F.array().cast("array<long>")
    return let(below(heads), lambda h: h * FAN + below(F.slice(F.lit(splits), h * FAN + 1, F.lit(FAN)))) if splits else F.lit(0)


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by id; the last row is followed by the first.

    Ids are whole numbers, null first; rows of one id follow each other by ``columns``.  The table is
    cut into ranges of about equal row counts, and the first rows of a range are copied to the one
    before, so no task sees more than one range and every row moves once.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    n = docs.count()
    parts = min(FAN * FAN, n // RANGE_ROWS)
    splits = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], F.lit(100 * FAN))).first()[0] if parts > 1 else []
    placed = docs.withColumns({"_key": key}).withColumn("_range", _range_of(F.col("_key"), sorted(set(splits or []))))
    firsts = sorted(tuple(r) for r in placed.groupBy("_range").agg(F.min("_key")).collect())
    before = [(r, k, firsts[i - 1][0]) for i, (r, k) in enumerate(firsts)]
    ahead = docs.sparkSession.createDataFrame(before, "_range int, _key long, _before int")
    rows = placed.join(F.broadcast(ahead), ["_range", "_key"], "left").withColumn(
        "_place", F.explode(F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_range").alias("r"), F.lit(0).alias("copy")))).otherwise(
            F.array(F.struct(F.col("_range").alias("r"), F.lit(0).alias("copy")), F.struct(F.col("_before").alias("r"), F.lit(1).alias("copy"))))))
    order = Window.partitionBy("_place.r").orderBy("_place.copy", "_key", *columns)
    follow = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return rows.withColumns(follow).where("_place.copy = 0").drop("_key", "_range", "_before", "_place")
