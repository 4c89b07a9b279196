"""Ranked lexical search by scanning the documents for the terms of all items at once.

There is no index.  The distinct terms of the items become one automaton, each between two guard
characters, so that only whole terms match.  One pass over the documents gives their lengths and how
often each holds each term.  That small table yields the counts behind the weights and then the scores:
a term's hits are handed to the items that hold it, and every task keeps its best documents of each item.

The automaton and its tables are bounded: items are taken in groups of at most so many bytes, and every
group has a scan of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.words import gather_runs, text_slices
from matchmart.sources.checkpoint import reliable_checkpoint

GROUP_BYTES = 4 << 20  # item texts that share a scan
CELLS = 1 << 22  # scores held at once in a task
NO_ID = np.iinfo(np.int64).max

# Terms are runs of letters and digits of ASCII and of characters beyond it; A-Z count as a-z.  By byte
# of UTF-8 text: the byte itself, or the guard.
GUARD = " "
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def guarded(text: bytes | None) -> str:
    """The text's bytes as characters, in lower case, with guards around and between the terms."""
    return GUARD + (text or b"").translate(_PLAIN).decode("latin-1") + GUARD


@dataclass(frozen=True)
class ItemTerms:
    """Items 0, 1, ... of one scan: which items hold a term, and how often."""

    terms: list[str]
    ends: np.ndarray  # items[ends[t - 1]:ends[t]] hold term t, as often as repeats says
    items: np.ndarray
    repeats: np.ndarray
    n_items: int

    @classmethod
    def of(cls, texts: list[bytes | None]) -> "ItemTerms":
        holders: dict[str, dict[int, int]] = {}
        for item, text in enumerate(texts):
            for term in guarded(text).split(GUARD):
                if term:
                    counts = holders.setdefault(term, {})
                    counts[item] = counts.get(item, 0) + 1
        ends = np.cumsum([len(h) for h in holders.values()], dtype=np.int64)
        items = np.array([i for h in holders.values() for i in h], np.int64)
        return cls(list(holders), ends, items, np.array([n for h in holders.values() for n in h.values()], np.float64), len(texts))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, term in enumerate(self.terms):
            found.add_word(GUARD + term + GUARD, i)
        found.make_automaton()
        return found


def scan(docs: DataFrame, items: ItemTerms, id_col: str, text_col: str) -> DataFrame:
    """id, n (terms with repeats) and the item terms found, with their numbers, per document."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, size = shared.value.automaton(), max(len(shared.value.terms), 1)
        for batch in text_slices(batches, "text"):
            lengths, owners, terms, times = [], [], [], []
            for text in batch.column("text").to_pylist():
                plain = guarded(text)
                is_term = np.frombuffer(plain.encode("latin-1"), np.uint8) != 32
                lengths.append(np.count_nonzero(is_term[1:] & ~is_term[:-1]))
                hits = np.fromiter((t for _, t in automaton.iter(plain)), np.int64) if len(automaton) else np.zeros(0, np.int64)
                found, n = np.unique(hits, return_counts=True)
                owners.append(len(found))
                terms.append(found)
                times.append(n)
            ends = pa.array(np.cumsum([0, *owners]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), kind)) for x, kind in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("binary").alias("text"))
    return source.mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


def _document_counts(found: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["term", "n"])

    held = np.zeros(size, np.int64)
    for term, n in found.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return held


@dataclass(frozen=True)
class Scorer:
    """Scores documents against all items of a scan; whole numbers throughout, divided rounding down."""

    items: ItemTerms
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def parts(self, n: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each term found adds to its document's score, once."""
        m = 75 + 25 * n * self.n_docs // max(self.n_terms, 1)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * m[owner]))

    def scores(self, n_rows: int, owner: np.ndarray, terms: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Score by document and item.  Sums stay below 2^53, so floating point holds them exactly."""
        x = self.items
        at, lengths = gather_runs(np.arange(len(x.items)), x.ends, terms)
        cells = np.repeat(owner, lengths) * x.n_items + x.items[at]
        return np.bincount(cells, np.repeat(parts, lengths) * x.repeats[at], n_rows * x.n_items).reshape(n_rows, x.n_items)


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each item; equal scores by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    first = np.flatnonzero(np.append(True, item[1:] != item[:-1])[:len(item)])
    place = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
    return item[place < k], doc[place < k], score[place < k]


def _best_of_tasks(found: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """item, doc, score: the k best documents of each item within every task."""
    shared = found.sparkSession.sparkContext.broadcast(scorer)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = np.zeros(s.items.n_items)  # a score must reach it to be among the best
        rows = max(1, CELLS // max(s.items.n_items, 1))
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                ids, n = batch.column("id").fill_null(NO_ID).to_numpy(), batch.column("n").to_numpy()
                owner = np.repeat(np.arange(len(n)), batch.column("terms").value_lengths().to_numpy())
                terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
                scores = s.scores(len(n), owner, terms, s.parts(n, owner, terms, times))
                doc, item = np.nonzero((scores > 0) & (scores >= least))
                best = _best(*(np.concatenate(x) for x in zip(best, (item, ids[doc], scores[doc, item].astype(np.int64)))), k)
                full = np.bincount(best[0], minlength=s.items.n_items) >= k
                lowest = np.full(s.items.n_items, np.inf)
                np.minimum.at(lowest, best[0], best[2])
                least = np.where(full, lowest, 0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "doc", "score"])

    return found.mapInArrow(rank, "item long, doc long, score long")


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """item, rank, document and score of the ``k`` best documents of every item, scores above 0 only.

    Documents are ranked by a weighted sum over the item's terms, repeats included: rare terms weigh more,
    and repeats within a long document less.  Equal scores go by ascending document id, null last.  Ids of
    documents must be whole numbers.  Texts that are null, empty or without terms find nothing.  Repeated
    documents are ranked each for itself, and so are repeated items.  Other columns are ignored.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(item_text_col), F.lit(0))
    numbered = items.select(F.col(item_col).alias("key"), F.col(item_text_col).cast("binary").alias("text"), size.alias("size"))
    total = numbered.agg(F.sum("size")).first()[0] or 0
    groups = math.ceil(total / group_bytes) or 1
    results = None
    for group in range(groups):
        rows = numbered.where(F.pmod(F.xxhash64("key", "text"), F.lit(groups)) == group).select("key", "text").collect()
        terms = ItemTerms.of([r["text"] for r in rows])
        found = reliable_checkpoint(scan(docs, terms, id_col, text_col), "term-counts")
        n_docs, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = _document_counts(found, len(terms.terms))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
        hits = found.where(F.size("terms") > 0)
        best = _best_of_tasks(hits, Scorer(terms, weights, n_docs, n_terms), k)
        keys = spark.createDataFrame([(i, r["key"]) for i, r in enumerate(rows)], f"item long, key {items.schema[item_col].dataType.simpleString()}")
        best = ranked(best, k).join(keys, "item").select(F.col("key").alias(item_col), "rank", F.nullif("doc", F.lit(int(NO_ID))).alias(id_col), "score")
        results = best if results is None else results.unionByName(best)
    return results


def ranked(best: DataFrame, k: int) -> DataFrame:
    place: Column = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return best.withColumn("rank", place).where(F.col("rank") <= k)
