"""A hashed maximum-entropy language model with a parameter for every word pair.

Every token belongs to one of 256 slots: frequent tokens have a slot of their own, the others share
slots by a hash of their last letters.  A slot is a member of a class, and the model predicts class
and member by two softmaxes from features of the tokens before: the last one, the class of the one
before it (a skip feature) and a hash of both.  Within its slot a token has its smoothed relative
frequency, so this is a proper distribution q over all tokens.

Words that share a slot still differ by their company: q is the centre of a Dirichlet prior, and every
pair of neighbouring words that was seen counts for itself.  After the word u, w has the probability
(n(u, w) + PRIOR * q(w)) / (n(u) + PRIOR), so pairs never seen have what the features give them.

Training reduces the corpus to counts of slots by context, which are bounded in number; each update
is a distributed pass over them that sums the gradient.  Counts of tokens and of pairs cover the whole
corpus and stay distributed; tasks hold the most frequent ones, and the others are joined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.words import WordTable, split_words, text_slices
from matchmart.sources.checkpoint import reliable_checkpoint

END = ""  # stands after the last word of every text; no word is empty
CLASSES, MEMBERS = 16, 16
SLOTS = CLASSES * MEMBERS
OWN_SLOTS = 160  # slot 0 is the end; the slots above these are shared by hash
HASHED = 512
CONTEXTS = CLASSES * SLOTS
FEATURES = 1 + SLOTS + CLASSES + HASHED
FREQUENT = 1 << 17  # tokens whose counts every task holds; the others are joined
FREQUENT_PAIRS = 1 << 21  # the same for word pairs
PRIOR = 64.0  # how many sightings of the word before the features weigh as much as
SLICE = 8 << 20  # bytes of text handled at once


@dataclass(frozen=True)
class MaxentModel:
    """``counts`` has token and n of every training token, ``pairs`` pair and n; the rest is of bounded size."""

    weights: np.ndarray
    slots: dict[str, int]
    slot_mass: np.ndarray
    frequent: dict[str, int]
    tokens: int
    distinct: int
    counts: DataFrame | None
    frequent_pairs: np.ndarray
    frequent_pair_counts: np.ndarray
    pairs: DataFrame | None


def slot_of(token: str, own: dict[str, int]) -> int:
    slot = own.get(token)
    if slot is None:
        slot = OWN_SLOTS + zlib.crc32(token[-2:].encode("utf-8", "surrogatepass")) % (SLOTS - OWN_SLOTS)
    return slot


def _with_ends(words: WordTable) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Codes and starts with an end after every text, and the vocabulary with the end as its last."""
    vocabulary = [*words.vocabulary.to_pylist(), END]
    codes = np.insert(words.codes, words.starts[1:], len(vocabulary) - 1)
    return codes, words.starts + np.arange(len(words.starts)), vocabulary


def word_pairs(codes: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    """Per token, a negative hash of the token before and itself; before a text stands the end of another."""
    words = pd.util.hash_array(np.array(vocabulary, object), categorize=False)[codes]
    return (np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15) + words | np.uint64(1 << 63)).view(np.int64)


def _most_frequent(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Up to FREQUENT_PAIRS pairs in ascending order, and their counts: all from some count on."""
    size = F.floor(8 * F.log2("n"))
    least, room = None, FREQUENT_PAIRS
    for r in sorted(pairs.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        least = r["size"]
    held = pairs.where(size >= least if least is not None else F.lit(False)).toArrow()
    keys, n = held["event"].to_numpy(), held["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _context_slots(slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per token, the context: class of the token two before, and slot of the one before."""
    last, skipped = np.roll(slots, 1), np.roll(slots, 2) // MEMBERS
    first = starts[:-1]
    last[first] = 0
    skipped[first] = 0
    skipped[np.minimum(first + 1, len(slots) - 1)] = 0
    return skipped * SLOTS + last


def context_features(contexts: np.ndarray) -> np.ndarray:
    """Rows of the weight matrix that are active in each context."""
    last, skipped = contexts % SLOTS, contexts // SLOTS
    mixed = (contexts * 2654435761 >> 7) % HASHED
    return np.stack([np.zeros_like(last), 1 + last, 1 + SLOTS + skipped, 1 + SLOTS + CLASSES + mixed], 1)


def slot_log_prob(weights: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P(slot | context), and log P(class | context); natural logarithms."""
    total = weights[context_features(contexts)].sum(1)
    classes = total[:, :CLASSES]
    members = total[:, CLASSES:].reshape(-1, CLASSES, MEMBERS)
    classes = classes - np.logaddexp.reduce(classes, 1, keepdims=True)
    members = members - np.logaddexp.reduce(members, 2, keepdims=True)
    return (classes[:, :, None] + members).reshape(-1, SLOTS), classes


def _gradient(weights: np.ndarray, contexts: np.ndarray, slots: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Gradient of the log likelihood of counted (context, slot) events."""
    distinct, at = np.unique(contexts, return_inverse=True)
    seen = np.zeros((len(distinct), SLOTS))
    np.add.at(seen, (at, slots), n)
    log_slot, log_class = slot_log_prob(weights, distinct)
    by_class = seen.reshape(-1, CLASSES, MEMBERS).sum(2)
    inner = np.exp(log_slot - np.repeat(log_class, MEMBERS, 1))
    difference = np.concatenate([
        by_class - by_class.sum(1, keepdims=True) * np.exp(log_class),
        seen - np.repeat(by_class, MEMBERS, 1) * inner,
    ], 1)
    gradient = np.zeros_like(weights)
    for rows in context_features(distinct).T:
        np.add.at(gradient, rows, difference)
    return gradient


def train(docs: DataFrame, text_col: str = "text", updates: int = 20, rate: float = 0.4) -> MaxentModel:
    """Fit on all texts; a null text is empty.  An empty table gives a model of the end alone."""
    spark = docs.sparkSession
    texts = docs.select(docs[text_col].alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            codes, _, vocabulary = _with_ends(split_words(batch.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays([pa.array(vocabulary, pa.string()), pa.array(np.bincount(codes, minlength=len(vocabulary)))], ["token", "n"])

    counts = texts.mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = reliable_checkpoint(counts, "token-counts")
    head = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas()
    frequent = dict(zip(head["token"], head["n"].tolist()))
    own = {END: 0} | {t: i + 1 for i, t in enumerate([t for t in head["token"][:OWN_SLOTS] if t != END][:OWN_SLOTS - 1])}

    def by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros((SLOTS, 2), np.int64)
        for batch in batches:
            slots = np.fromiter((slot_of(t, own) for t in batch.column("token").to_pylist()), np.int64, batch.num_rows)
            mass[:, 0] += np.bincount(slots, batch.column("n").to_numpy(zero_copy_only=False), SLOTS).astype(np.int64)
            mass[:, 1] += np.bincount(slots, minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(mass[:, 0]), pa.array(mass[:, 1])], ["slot", "n", "v"])

    sums = counts.mapInArrow(by_slot, "slot long, n long, v long").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect()
    mass = np.zeros((SLOTS, 2), np.int64)
    for r in sums:
        mass[r["slot"]] = r["n"], r["v"]
    n_tokens, n_distinct = mass.sum(0).tolist()

    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            codes, starts, vocabulary = _with_ends(split_words(batch.column("text"), lower=True))
            slots = np.fromiter((slot_of(t, own) for t in vocabulary), np.int64, len(vocabulary))[codes]
            found = np.bincount(_context_slots(slots, starts) * SLOTS + slots, minlength=CONTEXTS * SLOTS)
            at = np.flatnonzero(found)
            pairs, n = np.unique(word_pairs(codes, vocabulary), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([at, pairs])), pa.array(np.concatenate([found[at], n]))], ["event", "n"])

    # Slots in their contexts are numbered from 0, word pairs are negative.
    both = reliable_checkpoint(texts.mapInArrow(events, "event long, n long").groupBy("event").agg(F.sum("n").alias("n")), "event-counts")
    pairs = both.where("event < 0")
    seen = reliable_checkpoint(both.where("event >= 0").repartition(8, F.expr(f"event div {SLOTS}")), "slot-counts")

    weights = np.zeros((FEATURES, CLASSES + SLOTS))
    share = np.log((mass[:, 0] + 1) / (mass[:, 0] + 1).sum())
    weights[0, :CLASSES] = np.logaddexp.reduce(share.reshape(CLASSES, MEMBERS), 1)
    weights[0, CLASSES:] = share
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, updates + 1):
        shared = spark.sparkContext.broadcast(weights)

        def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches, pa.schema([("event", pa.int64()), ("n", pa.int64())]))
            event, n = table["event"].to_numpy(), table["n"].to_numpy()
            if len(event):
                part = _gradient(shared.value, event // SLOTS, event % SLOTS, n).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["gradient"])

        parts = seen.mapInArrow(gradient, "gradient binary").collect()
        total = sum((np.frombuffer(p[0], np.float32).reshape(weights.shape).astype(float) for p in parts), np.zeros_like(weights))
        total = total / max(n_tokens, 1) - 1e-7 * weights
        mean, square = 0.8 * mean + 0.2 * total, 0.95 * square + 0.05 * total**2
        pace = rate / math.sqrt(step) * math.sqrt(1 - 0.95**step) / (1 - 0.8**step)
        weights = weights + pace * mean / (np.sqrt(square) + 1e-7)
        shared.unpersist()
    return MaxentModel(weights, own, mass.sum(1), frequent, n_tokens, n_distinct, counts, *_most_frequent(pairs), pairs)


def score(docs: DataFrame, model: MaxentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``score`` is the text's log10 probability by the model, ``base_score`` that of a smoothed unigram
    model.  A null or empty text is its end alone.  Every row is scored for itself, repeats too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(MaxentModel(**{**vars(model), "counts": None, "pairs": None}))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        row = TaskContext.get().partitionId() << 40
        log_mass = np.log10(m.slot_mass + 1)
        for batch in text_slices(batches, "text", SLICE):
            codes, starts, vocabulary = _with_ends(split_words(batch.column("text"), lower=True))
            slots = np.fromiter((slot_of(t, m.slots) for t in vocabulary), np.int64, len(vocabulary))[codes]
            contexts, at = np.unique(_context_slots(slots, starts), return_inverse=True)
            count = np.fromiter((m.frequent.get(t, 0) for t in vocabulary), np.int64, len(vocabulary))
            known = (count > 0)[codes]
            # What the features give, times PRIOR; for a rare token it is still to be multiplied by its count and 1.
            prior = PRIOR * 10 ** (slot_log_prob(m.weights, contexts)[0][at, slots] / math.log(10) - log_mass[slots]) * (count + 1)[codes]
            pairs = word_pairs(codes, vocabulary)
            found = np.searchsorted(m.frequent_pairs, pairs)
            found[found == len(m.frequent_pairs)] = 0
            held = known & (m.frequent_pairs[found] == pairs) if len(m.frequent_pairs) else np.zeros(len(pairs), bool)
            # Every token is the one before another exactly once, an end before the first of a text.
            value = -np.log10(count + PRIOR)[codes] * known
            value[held] += np.log10(m.frequent_pair_counts[found[held]] + prior[held])
            table = WordTable(codes, starts, batch.column("text"))
            rest = np.flatnonzero(~held)
            stops = np.concatenate([[0], np.cumsum(~held)])[starts]
            words = pa.array(vocabulary, pa.string()).take(pa.array(codes[rest], mask=known[rest]))
            lists = pa.ListArray.from_arrays(
                pa.array(stops, pa.int32()), pa.StructArray.from_arrays([pa.array(pairs[rest]), pa.array(prior[rest]), words], ["event", "prior", "token"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch.column("id"), pa.array(np.diff(starts)), pa.array(table.sums(known.astype(np.int64))),
                 pa.array(table.sums(np.log10(count + 1)[codes])), pa.array(table.sums(value)), lists],
                ["row", "id", "n_tokens", "known", "logs", "value", "rest"],
            )
            row += batch.num_rows

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    parts = source.mapInArrow(predict, f"row long, id {kind}, n_tokens long, known long, logs double, value double, rest array<struct<event:long,prior:double,token:string>>")
    parts = reliable_checkpoint(parts, "partial-scores")
    rest = parts.select("row", F.inline("rest"))
    count = F.coalesce("n", F.lit(0))
    rare = rest.where("token is not null").join(model.counts, "token", "left").select("row", "event", (F.col("prior") * (count + 1)).alias("prior"), count.alias("count"))
    rest = rest.where("token is null").select("row", "event", "prior", F.lit(None).cast("long").alias("count")).unionByName(rare)
    more = rest.join(model.pairs, "event", "left").groupBy("row").agg(
        F.count_if(F.col("count") > 0).alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"),
        F.sum(F.log10(count + F.col("prior")) - F.coalesce(F.log10(F.col("count") + PRIOR), F.lit(0.0))).alias("more_value"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return parts.drop("rest").join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)).alias("base_score"),
        (F.col("value") + F.coalesce("more_value", F.lit(0.0))).alias("score"),
    )
