"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per language; the counts of every language form one
matrix of fixed width, which is broadcast.  Scoring multiplies a batch's sparse n-gram counts with
the log-probability matrix in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.words import text_slices

UNDETERMINED = "und"
SLICE_BYTES = 2 << 20  # n-grams take some 40 times the memory of their text
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, k]`` of language k; ``log_prior[k]``; languages in code-point order."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray
    orders: tuple[int, ...]


def ngram_buckets(texts: pa.Array, orders: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every n-gram in the texts, lower-cased, runs of non-letters as one space.

    N-grams of white space alone are left out, and none spans two texts.
    """
    clean = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    spaced = pc.binary_join_element_wise("", clean, "", " ")
    chars = np.frombuffer("".join(spaced.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), pc.utf8_length(spaced).to_numpy(zero_copy_only=False))
    blank = chars == 32
    out_rows, out_buckets = [], []
    for n in orders:
        size = len(chars) - n + 1
        if size <= 0:
            continue
        key = np.full(size, n, np.uint32)
        for k in range(n):
            key = (key ^ chars[k:k + size]) * _MIX
            key ^= key >> np.uint32(15)
        keep = rows[:size] == rows[n - 1:]
        keep &= ~blank[:size] if n == 1 else ~(blank[:size] & blank[1:1 + size])
        out_rows.append(rows[:size][keep])
        out_buckets.append((key[keep] % np.uint32(buckets)).astype(np.int32))
    if not out_rows:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(out_rows), np.concatenate(out_buckets)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", orders: tuple[int, ...] = (1, 2, 3),
          buckets: int = 1 << 14, smoothing: float = 0.5) -> LanguageModel:
    """Fit on every row with a text and a label.

    Each task sends at most ``buckets`` counts per language, and the driver receives that many per
    language in all.  No labelled row at all gives a model that knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in text_slices(batches, "text", SLICE_BYTES):
            codes = batch.column("label").dictionary_encode()
            names = codes.dictionary.to_pylist()
            label = codes.indices.to_numpy(zero_copy_only=False)
            rows, found = ngram_buckets(batch.column("text"), orders, buckets)
            both = np.bincount(label[rows].astype(np.int64) * buckets + found, minlength=len(names) * buckets)
            for k, name in enumerate(names):
                totals[name] = totals.get(name, 0) + both[k * buckets:(k + 1) * buckets]
                texts[name] = texts.get(name, 0) + int((label == k).sum())
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1)), pa.array(np.append(at, -1)), pa.array(np.append(total[at], texts[name]))],
                ["label", "bucket", "n"],
            )

    rows = (
        labelled.select(labelled[text_col].alias("text"), labelled[label_col].cast("string").alias("label"))
        .where("text is not null and label is not null")
        .mapInArrow(count, "label string, bucket long, n long")
        .groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["label"].unique())
    counts = np.zeros((buckets + 1, len(languages)))
    counts[rows["bucket"].to_numpy(np.int64), np.searchsorted(np.array(languages, object), rows["label"].to_numpy(object))] = rows["n"]
    grams, texts = counts[:-1] + smoothing, counts[-1]
    log_prior = np.log(texts / texts.sum()) if languages else np.zeros(0)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), log_prior, tuple(orders))


def predict(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Language and posterior probability of each text.

    A text that is null or has no letter gets ``und`` and 0, and so does every text if the model
    knows no language.  Equal posteriors go to the first language in code-point order.
    """
    n = len(texts)
    if not model.languages:
        return pa.array([UNDETERMINED] * n, pa.string()), np.zeros(n)
    rows, found = ngram_buckets(texts, model.orders, len(model.log_prob))
    total = np.stack([np.bincount(rows, model.log_prob[found, k], minlength=n) + prior for k, prior in enumerate(model.log_prior)], 1)
    lettered = np.bincount(rows, minlength=n) > 0
    score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    names = np.array([*model.languages, UNDETERMINED], object)
    return pa.array(names[np.where(lettered, total.argmax(1), len(names) - 1)], pa.string()), np.where(lettered, score, 0.0)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, as ``predict`` gives them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            names, score = predict(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), names, pa.array(score)], ["id", "lang_pred", "score"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(label, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents with a language of at least ``min_score``, with all of their columns.

    A model that knows no language can't tell clear texts from others, so only those without letters go.
    """
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, SLICE_BYTES):
            names, score = predict(batch.column(text_col), shared.value)
            yield batch.filter(pa.array(score >= min_score) if min_score > 0 else pc.not_equal(names, UNDETERMINED))

    return docs.mapInArrow(keep, docs.schema)
