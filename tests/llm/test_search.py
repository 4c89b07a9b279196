"""Lexical search, whitening and sentence pieces against plain versions of their definitions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from matchmart.llm import jobs, lexical_search, piece_bpe, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items, k):
    """item, rank, document, score by the definition; docs and items are (id, text)."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if c[t])
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with ties, repeats, guards of every kind and one very long text."""
    rnd = random.Random(5)
    words = ["the", "The", "cat", "élan", "É", "a1", "x_y", "don't", "中文", "zebra", "\x7f", "mat"]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 30)))) for i in range(120)]
    return rows + [(500, "cat " * 40_000), (501, None), (502, ""), (503, "?!"), (3, "cat zebra"), (3, "cat zebra"), (None, "zebra mat")]


def search_rows(spark, docs, items, **options):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, item long, rank int").repartition(5)
    items = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc int")
    return sorted((tuple(r) for r in lexical_search.search(docs, items, **options).collect()), key=str)


def test_search_equals_its_definition(spark, texts):
    items = [(1, "The cat, the CAT"), (2, "élan É zebra"), (3, "nothing here"), (4, None), (5, ""), (6, "x y don t"), (7, "cat"), (7, "cat")]
    expected = plain_search(texts, items, 20)
    assert search_rows(spark, texts, items) == expected
    assert search_rows(spark, texts, items, group_bytes=8) == expected, "items in several scans"
    assert search_rows(spark, texts, items, k=3) == plain_search(texts, items, 3)


def test_search_of_empty_tables(spark, texts):
    assert search_rows(spark, [], [(1, "cat")]) == [] and search_rows(spark, texts, []) == []


def whitened(spark, vectors, k=32):
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, x array<long>, n int").repartition(3)
    model = whitening.fit(rows, "x", k)
    return model, whitening.transform(rows, model, "vec_id", "x").orderBy("vec_id", "component").collect()


def test_components_equal_those_of_the_covariance_matrix(spark):
    rnd = np.random.default_rng(2)
    x = (rnd.standard_normal((700, 90)) * np.geomspace(300, 2, 90) @ np.linalg.qr(rnd.standard_normal((90, 90)))[0]).astype(int) + 1_000_000
    model, rows = whitened(spark, x.tolist(), 12)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert np.allclose(model.values, values[::-1][:12], rtol=1e-12)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :12]).sum(0)), 1, atol=1e-12)
    assert model.identity_error < 1e-10 and len(rows) == 700 * 12
    got = np.array([r["whitened"] for r in rows]).reshape(700, 12)
    assert np.allclose(got.T @ got / 700, np.eye(12), atol=1e-9)
    assert [r["deviation"] for r in rows[::12]] == [sum((700 * c - s) ** 2 for c, s in zip(v, x.sum(0).tolist())) for v in x.tolist()]
    assert math.isclose(rows[0]["explained"], values[-1] / values.sum(), rel_tol=1e-9)


def test_whitening_of_few_equal_and_missing_vectors(spark):
    model, rows = whitened(spark, [[1, 5, 9], [1, 6, 9], [1, 5, 9], [1, 9, 9]])
    assert len(model.values) == 1 and len(rows) == 4, "two entries never vary"
    assert whitened(spark, [[3, 4]] * 5)[1] == []
    assert whitened(spark, [])[1] == []
    odd = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [0.0, -1.5])]
    kept = whitening.usable(spark.createDataFrame(odd, "vec_id long, v array<float>"), "v")
    assert sorted(r["vec_id"] for r in kept.collect()) == [1, 6]


@pytest.fixture(scope="module")
def model():
    return piece_bpe.PieceModel.read(jobs.tokenizer_file(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def published():
    return sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_MODEL))


def test_piece_ids_equal_the_published_encoder(spark, model, published):
    rnd = random.Random(1)
    texts = [None, "", " ", "  " * 60 + "x" + " " * 33, "▁", "a▁ b", "<s> </s> <unk> <0x41>", "é\x00b", "a" * 30_000, "日本語漢字𠀀", "same", "same"]
    texts += ["".join(rnd.choice("ab the\n  -=09éñ日▁.,'\t😀") for _ in range(rnd.randint(1, 60))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = piece_bpe.decode(piece_bpe.encode(docs, model), model).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == published.encode(text or "", add_bos=True, add_eos=True), text
        assert row["decoded"] == published.decode(row["ids"]) == (text or "").replace("▁", " ")
    assert piece_bpe.encode(docs.limit(0), model).count() == 0


def test_any_ids_decode_as_published(model, published):
    rnd = random.Random(4)
    surfaces = piece_bpe.surfaces(model)
    for _ in range(3000):
        ids = [rnd.choice([rnd.randint(0, 400), rnd.randint(0, 31_999), 28_705]) for _ in range(rnd.randint(0, 8))]
        assert piece_bpe.decode_ids(ids, model, surfaces) == published.decode(ids), ids


def test_jobs_over_a_folder(spark, data_root, published):
    folder = f"{data_root}/sf0.001"
    docs = [(r["doc_id"], r["text"]) for r in jobs.documents(spark, folder).select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted((tuple(r) for r in jobs.benchmark_matches(spark, folder).collect()), key=str) == plain_search(docs, items, 20)
    counts = {r["doc_id"]: r["n_tokens"] for r in jobs.document_piece_ids(spark, folder).collect()}
    assert counts == {i: len(published.encode(t or "")) + 2 for i, t in docs}
    found = jobs.whitened_embeddings(spark, folder)
    assert found.agg(F.max("component"), F.max("identity_error") < 1e-4).first()[:] == (32, True)


def test_pieces_are_decoded_in_small_parts(spark, model, monkeypatch):
    encoded, steps = spark.createDataFrame([], "ids array<int>"), []
    monkeypatch.setattr(type(encoded), "mapInArrow", lambda self, step, schema: steps.append(step))
    piece_bpe.decode(encoded, model)
    many = pa.RecordBatch.from_pydict({"ids": pa.array([[5] * 100_000] * 6, pa.list_(pa.int32()))})
    assert [b.num_rows for b in steps[0]([many])] == [2, 2, 2]
