"""Every corpus operator against a brute-force version or an exact round trip, odd rows included."""

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from matchmart.llm import (
    byte_bpe, language_id, license_scan, maxent_lm, near_duplicates, quality_cascade, source_mixing, spot_signatures, token_counts, web_archive,
)
from matchmart.llm.words import list_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
# Made-up texts: nulls, blanks, repeats, odd characters and one long word.
TEXTS = [
    None, "", " ", "\n\t", "!!!", "the", "The cat sat on the mat and the dog lay by the door of the old house today.",
    "The cat sat on the mat and the dog lay by the door of the old house now.", "a b c d e a b c d e a b c d e f g",
    "É中文 😀 it's  two\r\n\r\nlines ", "x" * 5000, "<|endoftext|> mit license, MIT License", "same line\nsame line\nother",
    "The cat sat on the mat and the dog lay by the door of the old house today.",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names clash with those of results."""
    rows = [(i, t, "x", 7, 1.5, "c") for i, t in enumerate(TEXTS)] + [(3, "repeated id", "x", 7, 1.5, "c"), (None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words long, score double, component string")


def by_id(df):
    return {r["doc_id"]: r for r in df.where("doc_id is not null and doc_id <> 3").collect()}


def test_trie_counts_equal_every_cut():
    vocabulary = token_counts.PieceVocabulary.from_ranked(["▁", "a", "b", "ab", "▁a", "ba", "abab", "▁ab"])

    def best(word):
        options = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            pieces = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in vocabulary.scores or len(p) == 1 for p in pieces):
                costs = [(vocabulary.scores[p], 1) if p in vocabulary.scores else (len(p.encode()) * vocabulary.byte_score, len(p.encode())) for p in pieces]
                options.append((round(sum(c[0] for c in costs), 9), -sum(c[1] for c in costs)))
        return -max(options)[1]

    words = sorted({"▁" + "".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)})
    assert list(token_counts.terminal_counts(words, vocabulary.trie(), vocabulary.byte_score)) == [best(w) for w in words]


def test_token_counts_of_odd_rows(docs):
    vocabulary = token_counts.PieceVocabulary.from_ranked(["▁", "t", "h", "e", "▁the"])
    rows = by_id(token_counts.count_tokens(docs, vocabulary))
    assert [rows[i]["n_tokens"] for i in (0, 1, 2, 5)] == [0, 0, 0, 1] and rows[10]["n_tokens"] == 5001
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_licenses_and_containment(spark, docs):
    rows = by_id(license_scan.scan_licenses(docs))
    assert (rows[11]["n_base"], rows[11]["first_word"], rows[11]["last_word"], rows[11]["labels"]) == (2, 1, 3, "mit")
    assert rows[0]["n_words"] == 0 and rows[0]["labels"] == "" and rows[0]["first_word"] is None
    text = "Released under the GNU Lesser General Public License version 3; see also the Zlib license."
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == "gpl,lgpl,zlib" and row["n_base"] == 1
    assert {d["label"] for d in row["detections"]} == {"lgpl", "zlib"}, "the shorter name inside is a part of the longer"


def test_library_and_isc_texts_have_their_own_keywords(spark):
    texts = [(1, "This is under the GNU Library General Public License."), (2, "Permission to use, copy, modify, and/or distribute this software for any purpose")]
    rows = by_id(license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")))
    assert rows[1]["labels"] == "gpl,lgpl" and rows[2]["labels"] == "isc"


def plain_scan(text, rules):
    """Counts, places and surviving detections by their definitions."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    flat = "".join(f" {w}" for w in words) + " "
    phrases = [p.split() for p in license_scan.PHRASES]
    starts = [i for i in range(len(words)) for p in phrases if words[i:i + len(p)] == p]
    found = [(flat[:m.start()].count(" "), flat[:m.end()].count(" "), rank) for rank, r in enumerate(rules) if r.keyword in flat for m in re.finditer(r.pattern, flat)]
    kept = [d for d in found if not any(o[2] < d[2] and o[0] <= d[0] and o[1] >= d[1] for o in found)]
    return len(words), starts, sorted(kept)


def test_scan_equals_its_definition(spark):
    rnd = random.Random(9)
    words = "released under the terms of gnu lesser general public license version 2 1 MIT License, apache mit v3 and Apache zlib bsd 3 clause see".split()
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 80))) for _ in range(150)] + ["mit license " * 80, None, ""]
    rules = license_scan.default_rules()
    rows = by_id(license_scan.scan_licenses(spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)))
    for i, text in enumerate(texts):
        row = rows[i + 10]
        n_words, starts, kept = plain_scan(text, rules)
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (n_words, len(starts), min(starts, default=None), max(starts, default=None)), text
        assert sorted((d["first"], d["end"], d["rank"]) for d in row["detections"]) == kept, text


def test_long_runs_of_numbers_and_mentions(spark):
    texts = [(10, "MIT License " + "12 " * 200_000), (11, "released under the mit license, " * 100_000)]
    rows = by_id(license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")))
    assert (rows[10]["n_words"], rows[10]["labels"], rows[11]["n_base"], rows[11]["last_word"]) == (200_002, "mit", 100_000, 499_998)


def test_rules_of_the_caller_are_tried_on_every_text(spark):
    rule = license_scan.Rule(" acme ", " acme terms(?= )", "acme", 0.4)  # a made-up name
    row = license_scan.scan_licenses(spark.createDataFrame([(1, "By the ACME terms.")], "doc_id long, text string"), [rule]).first()
    assert row["labels"] == "acme" and row["score"] == 0.4


def samples(pattern):
    """Texts that match the pattern; every alternative and optional part is in one of them."""

    def parts(items):
        options = [one(*item) for item in items]
        return ["".join(o[min(i, len(o) - 1)] for o in options) for i in range(max(map(len, options), default=1))]

    def one(kind, value):
        kind = str(kind)
        if kind == "LITERAL":
            return [chr(value)]
        if kind == "IN":
            return [chr(c if isinstance(c, int) else c[0]) for _, c in value]
        if kind == "SUBPATTERN":
            return parts(value[-1])
        if kind == "BRANCH":
            return [text for branch in value[1] for text in parts(branch)]
        if kind == "MAX_REPEAT":
            return parts(value[2]) + [""] * (value[0] == 0)
        return [""]  # what follows is only looked at

    return parts(re._parser.parse(pattern))


def test_every_license_rule_finds_its_texts(spark):
    rules = license_scan.default_rules()
    texts = [(r.label, text) for r in rules for text in samples(r.pattern)]
    assert len(texts) > len(rules) > 400
    for r in rules:
        for text in samples(r.pattern):
            assert re.fullmatch(r.pattern.removesuffix("(?= )"), text) and r.keyword in f"{text} ", (r, text)
    tags = [(label, f"# SPDX-License-Identifier: {name}") for label, names in license_scan.SPDX_IDS.items() for name in names.split()]
    prose = [("epl", "Released under the EPL."), ("lgpl", "This is under the GNU Library General Public License."), ("boost", "licensed under BSL-1.0"),
             ("ms-pl", "licensed under the Ms-PL"), ("gpl", "SPDX-License-Identifier: GPL"), ("cc-by-sa", "License: CC BY-SA 4.0")]
    table = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(texts + tags + prose)], "doc_id long, label string, text string")
    found = license_scan.scan_licenses(table.repartition(8)).join(table, "doc_id")
    missed = found.where("not array_contains(split(labels, ','), label)").select("label", "text", "labels").collect()
    assert not missed, missed[:20]
    exact = found.where(F.col("text").startswith("# SPDX")).where("labels <> label").select("text", "labels").collect()
    assert not exact, exact


def test_fingerprints(spark, docs):
    signatures = by_id(docs.select("doc_id", spot_signatures.spot_signatures(F.col("text")).alias("s")))
    assert signatures[6]["s"] == signatures[13]["s"] and signatures[0]["s"] == [] and len(signatures[4]["s"]) == 1
    sets = {i: set(r["s"]) for i, r in signatures.items() if r["s"]}
    expected = {(a, b) for a, b in itertools.combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 0.6 * len(sets[a] | sets[b])}
    found = set()
    for r in spot_signatures.similar_pairs(docs.where("doc_id <> 3"), 0.6).collect():
        found |= {tuple(sorted(p)) for p in itertools.product(r["members_a"], r["members_b"])}
    assert {p for p in expected if sets[p[0]] != sets[p[1]]} == found


def test_next_row_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "RANGE_ROWS", 5)
    rows = spark.range(0, 3000, 7).repartition(5)
    ids = list(range(0, 3000, 7))
    got = {r["id"]: r["next_id"] for r in spot_signatures.with_next(rows, "id", ["id"]).collect()}
    assert got == dict(zip(ids, ids[1:] + ids[:1]))


def test_language_on_held_out_texts(spark, data_root, docs):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train(table.where("doc_id % 4 <> 2"))
    held = language_id.identify(table.where("doc_id % 4 = 2"), model).join(table.select("doc_id", "lang"), "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    rows = by_id(language_id.identify(docs, model))
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (0, 1, 2, 4)) and rows[6]["lang_pred"] == "en"
    assert language_id.keep_identified(docs, model).columns == docs.columns
    nothing = language_id.train(table.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_unlabelled_corpus_keeps_texts_with_letters(spark, docs):
    import corpus_pipeline

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    lettered = [t for t in [*TEXTS, "repeated id", "no id here"] if regex.search(r"\p{L}", t or "")]
    assert kept.columns == unlabelled.columns and sorted(r["text"] for r in kept.collect()) == sorted(lettered)


def test_archive_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "u1", big), (2, "u\r\n2", big), (3, None, None), (4, "u4", ""), (5, "u5", "small"), (6, "u6", "small"), (7, "u7", big)]
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    field = web_archive.header_field
    records = web_archive.read_archive(spark, folder)
    rows = {r[0]: r[1:] for r in records.select("page_id", "payload", field("WARC-Type"), field("WARC-Refers-To"), field("WARC-Target-URI")).collect()}
    assert {i: bytes(r[0]) for i, r in rows.items()} == {i: (html or "").encode() for i, _, html in pages}
    assert {i: r[1] for i, r in rows.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response", 7: "response"}
    ids = {r[0]: r[1] for r in records.select("page_id", field("WARC-Record-ID")).collect()}
    assert rows[1][2] == rows[2][2] == ids[7] and rows[7][2] is None and rows[2][3] == "u%0D%0A2"
    for row in records.select("page_id", F.decode("header", "UTF-8").alias("h")).collect():
        first, *lines = row["h"].removesuffix("\r\n\r\n").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        revisit = fields["WARC-Type"] == "revisit"
        assert first == "WARC/1.1" and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert ("WARC-Profile" in fields) == revisit and int(fields["Content-Length"]) == (0 if revisit else len(rows[row["page_id"]][0]))
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_archive_of_repeated_rows_and_ids(spark, tmp_path):
    pages = [(1, "u", "twice"), (1, "u", "twice"), (5, "u", "A"), (5, "u", "B"), (7, "u", "A"), (None, "u", "B"), (None, "u", "C"), (None, "u", "C")]
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    records = web_archive.read_archive(spark, folder).withColumn("id", web_archive.header_field("WARC-Record-ID")).collect()
    assert len({r["id"] for r in records}) == len(pages)
    assert Counter((r["page_id"], bytes(r["payload"]).decode()) for r in records) == Counter((i, html) for i, _, html in pages)
    stored = spark.read.parquet(f"{folder}/payloads")
    assert stored.count() == 4
    damaged = str(tmp_path / "damaged")
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{damaged}/headers")
    stored.where("payload <> encode('A', 'UTF-8')").write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="missing payload"):
        web_archive.read_archive(spark, damaged).collect()


def test_language_model(spark, docs):
    train = docs.where("doc_id is not null and doc_id not in (3, 9)")
    model = maxent_lm.train(train, updates=5)
    split = lambda t: [*WORD.findall((t or "").translate(ASCII_LOWER)), ""]
    counts = Counter(w for i, t in enumerate(TEXTS) if i not in (3, 9) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    for i, r in by_id(maxent_lm.score(docs, model)).items():
        words = split(TEXTS[i])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r["score"] < 0
    probabilities = np.exp(maxent_lm.slot_log_prob(model.weights, np.arange(maxent_lm.CONTEXTS))[0]).sum(1)
    assert np.allclose(probabilities, 1)


@pytest.mark.parametrize("held", [0, 1 << 20])
def test_language_model_learns_every_word_pair(spark, monkeypatch, held):
    """Made-up words that share a slot: all but the last letters differ.  Scores equal a sum over all pairs."""
    monkeypatch.setattr(maxent_lm, "FREQUENT_PAIRS", held)
    monkeypatch.setattr(maxent_lm, "FREQUENT", 170 if held else 3)
    texts = [f"{a}{i:03}zz {b}{i:03}zz" for i in range(100) for a, b in [("left", "right")]] * 2
    asked = ["left007zz right007zz", "left007zz right008zz", "never seen", ""]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = maxent_lm.train(train, updates=3)
    got = {r["doc_id"]: r["score"] for r in maxent_lm.score(spark.createDataFrame(list(enumerate(asked)), train.schema), model).collect()}
    assert got[0] > got[1] + 0.5, "only the first pair stood side by side"

    ends = [["", *t.split(), ""] for t in texts]
    pairs = Counter(p for t in ends for p in itertools.pairwise(t))
    counts = Counter(w for t in ends for w in t[1:])
    for i, text in enumerate(asked):
        words, total = ["", "", *text.split(), ""], 0.0
        for skipped, last, word in zip(words, words[1:], words[2:]):
            slot = {w: maxent_lm.slot_of(w, model.slots) for w in (skipped, last, word)}
            context = np.array([slot[skipped] // maxent_lm.MEMBERS * maxent_lm.SLOTS + slot[last]])
            share = (counts[word] + 1) / (model.slot_mass[slot[word]] + 1)
            q = math.exp(maxent_lm.slot_log_prob(model.weights, context)[0][0, slot[word]]) * share
            total += math.log10((pairs[last, word] + maxent_lm.PRIOR * q) / (counts[last] + maxent_lm.PRIOR))
        assert got[i] == pytest.approx(total)


def test_rare_tokens_are_joined(spark, data_root, monkeypatch):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    whole = maxent_lm.score(table, maxent_lm.train(table, updates=1))
    monkeypatch.setattr(maxent_lm, "FREQUENT", 200)
    short = maxent_lm.score(table, maxent_lm.train(table, updates=1))
    both = whole.join(short.select("doc_id", F.col("n_known").alias("k"), F.col("base_score").alias("b")), "doc_id")
    assert both.where("n_known = k and n_known = n_tokens and abs(base_score - b) < 1e-6").count() == table.count()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_bpe_equals_published_encoder_and_round_trips(docs, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = by_id(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks))
    for i, r in rows.items():
        assert r["ids"] == encoder.encode_ordinary(TEXTS[i] or "") and bytes(r["decoded"]) == (TEXTS[i] or "").encode()


def test_merging_needs_memory_for_a_few_pieces_only(ranks, monkeypatch):
    table = byte_bpe.MergeTable.build(ranks)
    pieces = [f" made{i}up{i * 7919}".encode() for i in range(60_000)]
    tracemalloc.start()
    ids, ends = byte_bpe.merge_pieces(pieces, table)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40 * sum(map(len, pieces))
    monkeypatch.setattr(byte_bpe, "MERGED_BYTES", 1)
    alone, stops = byte_bpe.merge_pieces(pieces[:500], table)
    assert stops.tolist() == ends[:500].tolist() and alone.tolist() == ids[:ends[499]].tolist()


def test_lists_are_cut_by_their_items():
    batch = pa.RecordBatch.from_arrays([pa.array([[1, 2], None, [3], [4, 5, 6, 7], []], pa.list_(pa.int32()))], ["ids"])
    cut = [b.column(0).to_pylist() for b in list_slices([batch], 0, 3)]
    assert cut == [[[1, 2], None, [3]], [[4, 5, 6, 7]], [[]]]


def test_stretches_never_cut_a_piece():
    split, rng = regex.compile(byte_bpe.SPLIT_PATTERN).findall, np.random.default_rng(3)
    parts = [" ", " ", "\n", "\t", "\xa0", "\x1c", "\x85", "a", "É", "1", "²", "'s", "_", ".", "中"]
    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        assert [p for s in byte_bpe._stretches(text) for p in split(s)] == split(text)


def counts_of(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark, data_root, docs):
    table = docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text"))
    for r in quality_cascade.judge(table).collect():
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts_of(r["doc"]["text"])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]) and not (r["base_failed"] and r["kept"])
    assert quality_cascade.keep_good(docs).columns == docs.columns and quality_cascade.keep_good(docs.limit(0)).count() == 0


def test_rule_order_does_not_change_the_verdict(spark):
    rules = {"small": F.col("id") < 5, "even": F.col("id") % 2 == 0}
    verdict = lambda order: {r[0] for r in spark.range(20).where(quality_cascade.first_rejection(rules, order).isNull()).collect()}
    assert verdict(["small", "even"]) == verdict(["even", "small"]) == {5, 7, 9, 11, 13, 15, 17, 19}


def test_verdicts_equal_the_rules_by_hand(spark, data_root, docs):
    """Made-up texts that one rule each rejects, beside real ones."""
    prose = "The quick brown fox jumps over one lazy dog while seven cats look on from their wall. "
    odd = [prose, prose.upper(), prose + "# $ % & | < > * # $ %", "a b c d e f g h i j k l", "1234 5678 " + prose[:30] + " 99 88 77 66 55 44 3333 222222 1111", prose * 3, "x" * 400 + " a b c d e f g h i"]
    table = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    table = table.unionByName(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text"))

    def good(text):
        n, chars, marks, _, repeated = counts_of(text)
        letters, capitals = len(regex.findall(r"\p{L}", text or "")), len(regex.findall(r"\p{Lu}", text or ""))
        return not (n < 10 or repeated * 100 > n * 20 or marks * 10 > n or chars < n * 2 or chars > n * 15 or letters * 2 < chars or capitals * 2 > letters)

    expected = Counter(r for r in table.collect() if good(r["text"]))
    assert {r["doc_id"] for r in expected if (r["doc_id"] or 0) >= 1000} >= {1000}
    assert Counter(r["doc"] for r in quality_cascade.judge(table).where("kept").collect()) == expected
    assert Counter(quality_cascade.keep_good(table).collect()) == expected


def test_dear_rules_are_worth_less(spark):
    texts = spark.createDataFrame([(f"{i} some made-up words to read " * 60,) for i in range(300)], "text string")
    quick, dear = F.length("text") > 0, quality_cascade.repeated_words(quality_cascade.words(F.col("text"))) >= 0
    worth = quality_cascade.rule_worth(texts, {"dear": dear, "never": F.lit(False), "quick": quick})
    assert worth["quick"] > worth["dear"] > worth["never"] == 0


def groups_of(texts, n):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        size = min(n, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in texts}
    order = sorted(sets, key=lambda i: len(sets[i]))
    for at, a in enumerate(order):
        for b in order[at + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, data_root, docs, words):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select((F.col("doc_id") + 100).alias("doc_id"), "text")
    table = docs.where("doc_id <> 3").select("doc_id", "text").unionByName(table)
    group, sizes = groups_of({r["doc_id"]: r["text"] for r in table.collect()}, words)
    rows = near_duplicates.near_duplicate_groups(table, words).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == group and {r["doc_id"]: r["n_shingles"] for r in rows} == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_of_odd_rows(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count() and all(r["kept"] for r in rows if r["doc_id"] is None)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_targets_and_quotas(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 10)], "source string, size long")
    targets = {r["source"]: r["target"] for r in source_mixing.source_targets(sizes).collect()}
    assert targets == {"a": 200, "b": pytest.approx(1445), None: 20}
    dealt = source_mixing.deal_to_shards(np.array([70, 5, 0]), 8, np.random.default_rng(1))
    assert dealt.sum(0).tolist() == [70, 5, 0] and set(dealt.sum(1)) <= {9, 10}


def test_mix_meets_targets_and_repeats(spark, data_root, docs):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    mix = lambda: source_mixing.SourceMix(table, source_mixing.word_count(F.col("text")), shards=4)
    first = mix()
    taken = first.copies().groupBy("doc.source").agg(F.sum(source_mixing.word_count(F.col("doc.text")) * F.col("copies")).alias("n"), F.max("target").alias("t"), F.max("copies").alias("c"))
    assert all(abs(r["n"] - r["t"]) < 0.02 * r["t"] and r["c"] <= 2 for r in taken.collect())
    rows = [r["doc_id"] for r in first.mixed().collect()]
    assert sorted(rows) == sorted(r["doc_id"] for r in mix().mixed().collect())
    assert Counter(rows) == {r[0]: r[1] for r in first.copies().where("copies > 0").select("doc.doc_id", "copies").collect()}
    empty = source_mixing.SourceMix(table.limit(0), source_mixing.word_count(F.col("text")))
    assert empty.mixed().count() == empty.copies().count() == 0


def test_targets_of_many_sources_equal_repeated_sharing(spark):
    sizes = {f"host{i:03}": (i * 7919) % 1000 for i in range(300)}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    expected, left, still = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        unit = left / sum(weight[s] for s in still)
        above = {s for s in still if unit * weight[s] > 2 * sizes[s]}
        if not above:
            break
        expected |= {s: 2 * sizes[s] for s in above}
        left, still = left - sum(2 * sizes[s] for s in above), still - above
    expected |= {s: unit * weight[s] for s in still}
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    assert {r["source"]: r["target"] for r in source_mixing.source_targets(table).collect()} == pytest.approx(expected)


def test_mix_of_odd_rows(spark):
    """Made-up rows: null texts, sources and ids, repeats, a source without words, clashing names."""
    rows = [(i, f"word {i} " * (i % 5), "ab"[i % 2], 1, "x") for i in range(400)] * 2
    rows += [(900 + i, "some words", None, 1, "x") for i in range(50)] + [(None, "no id", "a", None, None), (990, None, "a", 1, "x"), (991, None, "empty", 1, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, block int, shards string")
    size = source_mixing.word_count(F.col("text"))
    mix = source_mixing.SourceMix(table, size, shards=7)
    copies = mix.copies().collect()
    assert Counter(r["doc"] for r in copies) == Counter(table.collect())
    taken, targets = Counter(), {}
    for r in copies:
        taken[r["doc"]["source"]] += len(WORD.findall(r["doc"]["text"] or "")) * r["copies"]
        targets[r["doc"]["source"]] = r["target"]
        assert r["copies"] <= 2
    assert targets["empty"] == 0 and all(abs(taken[s] - t) <= 16 for s, t in targets.items())
    assert Counter(mix.mixed().collect()) == Counter(r["doc"] for r in copies for _ in range(r["copies"]))
    # What is taken of a block is what the shards were dealt, and shards are of nearly equal size.
    dealt = Counter(s for r in mix.plan.collect() for s in r["shards"])
    assert max(dealt.values()) - min(dealt.values()) <= 1 and len(dealt) == 7


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 0
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    assert corpus_pipeline.keep_good_text(spark, good, folder).count() > 0.9 * good.count()
    ids = corpus_pipeline.run(spark, folder)
    assert ids.columns == ["doc_id", "ids"]
    assert sorted(ids.collect()) == sorted(corpus_pipeline.run(spark, folder).collect())
