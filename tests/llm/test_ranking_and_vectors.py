"""Whitening, learned quality and ranked search: compared with plain numpy and Python over small tables made up here."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.llm import passage_attention, queries, sliced_search, whitening


def vectors_table(spark, vectors):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], "clash") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5)


def test_whitened_vectors_match_plain_numpy(spark):
    draw = np.random.default_rng(1)
    plain = (draw.normal(size=(300, 12)) * np.linspace(1, 3, 12) @ draw.normal(size=(12, 12))).astype(np.float32)
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0] * 11, [1.0] * 3]
    rows = whitening.whiten(vectors_table(spark, [*plain, plain[0], *odd])).collect()
    counts = np.floor(1024 * np.array([*plain, plain[0]], np.float64)).astype(np.int64) + 100_000
    n, sums = len(counts), counts.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(counts.T, bias=True))
    assert len(rows) == n * 8 and {row.n for row in rows} == {n}
    for row in rows:
        e, v = values[-row.component], vectors[:, -row.component]
        expected = (counts[row.vec_id] - sums / n) @ v / np.sqrt(e)
        assert abs(abs(row.whitened) - abs(expected)) < 1e-7
        assert int(row.deviation) == int(((n * counts[row.vec_id] - sums) ** 2).sum())
        assert row.explained == pytest.approx(e / values.sum(), rel=1e-9) and row.identity_error < 1e-9


def test_whitening_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitening.whiten(vectors_table(spark, vectors)).count() == 0
    line = whitening.whiten(vectors_table(spark, [[1.0, 2.0], [2.0, 4.0], [5.0, 10.0]]))
    assert {row.component for row in line.collect()} == {1}


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.repeat([1.0, 2.0, 7.0], [10, 20, 10]), 1 + np.arange(40) * 1e-9, np.r_[np.zeros(20), np.arange(20)],
    np.r_[np.full(20, 5) + np.arange(20) * 1e-11, 10.0 ** np.arange(-10, 10)]])
def test_eigenvectors_are_exact_also_in_clusters(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(40, 40)))[0].astype(np.longdouble)
    matrix = (basis * values @ basis.T).astype(np.float64)
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigen(matrix)
    size = np.abs(values).max()
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size * 40
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    wide = matrix.astype(np.longdouble) @ vectors - vectors * found
    assert np.abs(wide).max() < 1e-15 * size


def test_exact_deviation_of_far_vectors(spark):
    far = [[2.0 ** 30, 0.0], [-2.0 ** 30, 1.0], [0.5, 7.0]]
    counts = [[floor(1024 * x) + 100_000 for x in vector] for vector in far]
    sums = [sum(column) for column in zip(*counts)]
    expected = {k: sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for k, row in enumerate(counts)}
    assert {row.vec_id: int(row.deviation) for row in whitening.whiten(vectors_table(spark, far)).collect()} == expected


def prose(draw, words):
    return " ".join("".join(draw.choices("abdeilmnorst", k=draw.randint(2, 8))) for _ in range(words)).capitalize() + "."


def test_quality_of_texts_that_are_bad_in_part(spark):
    draw = random.Random(2)
    rows = []
    for k in range(400):
        text = "\n".join(prose(draw, 15) for _ in range(draw.randint(5, 40)))
        bad = k % 2
        if bad:
            at = draw.randrange(len(text))
            text = text[:at] + " ".join(f"{prose(draw, 1)}$$$" for _ in range(60)) + text[at:]
        rows.append((k, text, 1 - bad, "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, label string")
    model = passage_attention.learn_quality(docs, docs.where("doc_id < 250"))
    scored = docs.where("doc_id >= 250").select("quality", passage_attention.quality_score(F.col("text"), model).alias("score"))
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("quality")).count() >= 145
    odd = spark.createDataFrame([(None,), ("",), ("x",), (" \n" * 50,), ("中文 ½ " * 3,), ("word " * 2_000_000,)], "text string")
    assert odd.select(passage_attention.quality_score(F.col("text"), model).alias("score")).where("score between 0 and 1").count() == 6
    assert passage_attention.learn_quality(docs, docs.where("quality = 1")) is None
    assert odd.select(passage_attention.quality_score(F.col("text"), None).alias("score")).distinct().collect() == [(0.5,)]


def test_long_texts_are_scored_in_turns_as_in_one():
    draw = random.Random(4)
    text = "\n".join(prose(draw, 12) for _ in range(400))
    model = passage_attention.train([np.concatenate(list(passage_attention.describe(t))) for t in (text, text.upper())], np.array([1.0, 0.0]))
    whole = model.score(text)
    before, passage_attention.DESCRIBED_AT_ONCE = passage_attention.DESCRIBED_AT_ONCE, 7
    try:
        # Only pairs of characters across two turns are not counted.
        assert model.score(text) == pytest.approx(whole, abs=1e-3)
    finally:
        passage_attention.DESCRIBED_AT_ONCE = before


def ranked(texts, items):
    """Scores by their definition, of (id, text) rows for (id, text) items."""
    found = [(doc, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))))
             for doc, text in texts]
    found = [(doc, terms) for doc, terms in found if terms]
    total, held = sum(sum(terms.values()) for _, terms in found), Counter(term for _, terms in found for term in terms)
    result = []
    for item, text in items:
        own = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = []
        for doc, terms in found:
            m = 10 + 90 * sum(terms.values()) * len(found) // total
            score = sum(floor(1000 * log((2 * len(found) + 2) / (2 * held[t] + 1))) * (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in own if t in terms)
            if score and doc is not None:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(result)


def test_search_finds_what_brute_force_finds(spark, monkeypatch):
    draw = random.Random(6)
    vocabulary = [f"w{k}" for k in range(400)] + ["École", "中文", "x2", "É"]
    text = lambda n: " ".join(vocabulary[int(draw.paretovariate(0.6)) % len(vocabulary)] + draw.choice(["", ",", "-", "_"]) for _ in range(n))
    texts = [(k, text(draw.choice([1, 5, 40, 300]))) for k in range(600)]
    texts += [(600 + k, texts[7][1]) for k in range(30)] + [(700, None), (701, ""), (702, "-- !"), (None, texts[7][1]), texts[9], (703, text(60_000))]
    items = [(k, text(draw.choice([1, 8, 50]))) for k in range(25)] + [(30, texts[7][1]), (31, None), (32, "?"), (33, "unseen"), (34, "W1 w1 É é"), (34, "w5")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("item", F.lit("clash")).repartition(4)
    queries_table = spark.createDataFrame(items, "item_id long, text string")
    for terms_at_once, sent_pairs in ((50_000, 500_000), (300, 0)):
        monkeypatch.setattr(sliced_search, "TERMS_AT_ONCE", terms_at_once)
        monkeypatch.setattr(sliced_search, "SENT_PAIRS", sent_pairs)
        found = sliced_search.search(sliced_search.build_index(docs), docs, queries_table)
        assert sorted(map(tuple, found.collect())) == ranked(texts, items)
    nothing = docs.limit(0)
    assert sliced_search.search(sliced_search.build_index(nothing), nothing, queries_table).count() == 0


def test_search_over_whole_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    items = spark.read.parquet(f"{medium}/benchmark.parquet")
    found = queries.benchmark_matches(spark, medium)
    expected = ranked([tuple(row) for row in docs.select("doc_id", "text").collect()], [tuple(row) for row in items.select("item_id", "text").collect()])
    assert sorted(map(tuple, found.collect())) == expected
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_digests_of_the_queries(spark, medium):
    scores = queries.document_quality_scores(spark, medium)
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    held_out = scores.where("held_out").join(labels, "doc_id")
    assert held_out.where("predicted = quality").count() >= 0.95 * held_out.count() > 0
    assert scores.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    assert queries.whitened_embeddings(spark, medium).select("vec_id", "component").distinct().count() == 8 * 500
