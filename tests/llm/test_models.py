"""Quality vote, class-based language model, nearest neighbours and the pipeline."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm.class_model import (
    CLASSES,
    ENDINGS,
    class_pairs,
    class_transitions,
    exchange_classes,
    exchange_in_parallel,
    score_documents,
    text_blocks,
)
from riskloom.llm.quality import TERMS, QualityModel, document_quality, fit_quality, score_quality


def test_quality_of_documents_held_out(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = document_quality(spark, sf001).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    judged = [r.predicted == labels[r.doc_id] for r in got if r.held_out and r.doc_id in labels]
    assert len(judged) > 50 and sum(judged) >= 0.95 * len(judged)


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Fine words here."), (2, "%% %% %%"), (3, None), (4, ""), (1, "again " * 9000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (7, 1)], "doc_id long, quality int")
    scores = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert score_quality(docs, fit_quality(docs.limit(0), labels)).count() == 5


def test_quality_votes_take_little_memory():
    looks = np.random.default_rng(1).random((4000, TERMS), np.float32)
    model = QualityModel.fit(looks, np.arange(4000) % 2)
    tracemalloc.start()
    scores = model.scores(looks[:1024])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 1024 and peak < 20e6


def test_language_model_counts_and_gain(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("learn", F.col("doc_id") % 7 != 2)
    got = {r.doc_id: r for r in score_documents(docs).collect()}
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i % 7 != 2 for w in words)
    n, v = sum(counts.values()), len(counts)
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
    unseen = [r for i, r in got.items() if i % 7 == 2]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_language_model_of_odd_texts(spark):
    rows = [(1, "a b a b", True), (2, None, True), (3, "", None), (4, "new", False), (None, "a", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in score_documents(docs).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {1: 5, 2: 1, 3: 1, 4: 2}
    assert all(math.isfinite(r.score) and r.score < 0 for r in got.values())
    nothing = score_documents(docs.withColumn("learn", F.lit(False))).collect()
    assert {r.n_known for r in nothing} == {0}
    assert score_documents(docs.limit(0)).count() == 0


def test_exchange_finds_two_alternating_classes():
    counts = np.random.default_rng(3).integers(20, 90, (2, 4, 4))
    bigrams = np.zeros((9, 9))
    bigrams[:4, 4:8], bigrams[4:8, :4] = counts
    of = exchange_classes(bigrams, classes=3)
    assert len(set(of[:4])) == len(set(of[4:8])) == 1 and of[0] != of[4]


def test_parallel_exchange_mends_misplaced_words(spark):
    names = np.array([f"{side}{i}" for side in "pq" for i in range(6)])
    rng = np.random.default_rng(4)
    texts = [" ".join(names[rng.integers(0, 6, 40) + np.tile([0, 6], 20)]) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    blocks = text_blocks(docs).persist()
    hashes = pd.util.hash_array(names.astype(object), categorize=False).view(np.int64)
    order = np.argsort(hashes)
    side = (order >= 6).astype(int)
    of = np.concatenate([side, np.full(ENDINGS, 2), [CLASSES - 1]])
    counts = Counter()
    for i, text in enumerate(texts):
        path = [CLASSES - 1, *(int(w[0] == "q") for w in text.split()), CLASSES - 1]
        counts.update(zip(path, path[1:]) if i % 5 else [])
    pairs = class_pairs(class_transitions(blocks, hashes[order], of))
    assert {(a, b): pairs[a, b] for a, b in np.argwhere(pairs)} == counts
    wrong = of.copy()
    wrong[[2, 7]] = 1 - wrong[[2, 7]]
    assert exchange_in_parallel(blocks, hashes[order], wrong)[:12].tolist() == side.tolist()
    blocks.unpersist()


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "test")
        assert kept.schema.names == docs.schema.names and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert zlib.crc32(packed.first().ids) == packed.first().ids_crc32
