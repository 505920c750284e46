import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskloom.operators import sampling
from riskloom.operators.stats import rank_by_hash
from riskloom.plans import evaluation as E
from riskloom.plans import modelling as M
from tests.oracle import assert_matches

PAIRS = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.5), (1, 0.9)]


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_evaluation_jobs_match_sql(spark, sf001):
    assert_matches(E.threshold_metrics(spark, sf001), E.THRESHOLD_METRICS_SQL, sf001)
    assert_matches(E.roc_auc(spark, sf001), E.ROC_AUC_SQL, sf001)
    exact = E.roc_auc(spark, sf001).first()
    approx = E.approx_roc_auc(spark, sf001).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.roc_auc - exact.roc_auc) <= 0.02


def test_quotas_largest_remainder():
    assert sampling.test_quotas({0: 75, 1: 25}, 0.2) == {0: 15, 1: 5}
    q = sampling.test_quotas({0: 911, 1: 290}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 1201)


def test_split_and_folds(spark, sf001):
    split = M.stratified_split(spark, sf001)
    assert split.columns == ["CustomerId", "is_high_risk", "split"]
    counts = {(r.is_high_risk, r.split): r["count"] for r in split.groupBy("is_high_risk", "split").count().collect()}
    by_class = {c: counts.get((c, "train"), 0) + counts.get((c, "test"), 0) for c in (0, 1)}
    quotas = sampling.test_quotas(by_class, 0.2)
    assert {c: counts.get((c, "test"), 0) for c in (0, 1)} == quotas
    again = M.stratified_split(spark, sf001)
    assert split.exceptAll(again).count() == 0
    folds = M.stratified_kfold(spark, sf001)
    sizes = folds.groupBy("is_high_risk", "fold").count().collect()
    for c in (0, 1):
        s = [r["count"] for r in sizes if r.is_high_risk == c]
        assert len(s) == 5 and max(s) - min(s) <= 1
    assert folds.count() == sum(by_class.values()) - sum(quotas.values())
    w = {r.is_high_risk: r for r in M.balanced_class_weights(spark, sf001).collect()}
    n = sum(r.rows for r in w.values())
    assert math.isclose(sum(r.rows * r.weight for r in w.values()), n)


def test_ranks_have_no_gap_in_a_large_table(spark):
    rows = spark.range(0, 300_000, numPartitions=16).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"), "id", F.repeat(F.lit("x"), 20).alias("other")
    )
    ranked = rank_by_hash(rows, "g", "h", "id")
    assert ranked.columns == [*rows.columns, "_rank"]
    found = ranked.groupBy("g").agg(F.count("*"), F.count_distinct("_rank"), F.min("_rank"), F.max("_rank")).collect()
    assert [tuple(r)[1:] for r in found] == [(100_000, 100_000, 0, 99_999)] * 3
    first = ranked.where("_rank < 50 and g = 1").orderBy("_rank").select("id").collect()
    assert first == rows.where("g = 1").orderBy("h", "id").limit(50).select("id").collect()
