"""Seeded, exactly-sized stratified sampling: train/test split, k folds, class weights.

Membership is decided by a seeded hash of the key, ranked within each class with the
distributed ``rank_by_hash`` (no window over a whole class). Class quotas are computed
from the class counts, so the counts per class are exact and repeatable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.stats import rank_by_hash


def _shuffle_key(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key).cast("string"))


def test_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: ceil(share * n) shared by largest remainder (ties to the
    larger class, then the smaller label)."""
    n = sum(class_counts.values())
    total = math.ceil(test_share * n - 1e-9)
    exact = {c: total * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quota[c]), -class_counts[c], c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' / 'test' with exact per-class test counts."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_share)
    quota_map = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = rank_by_hash(df.withColumn("_h", _shuffle_key(key, seed)), label, "_h", key)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < quota_map[F.col(label)], F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..k-1; within each class fold sizes differ by at most one."""
    ranked = rank_by_hash(df.withColumn("_h", _shuffle_key(key, seed + 1)), label, "_h", key)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_h", "_rank")


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, rows, weight = n / (2 * rows)) for labels 0 and 1."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    n = df.count()
    return counts.select(
        F.col(label).cast("int").alias(label), "rows", (F.lit(float(n)) / (2.0 * F.col("rows"))).alias("weight")
    )


def with_balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced weight of each row's class (a two-row lookup)."""
    w = {r[label]: r["weight"] for r in balanced_class_weights(df, label).collect()}
    m = F.create_map(*[x for c, v in w.items() for x in (F.lit(c), F.lit(float(v)))])
    return df.withColumn(weight_col, m[F.col(label).cast("int")])
