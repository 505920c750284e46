"""Evaluation jobs over scored pairs.

The stand-in scored table pairs each cleaned review that the external model scored
with a binary label (1 for a rating of 1 or 2) and a score for that label (the
model's confidence in NEGATIVE). It is a real, table-sized scored set on which the
metric operators run exactly as on model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.operators import reviews as rv
from riskloom.plans.reviews import OUTPUTS, REVIEW_BASE_CTE, cleaned
from riskloom.session import table_path


def scored_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    latest = rv.latest_model_output(spark.read.parquet(table_path(table_dir, OUTPUTS)))
    pairs = cleaned(spark, table_dir).join(latest, "review_id")
    return pairs.select(
        "review_id",
        F.when(F.col("rating") <= 2, 1).otherwise(0).alias("label"),
        F.when(F.col("model_label") == "NEGATIVE", F.col("confidence")).otherwise(1 - F.col("confidence")).alias("score"),
    )


def threshold_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at score >= 0.5."""
    return metrics.threshold_metrics(scored_pairs(spark, table_dir), "label", "score", 0.5)


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact ROC AUC with half credit for ties."""
    return metrics.roc_auc(scored_pairs(spark, table_dir), "label", "score")


def approx_roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC AUC from a fixed-width score histogram."""
    return metrics.approx_roc_auc(scored_pairs(spark, table_dir), "label", "score")


_PAIRS_CTE = REVIEW_BASE_CTE + r"""
, latest_out AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id
          ORDER BY scored_at DESC, confidence DESC, (model_label = 'NEGATIVE') DESC) AS rn
        FROM review_model_outputs) WHERE rn = 1
), pairs AS (
  SELECT CASE WHEN c.rating <= 2 THEN 1 ELSE 0 END AS label,
         CASE WHEN o.model_label = 'NEGATIVE' THEN o.confidence ELSE 1 - o.confidence END AS score
  FROM cleaned c JOIN latest_out o USING (review_id)
)
"""

THRESHOLD_METRICS_SQL = _PAIRS_CTE + r"""
, c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
    count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
    count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
  FROM pairs
), m AS (
  SELECT n, tp, tn,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
  FROM c
)
SELECT n AS rows, 0.5 AS threshold, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
  p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1_score
FROM m
"""

ROC_AUC_SQL = _PAIRS_CTE + r"""
, s AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM pairs GROUP BY score
), c AS (
  SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS below
  FROM s
)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c
"""
