"""Reasons for a linear model's scores: what each predictor adds to a customer's log-odds."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.rfm import KEY, PREDICTORS


def score_reasons(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row per customer and predictor: CustomerId, feature, contribution, reason_rank, log_odds.

    A linear model adds up coefficient times encoded value, so its log-odds split exactly. Each
    contribution is measured against the predictor's mean over all of ``rows``: those of a
    customer add up to its log-odds less the mean log-odds. Rank 1 raises the risk most; equal
    contributions are ranked by name. Everything happens within a customer's row.
    """
    *stages, classifier = model.stages
    encoded = PipelineModel(stages).transform(rows.select(KEY, *PREDICTORS))
    # The assembler lists the encoded columns in the order of the predictors.
    parts = {
        predictor: F.lit(float(weight)) * F.col(column)
        for predictor, column, weight in zip(PREDICTORS, stages[-1].getInputCols(), classifier.coefficients, strict=True)
    }
    means = encoded.agg(*[F.avg(part).alias(name) for name, part in parts.items()]).first()
    reasons = F.array(
        *[
            F.struct((F.lit(means[name] or 0.0) - part).alias("lowers"), F.lit(name).alias("feature"))
            for name, part in parts.items()
        ]
    )
    log_odds = sum(parts.values(), F.lit(float(classifier.intercept)))
    ranked = encoded.select(KEY, log_odds.alias("log_odds"), F.posexplode(F.sort_array(reasons)).alias("place", "reason"))
    return ranked.select(
        KEY,
        "reason.feature",
        (-F.col("reason.lowers")).alias("contribution"),
        (F.col("place") + 1).alias("reason_rank"),
        "log_odds",
    )
