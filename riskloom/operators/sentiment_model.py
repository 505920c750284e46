"""A text sentiment classifier trained on the external model's labels.

Tokens (runs of letters or digits, lower-cased) and adjacent token pairs are hashed
into sparse term counts and fed to a multinomial naive Bayes model. Fitting is a
single distributed aggregation of per-class term counts, so it scales with the
corpus; the whole text is used. The fitted pipeline scores any review table, batch
or stream.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskloom.functions.text import TOKEN_PATTERN
from riskloom.operators.reviews import label_and_polarity, term_finder

HOLDOUT_SHARE = 0.2
_OUTPUT = StructType([StructField("model_label", StringType()), StructField("confidence", DoubleType())])


def text_pipeline(text_col: str = "review_text", label_col: str = "_label", num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[\p{L}\p{N}]+", gaps=False,
                       toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="_tokens", outputCol="_pairs"),
        HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=num_features),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=num_features),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf"),
        NaiveBayes(featuresCol="_tf", labelCol=label_col, modelType="multinomial", smoothing=1.0),
    ])


def holdout_flag(key: str, seed: int = 42, share: float = HOLDOUT_SHARE):
    """Seeded, repeatable ~``share`` of keys."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000)) < F.lit(int(share * 10_000))


def train_sentiment(labelled: DataFrame, text_col: str = "review_text") -> PipelineModel:
    """Fit on labelled rows (``model_label`` POSITIVE / NEGATIVE)."""
    data = labelled.withColumn("_label", (F.col("model_label") == "POSITIVE").cast("double"))
    return text_pipeline(text_col).fit(data)


def score_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """predicted_label and its probability as confidence (in [0.5, 1])."""
    text = reviews.columns
    safe = reviews.withColumn("_text", F.coalesce(F.col("review_text"), F.lit("")))
    scored = model.transform(safe.drop("review_text").withColumnRenamed("_text", "review_text"))
    scored = scored.withColumn("_p", vector_to_array("probability")[1])
    positive = F.col("_p") >= 0.5
    return scored.select(
        *text,
        F.when(positive, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")).alias("predicted_label"),
        F.greatest(F.col("_p"), 1 - F.col("_p")).alias("confidence"),
    )


# --- a model that the caller brings ---------------------------------------------------

BATCH = 256  # texts given to a caller's model at a time

# Loads a model: a function from a batch of texts to ``model_label`` (POSITIVE or NEGATIVE) and
# ``confidence`` (0.5 to 1) of each.
ModelLoader = Callable[[], Callable[[np.ndarray], dict[str, np.ndarray]]]


def score_with_model(reviews: DataFrame, load_model: ModelLoader, batch_size: int = BATCH) -> DataFrame:
    """Score the texts of ``reviews`` with any model. ``load_model`` runs once in each worker
    process; its result is given the whole texts in batches."""
    predict = predict_batch_udf(load_model, return_type=_OUTPUT, batch_size=batch_size)
    scored = reviews.select("review_id", predict("review_text").alias("output")).select("review_id", "output.*")
    label, polarity = label_and_polarity()
    return scored.select(
        "review_id",
        "model_label",
        F.col("confidence").alias("sentiment_score"),
        label.alias("sentiment_label"),
        polarity.alias("sentiment_polarity"),
    )


def keyword_model(praise: list[str], complaints: list[str]) -> ModelLoader:
    """A plain model to start with: it weighs the terms of praise in a text against those of
    complaint."""

    def load():
        good, bad = term_finder(praise), term_finder(complaints)

        def predict(texts: np.ndarray) -> dict[str, np.ndarray]:
            words = [regex.findall(TOKEN_PATTERN, text.lower()) for text in texts]
            g, b = (np.array([len(find(w)) for w in words]) for find in (good, bad))
            return {
                "model_label": np.where(g >= b, "POSITIVE", "NEGATIVE").astype(object),
                "confidence": (0.5 + np.maximum(g, b)) / (1 + g + b),
            }

        return predict

    return load
