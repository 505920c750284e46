import os

from pyspark.sql import functions as F

from riskloom.operators import reviews as rv
from riskloom.plans import reviews as R
from riskloom.plans import store as S
from riskloom.plans import transactions as T
from riskloom.streaming import reviews as srv


def split_into_files(spark, src, dest, parts, seed=1):
    """Write the table at ``src`` as ``parts`` Parquet files, rows dealt out in a
    shuffled order so that files mix early and late events."""
    import numpy as np
    import pyarrow.parquet as pq

    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    os.makedirs(dest, exist_ok=True)
    for p in range(parts):
        pq.write_table(table.take(order[p::parts]), os.path.join(dest, f"file{p:02d}.parquet"))
    return dest


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_review_streams_equal_batch(spark, sf001, tmp_path):
    src = split_into_files(spark, os.path.join(sf001, "app_reviews.parquet"), str(tmp_path / "reviews"), 3)
    store = srv.review_upsert_stream(spark, src, str(tmp_path / "store"), max_files_per_trigger=1, buckets=8)
    assert same_rows(store, S.review_upsert(spark, sf001).select(*store.columns))
    sentiment = rv.label_sentiment(spark.read.parquet(os.path.join(sf001, "review_model_outputs.parquet")))
    banks = spark.read.parquet(os.path.join(sf001, "banks.parquet"))
    trend = srv.monthly_sentiment_trend_stream(spark, src, sentiment, banks, str(tmp_path / "trend"),
                                               max_files_per_trigger=1, buckets=8)
    want = R.monthly_sentiment_trend(spark, sf001)
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    assert same_rows(trend.select(rounded), want.select(rounded))
