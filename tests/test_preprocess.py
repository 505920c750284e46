import math
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.operators import preprocess as pre
from riskloom.operators.stats import exact_medians
from riskloom.plans import modelling as M
from tests.oracle import assert_matches


def test_woe_values(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0), ("b", 0), ("b", 1), ("c", 1), ("c", 1)], "category string, label int")
    table = {r.category: r.woe for r in pre.woe_table(df, ["category"], "label").collect()}
    assert math.isclose(table["a"], math.log(5), rel_tol=1e-9)
    assert abs(table["b"]) < 1e-12
    assert math.isclose(table["c"], -math.log(5), rel_tol=1e-9)
    model = pre.WoeEncoder(inputCols=["category"], labelCol="label", unknownValue=-7.0).fit(df)
    unseen = spark.createDataFrame([("zzz",), (None,)], "category string")
    assert [r.woe_category for r in model.transform(unseen).collect()] == [-7.0, -7.0]


def test_woe_rejects_bad_targets(spark):
    one_class = spark.createDataFrame([("a", 1), ("b", 1)], "category string, label int")
    with pytest.raises(ValueError):
        pre.WoeEncoder(inputCols=["category"], labelCol="label").fit(one_class)
    with_null = spark.createDataFrame([("a", 1), ("b", 0), ("c", None)], "category string, label int")
    with pytest.raises(ValueError):
        pre.WoeEncoder(inputCols=["category"], labelCol="label").fit(with_null)


def test_preprocessor_values_and_persistence(spark):
    df = spark.createDataFrame(
        [(1.0, "a", 0), (2.0, "a", 0), (float("nan"), "b", 1), (4.0, "b", 1)],
        "numeric_feature double, category_feature string, label int",
    )
    pipe = pre.build_preprocessor(["numeric_feature"], ["category_feature"], "label")
    model = pipe.fit(df)
    rows = model.transform(df).select(vector_to_array("features").alias("v")).collect()
    got = [tuple(r.v) for r in rows]
    want = [(-1.147079, 1.609438), (-0.229416, 1.609438), (-0.229416, -1.609438), (1.605910, -1.609438)]
    for g, w in zip(got, want):
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(g, w))
    path = tempfile.mkdtemp(prefix="prep-") + "/model"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df).select(vector_to_array("features").alias("v")).collect()
    assert [tuple(r.v) for r in again] == got


def test_exact_median_even_count_and_constant_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "x double, k double")
    med = {r.feature: r.median for r in exact_medians(df, ["x", "k"]).collect()}
    assert med == {"x": 2.5, "k": 5.0}
    scaled = pre.StandardScaler(inputCols=["k"]).fit(df).transform(df)
    assert {r.k for r in scaled.collect()} == {0.0}


def test_median_matches_exact_median_on_many_values(spark):
    import random

    random.seed(3)
    vals = [random.choice([random.gauss(0, 1), 0.5, 1.0]) for _ in range(20001)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    got = exact_medians(df, ["x"]).first().median
    assert got == sorted(vals)[10000]


def test_fits_match_sql(spark, sf001):
    for name in ("impute_median", "standard_scale", "impute_most_frequent", "woe_fit", "rfm_metrics",
                 "rfm_scale", "modeling_dataset", "select_model_data"):
        assert_matches(getattr(M, name)(spark, sf001), getattr(M, name.upper() + "_SQL"), sf001)


def test_design_matrix_is_finite(spark, sf0001):
    out = M.preprocess_features(spark, sf0001)
    assert out.columns[0] == "CustomerId" and len(out.columns) == 24
    bad = out.select(
        sum((F.col(c).isNull() | F.isnan(c)).cast("int") for c in out.columns[1:]).alias("b")
    ).agg(F.sum("b")).first()[0]
    assert bad == 0


def test_approx_median_within_one_percent_rank(spark, sf001):
    exact = M.load_features(spark, sf001)
    approx = {r.feature: r.median for r in M.approx_median_impute(spark, sf001).collect()}
    for feature, m in approx.items():
        col = F.col(feature).cast("double")
        stats = exact.where(col.isNotNull() & ~F.isnan(col)).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(col < m).alias("lo"), F.count_if(col > m).alias("hi")
        ).first()
        assert stats.lo <= 0.51 * stats.n and stats.hi <= 0.51 * stats.n


def test_rfm_cluster_laws(spark, sf001):
    from riskloom.operators import rfm

    scaled = rfm.rfm_scale(rfm.rfm_metrics(M.load_features(spark, sf001)))
    clustered = rfm.rfm_cluster(scaled).toPandas()
    cols = list(rfm.SCALED)
    centres = clustered.groupby("rfm_cluster")[cols].mean()
    assert sorted(centres.index) == [0, 1, 2]
    pts = clustered[cols].to_numpy()
    c = centres.loc[[0, 1, 2]].to_numpy()
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d[range(len(pts)), clustered["rfm_cluster"].to_numpy()]
    assert (own <= d.min(axis=1) * (1 + 1e-6) + 1e-12).all()
    score = (clustered["recency_scaled"] - clustered["frequency_scaled"] - clustered["monetary_scaled"])
    means = score.groupby(clustered["rfm_cluster"]).mean()
    assert list(means.sort_values().index) == [0, 1, 2]
    labelled = rfm.proxy_risk_label(rfm.rfm_cluster(scaled)).toPandas()
    assert set(labelled.loc[labelled.is_high_risk == 1, "rfm_cluster"]) == {2}
