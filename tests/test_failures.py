"""Jobs fail loudly, naming what is wrong, instead of producing partial output."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import rfm
from riskloom.operators import validation as val


def test_validation_report_counts_missing_columns(spark):
    raw = spark.createDataFrame([("T1", "C1")], "TransactionId string, CustomerId string")
    report = {r.check_name: (r.violations, r.failed) for r in val.validation_report(raw).collect()}
    assert report["missing_columns"] == (8, True)
    assert list(report) == ["missing_columns", "invalid_timestamps", "duplicate_ids", "null_customer_ids", "nan_amounts"]


def test_select_model_data_rejects_bad_inputs(spark):
    cols = list(rfm.PREDICTORS)
    row = [1.0] * len(rfm.NUMERIC_PREDICTORS) + ["a"] * len(rfm.CATEGORICAL_PREDICTORS)
    schema = "CustomerId string, " + ", ".join(
        f"{c} double" if c in rfm.NUMERIC_PREDICTORS else f"{c} string" for c in cols
    ) + ", is_high_risk int"
    ok = spark.createDataFrame([("A", *row, 0), ("B", *row, 1)], schema)
    assert rfm.select_model_data(ok).count() == 2
    with pytest.raises(ValueError, match="debit_ratio"):
        rfm.select_model_data(ok.drop("debit_ratio"))
    with pytest.raises(ValueError):
        rfm.select_model_data(ok.withColumn("is_high_risk", F.lit(1)))
    with pytest.raises(ValueError):
        rfm.select_model_data(ok.withColumn("is_high_risk", F.when(F.col("CustomerId") == "A", 2).otherwise(1)))
