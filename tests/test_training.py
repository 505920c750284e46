import math

import numpy as np
from riskloom.operators.rfm import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, PREDICTORS, select_model_data
from riskloom.operators.sampling import stratified_folds


def modelling_rows(spark, n=30):
    """Customers made up for the test: those at risk (every third) have larger numbers."""
    draw, rows = np.random.default_rng(5), []
    for i in range(n):
        risky = int(i % 3 == 0)
        nums = [float(x) for x in draw.normal(2.0 * risky, 1.0, len(NUMERIC_PREDICTORS))]
        cats = [str(x) for x in draw.choice(["low", "mid"] if risky else ["mid", "top"], 4)]
        rows.append((f"K{i:03d}", *nums, *cats, 9 * risky, 7, 120 + i, risky, risky))
    schema = (
        "CustomerId string, "
        + ", ".join(f"{c} double" for c in NUMERIC_PREDICTORS) + ", "
        + ", ".join(f"{c} string" for c in CATEGORICAL_PREDICTORS)
        + ", recency long, frequency long, monetary_value long, rfm_cluster long, is_high_risk long"
    )
    return spark.createDataFrame(rows, schema)


def test_leakage_guard_and_column_order(spark):
    data = select_model_data(modelling_rows(spark))
    assert data.columns == ["CustomerId", *PREDICTORS, "is_high_risk"]
    assert dict(data.dtypes)["is_high_risk"] == "int"
