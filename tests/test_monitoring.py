"""Score reasons, drift of scoring records and the test on later months."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from riskloom.operators.rfm import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, PREDICTORS, select_model_data


def _psi(known, found, numeric):
    """The index of one column, by its definition."""
    known, found = ([v for v in values if v is not None and v == v] for values in (known, found))
    if numeric:
        known, found = sorted(round(v, 6) for v in known), [round(v, 6) for v in found]
        edges = sorted({next(v for v in known if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)} if known else [])
        known, found = ([sum(edge < v for edge in edges) for v in values] for values in (known, found))
        bins = set(range(len(edges) + 1))
    else:
        bins = {*known, *found}
    a, b = Counter(found), Counter(known)
    total = 0.0
    for one in bins:
        x, y = ((c[one] + 0.5) / (sum(c.values()) + 0.5 * len(bins)) for c in (a, b))
        total += (x - y) * math.log(x / y)
    return total


def test_features_and_labels_of_each_time_equal_those_from_its_events_alone(spark, sf0001):
    from riskloom.operators import features, rfm
    from riskloom.plans.transactions import load_accepted

    accepted = load_accepted(spark, sf0001).persist()
    times = ["2023-03-01T00:00:00Z", "2024-07-01T00:00:00Z", "2030-01-01T00:00:00Z"]
    found = rfm.rule_labels_at(features.customer_features_at(accepted, times)).persist()
    for time in times:
        alone = features.customer_features_as_of(accepted, time)
        label = rfm.rfm_scale(rfm.rfm_metrics(alone, time)).withColumnRenamed("rule_high_risk", "is_high_risk")
        want = alone.join(label.select("CustomerId", "is_high_risk"), "CustomerId")
        rounded = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in want.dtypes]
        got = found.where(F.col("as_of") == F.lit(time).cast("timestamp")).select(rounded)
        assert got.count() == want.count() > 0 and got.exceptAll(want.select(rounded)).count() == 0, time
