import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import validation as val
from riskloom.plans import transactions as T
from riskloom.sources.transactions import MissingColumnsError, conform_transactions
from tests.oracle import assert_matches

TX_SCHEMA = (
    "TransactionId string, CustomerId string, ProductId string, ProductCategory string, ChannelId string, "
    "ProviderId string, Amount double, Value double, TransactionStartTime string, PricingStrategy int"
)


def tx(spark, rows):
    return conform_transactions(spark.createDataFrame(rows, TX_SCHEMA))


def features_of(spark, rows):
    out = feat.customer_features(val.accepted_transactions(tx(spark, rows)))
    return {r.CustomerId: r.asDict() for r in out.collect()}


# Transactions made up for the test: a Saturday, Sunday and Monday of one customer, and a
# Tuesday and Saturday of another.
BASIC = [
    ("T1", "A", "P7", "tv", "web", "X", 80.0, 80.0, "2024-03-02T09:00:00Z", 4),
    ("T2", "A", "P8", "transport", "app", "Y", -20.0, 20.0, "2024-03-03T01:00:00Z", 2),
    ("T3", "A", "P7", "tv", "web", "X", -30.0, 30.0, "2024-03-04T10:00:00Z", 4),
    ("T4", "B", "P9", "ticket", "web", "Z", 10.0, 12.0, "2024-03-05T06:00:00Z", 1),
    ("T5", "B", "P3", "movies", "app", "Y", 30.0, 34.0, "2024-03-09T06:00:00Z", 2),
]


def test_basic_customer_features(spark):
    f = features_of(spark, BASIC)
    assert set(f) == {"A", "B"}
    a, b = f["A"], f["B"]
    assert (a["transaction_count"], a["debit_transaction_count"]) == (3, 2)
    assert (a["signed_total_amount"], a["total_transaction_value"], a["average_signed_amount"]) == (30, 130, 10)
    assert math.isclose(a["debit_ratio"], 2 / 3)
    assert math.isclose(a["std_signed_amount"], math.sqrt((70**2 + 30**2 + 40**2) / 2))
    assert (a["unique_products"], a["unique_channels"], a["active_days"]) == (2, 2, 3)
    assert math.isclose(a["average_transaction_hour"], (9 + 1 + 10) / 3)
    assert math.isclose(a["weekend_transaction_ratio"], 2 / 3)
    assert math.isclose(a["night_transaction_ratio"], 1 / 3)
    assert math.isclose(a["active_span_days"], 2 + 1 / 24)
    assert (a["dominant_product_category"], a["dominant_channel"], a["dominant_provider"],
            a["dominant_pricing_strategy"]) == ("tv", "web", "X", "4")
    assert math.isclose(b["std_signed_amount"], math.sqrt(200))
    assert (b["weekend_transaction_ratio"], b["active_span_days"]) == (0.5, 4)
    # All of B's modes are ties: the smallest value wins.
    assert (b["dominant_product_category"], b["dominant_channel"], b["dominant_provider"],
            b["dominant_pricing_strategy"]) == ("movies", "app", "Y", "1")



def test_feature_column_order_and_no_missing(spark):
    out = feat.customer_features(val.accepted_transactions(tx(spark, BASIC)))
    assert out.columns == ["CustomerId", *feat.FEATURE_COLUMNS]
    assert len(feat.FEATURE_COLUMNS) == 28
    nulls = out.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in out.columns]).first()
    assert sum(nulls) == 0


def test_edge_cases(spark):
    # Edge-case rows made up for the test.
    rows = [
        ("S1", "ONE", "P", "c", "ch", "pr", 10.0, 10.0, "2019-01-01T10:00:00Z", 1),
        ("N1", "NULLS", None, None, None, None, None, None, "2019-01-01T10:00:00Z", None),
        ("N2", "NULLS", None, None, None, None, float("nan"), None, "2019-01-02T10:00:00Z", None),
        ("M1", "MODE", "P", "c", "ch", "pr", 1.0, 1.0, "2019-01-01T10:00:00Z", 10),
        ("M2", "MODE", "P", "c", "ch", "pr", 1.0, 1.0, "2019-01-01T11:00:00Z", 2),
        ("X1", None, "P", "c", "ch", "pr", 1.0, 1.0, "2019-01-01T10:00:00Z", 1),
        ("O1", "OFFSET", "P", "c", "ch", "pr", 1.0, 1.0, "2019-01-01T01:00:00+03:00", 1),
        ("E1", "EDGE", "P", "c", "ch", "pr", 1.0, 1.0, "2019-01-07 05:59:59", 1),
        ("E2", "EDGE", "P", "c", "ch", "pr", 1.0, 1.0, "2019-01-07 06:00:00", 1),
    ]
    f = features_of(spark, rows)
    assert None not in f  # null customer dropped
    one = f["ONE"]
    assert (one["std_signed_amount"], one["std_transaction_value"], one["active_span_days"]) == (0, 0, 0)
    nulls = f["NULLS"]
    assert (nulls["signed_total_amount"], nulls["std_signed_amount"], nulls["debit_ratio"]) == (0, 0, 0)
    assert nulls["average_signed_amount"] is None and nulls["minimum_signed_amount"] is None
    assert nulls["dominant_product_category"] == "missing" and nulls["unique_products"] == 0
    assert f["MODE"]["dominant_pricing_strategy"] == "2"
    off = f["OFFSET"]
    assert off["first_transaction"].replace(tzinfo=None) == dt.datetime(2018, 12, 31, 22, 0)
    assert off["average_transaction_hour"] == 22 and off["night_transaction_ratio"] == 0
    assert f["EDGE"]["night_transaction_ratio"] == 0.5


def test_conflicting_ids_dropped_and_repeats_kept_once(spark):
    rows = [
        ("A", "C", "P", "c", "ch", "pr", 5.0, 5.0, "2019-01-01T10:00:00Z", 1),
        ("A", "C", "P", "c", "ch", "pr", 5.0, 5.0, "2019-01-01T10:00:00Z", 1),
        ("B", "C", "P", "c", "ch", "pr", 7.0, 7.0, "2019-01-01T10:00:00Z", 1),
        ("B", "C", "P", "c", "ch", "pr", 8.0, 8.0, "2019-01-01T10:00:00Z", 1),
        ("D", "C", "P", "c", "ch", "pr", 1.0, 1.0, "bad", 1),
    ]
    f = features_of(spark, rows)["C"]
    assert f["transaction_count"] == 1 and f["signed_total_amount"] == 5
    tagged = {(r.TransactionId, r.reason) for r in val.tag_rows(tx(spark, rows)).collect()}
    assert tagged == {("A", None), ("A", "repeat"), ("B", "conflicting_id"), ("D", "bad_timestamp")}
    dup = val.duplicate_id_check(tx(spark, rows)).first()
    assert (dup.total_rows, dup.distinct_ids, dup.duplicate_rows, dup.conflicting_ids, dup.passed) == (5, 3, 2, 1, False)


def test_missing_columns_fail_sorted(spark):
    df = spark.createDataFrame([("x",)], "TransactionId string")
    with pytest.raises(MissingColumnsError) as err:
        conform_transactions(df)
    assert err.value.missing == sorted(err.value.missing) and "Amount" in err.value.missing


def test_time_parsing_rules(spark):
    texts = ["2019-01-01T01:00:00+03:00", "2019-01-01 10:00:00", "2019-01-01T10:00:00.5Z", "2019-02-30T10:00:00Z",
             "2019-13-01 10:00:00", "2019-01-01T25:00:00", "", None, "31/12/2023 10:00", "2019-01-01"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "TransactionId string, TransactionStartTime string")
    got = {r.TransactionId: r.is_valid for r in val.parse_timestamps(df).collect()}
    assert [got[str(i)] for i in range(len(texts))] == [True, True, True] + [False] * 7


def test_customer_features_match_sql(spark, sf001):
    assert_matches(T.customer_features(spark, sf001), T.CUSTOMER_FEATURES_SQL, sf001)


def test_customer_features_on_odd_rows_match_sql(spark, odd_dir):
    assert_matches(T.customer_features(spark, odd_dir), T.CUSTOMER_FEATURES_SQL, odd_dir)


def test_feed_checks_match_sql(spark, sf001):
    for name in ("duplicate_id_check", "transaction_validation_report", "parse_timestamps_utc", "derive_time_parts"):
        assert_matches(getattr(T, name)(spark, sf001), getattr(T, name.upper() + "_SQL"), sf001)


def test_repartitioning_never_changes_features(spark, sf0001):
    base = T.load_transactions(spark, sf0001)
    a = feat.customer_features(val.accepted_transactions(base)).toPandas().sort_values("CustomerId")
    b = feat.customer_features(val.accepted_transactions(base.repartition(5, "Amount"))).toPandas()
    b = b.sort_values("CustomerId")
    import pandas as pd

    # Sums may differ in the last bits with the order of addition.
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True), rtol=1e-9)


def test_as_of_after_last_event_equals_features(spark, sf0001):
    acc = val.accepted_transactions(T.load_transactions(spark, sf0001))
    full = feat.customer_features(acc)
    late = feat.customer_features_as_of(acc, "2099-01-01T00:00:00Z").drop("as_of")
    a = full.toPandas().sort_values("CustomerId").reset_index(drop=True)
    b = late.toPandas().sort_values("CustomerId").reset_index(drop=True)
    import pandas as pd

    pd.testing.assert_frame_equal(a, b, rtol=1e-9)


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r.CustomerId: r for r in T.customer_distinct_counts(spark, sf001).collect()}
    approx = T.approx_customer_distinct_counts(spark, sf001).collect()
    for r in approx:
        e = exact[r.CustomerId]
        for c in feat.DISTINCT_COUNTS:
            if e[c] <= 1:
                assert r[c] == e[c]
            else:
                assert abs(r[c] - e[c]) <= 0.2 * e[c]
