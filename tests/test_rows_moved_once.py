"""What the feature jobs shuffle and compute again."""

from riskloom.operators import features, validation
from riskloom.plans import transactions


def test_only_rows_with_repeated_ids_are_compared_whole(spark):
    rows = [("a", "1"), ("a", "1"), ("b", "1"), ("c", "1"), ("c", "2"), (None, "1"), (None, "1"), ("d", None)]
    tx = spark.createDataFrame(rows, "TransactionId string, CustomerId string").selectExpr(
        "*", "'2024-05-01T10:00:00Z' AS TransactionStartTime"
    )
    single, repeated = validation.split_by_repetition(tx)
    assert {r.TransactionId for r in single.collect()} == {"b", "d"} and repeated.count() == 6
    found = {(r.TransactionId, r.CustomerId): (r._copies, r.reason) for r in validation.classify(tx).collect()}
    assert found == {
        ("a", "1"): (2, None), ("b", "1"): (1, None), (None, "1"): (2, None), ("d", None): (1, "null_customer"),
        ("c", "1"): (1, "conflicting_id"), ("c", "2"): (1, "conflicting_id"),
    }


def test_rows_are_copied_for_several_times_after_the_shuffle(spark, sf0001):
    accepted = transactions.load_accepted(spark, sf0001)
    table = features.customer_features_at(accepted, ["2024-07-01T00:00:00Z", "2024-08-01T00:00:00Z"])
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")  # the plan is printed last step first


def test_few_repeated_ids_go_to_the_rows_of_a_large_feed(spark, tmp_path):
    feed = spark.range(50_000).selectExpr("md5(cast(greatest(id, 9) AS string)) AS TransactionId", "id AS other")
    feed.write.parquet(f"{tmp_path}/feed")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")  # far less than the feed's ids
    try:
        single, repeated = validation.split_by_repetition(spark.read.parquet(f"{tmp_path}/feed"))
        assert (single.count(), repeated.count()) == (49_990, 10)
        for part in (single, repeated):
            plan = part._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
