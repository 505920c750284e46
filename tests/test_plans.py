"""Plan checks: the flagship stays JVM-side, prunes nothing it needs, and shuffles by
customer once."""

from riskloom.plans import reviews as R
from riskloom.plans import transactions as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_flagship_plan(spark, sf0001, capsys):
    text = plan_text(T.customer_features(spark, sf0001), capsys)
    assert not any(node in text for node in PYTHON_NODES)
    by_customer = [line for line in text.splitlines() if "hashpartitioning(CustomerId" in line]
    assert len(by_customer) == 1
    assert "Filter" in text


def test_report_plan_prunes_columns(spark, sf0001, capsys):
    text = plan_text(R.rating_distribution(spark, sf0001), capsys)
    assert not any(node in text for node in ("BatchEvalPython", "ArrowEvalPython"))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    # Ratings need neither sentiment nor themes: those inputs are pruned away, the
    # review scan skips unused columns and the bank scan reads two columns.
    assert len(scans) == 2
    assert any("review_id" in s and "app_version" not in s for s in scans)
    assert "ReadSchema: struct<bank_id:bigint,bank_name:string>" in scans
