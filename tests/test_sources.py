"""Headed CSV with quotes, commas and line breaks inside values; times with stray ends."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from riskloom.functions.timeparse import parse_utc
from riskloom.sources.transactions import REQUIRED_COLUMNS, read_transactions


def test_csv_values_survive(spark, tmp_path):
    path = str(tmp_path / "feed.csv")
    with open(path, "w") as file:
        file.write(",".join(REQUIRED_COLUMNS) + "\n")
        file.write('T1,C1,P1,"say ""hi"", now",CH,PR,1.5,1.5,2024-01-01T00:00:00Z,2\n')
        file.write('T2,C1,P1,"two\nlines",CH,PR,-2,2,2024-01-01T00:00:00Z,4\n')
    got = {r.TransactionId: r.ProductCategory for r in read_transactions(spark, path, "csv").collect()}
    assert got == {"T1": 'say "hi", now', "T2": "two\nlines"}


def test_time_with_a_line_break_is_not_a_time(spark):
    times = spark.createDataFrame([("2024-01-01T00:00:00Z\n",), ("2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00",)], "t string")
    assert [r.ok for r in times.select(parse_utc(F.col("t")).isNotNull().alias("ok")).collect()] == [False, False, True]


def test_snapshot_is_a_day_later_across_a_clock_change():
    """In a process of its own, whose local zone puts the clock back on 2024-11-03."""
    code = """
from pyspark.sql import SparkSession
from riskloom.operators.rfm import rfm_metrics
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = [("A", "2024-11-03 04:30:00"), ("B", "2024-11-02 04:30:01")]
made = spark.createDataFrame(rows, "CustomerId string, at string").selectExpr(
    "CustomerId", "to_timestamp(at || 'Z') last_transaction", "1L transaction_count", "1D total_transaction_value")
print(sorted((r.CustomerId, r.recency) for r in rfm_metrics(made).collect()))
"""
    env = os.environ | {"TZ": "America/New_York"}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True)
    assert done.stdout.strip().endswith("[('A', 1), ('B', 1)]")
