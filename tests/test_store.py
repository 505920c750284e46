"""The review store that is kept between loads, and the history of its reviews."""

import os
from datetime import date, datetime, timedelta


from pyspark.sql import functions as F

from riskloom.operators import store
from riskloom.plans import store as S
from riskloom.streaming import reviews as srv

RAW = (
    "review_id string, bank_id long, review_text string, rating int, review_date string, thumbs_up long,"
    " source string, scraped_at timestamp"
)
RUNS = [datetime(2024, 9, 1) + timedelta(weeks=i) for i in range(5)]


def row(key, run, text="fine", rating=4, thumbs=0, bank=1):
    return (key, bank, text, rating, "2024-08-01", thumbs, "store", RUNS[run])


# Made-up reviews: each case is named by its key.
ROWS = [
    row("ties", 2, rating=5), row("ties", 2, rating=1), row("ties", 1, rating=5),
    row("only-ties", 1, rating=2), row("only-ties", 1, rating=3), row("only-ties", 1, rating=3, bank=2),
    row("back", 0, "a"), row("back", 1, "b"), row("back", 3, "a"), row("back", 4, " a "),
    row("bad-later", 0), row("bad-later", 4, rating=9), row("bad", 3, text=" 　"), row("new", 3), row("new", 4),
    row("same", 0), row("same", 3), row("votes", 3, "b", thumbs=2), row("votes", 3, "c", thumbs=1), row("votes", 0, "b"),
]


def stored(frame):
    return sorted(tuple(r) for r in frame.select(*store.STORE_COLUMNS).collect())


def test_rows_of_one_run_that_differ_never_lose_a_review(spark, tmp_path):
    raw = spark.createDataFrame(ROWS, RAW)
    got = {r[0]: r for r in stored(store.upsert_reviews(store.incoming_rows(raw)))}
    assert set(got) == {"ties", "only-ties", "back", "bad-later", "new", "same", "votes"}
    assert got["ties"][3] == 5 and got["ties"][6:] == (RUNS[1], RUNS[1])
    assert got["only-ties"][1] == 2 and got["only-ties"][3] == 3
    assert got["back"][2] == "a" and got["back"][7] == RUNS[3]
    assert got["votes"][2] == "b" and got["votes"][7] == RUNS[0]
    raw.repartition(3).write.parquet(str(tmp_path / "feed"))
    streamed = srv.review_upsert_stream(spark, str(tmp_path / "feed"), str(tmp_path / "state"), buckets=4, max_files_per_trigger=1)
    assert stored(streamed) == sorted(got.values())


def test_loads_in_any_order_give_the_same_store(spark, tmp_path):
    raw = spark.createDataFrame(ROWS, RAW)
    want = stored(store.upsert_reviews(store.incoming_rows(raw)))
    for number, order in enumerate([(0, 1, 2, 3, 4), (4, 2, 0, 3, 1), (1, 0, 4, 4, 3, 2, 0)]):
        table = store.review_table(str(tmp_path / f"store{number}"))
        for load, run in enumerate(order):
            store.merge_reviews(table, raw.where(F.col("scraped_at") == RUNS[run]), load)
        assert stored(table.current(spark)) == want
        store.merge_reviews(table, raw.where(F.col("scraped_at") == RUNS[order[-1]]), load)  # the last load, again
        assert stored(table.current(spark)) == want
    touched = spark.read.parquet(f"{table.path}/load=4").select("review_id").distinct().collect()
    assert {r.review_id for r in touched} == {"back", "same", "new", "votes"}  # no other review is written again


def test_incremental_load_reports_each_new_review(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    spark.createDataFrame(ROWS, RAW).write.parquet(str(tmp_path / "in" / "app_reviews.parquet"))

    def load():
        found = S.review_incremental_load(spark, str(tmp_path / "in"), "2024-09-20T00:00:00Z", str(tmp_path / "out"))
        return {r.review_id: (r.action, r.created_at, r.updated_at) for r in found.collect()}

    first = load()
    assert first == {
        "back": ("updated", RUNS[0], RUNS[3]), "bad-later": ("rejected", RUNS[0], RUNS[0]), "bad": ("rejected", None, None),
        "new": ("inserted", RUNS[3], RUNS[3]), "same": ("unchanged", RUNS[0], RUNS[0]), "votes": ("unchanged", RUNS[0], RUNS[0]),
    }
    assert load() == first  # now into the store of the first load


def test_incremental_load_equals_one_load_of_everything(spark, odd_dir, tmp_path):
    report = S.review_incremental_load(spark, odd_dir, out_dir=str(tmp_path)).persist()
    table = store.review_table(str(tmp_path / "reviews"))
    want = stored(S.review_upsert(spark, odd_dir))
    assert stored(table.current(spark)) == want
    assert report.count() == report.select("review_id").distinct().count() > 0
    assert {r.action for r in report.select("action").distinct().collect()} <= {"inserted", "updated", "unchanged", "rejected"}


def test_history_ends_with_the_store(spark, odd_dir):
    history = S.review_version_history(spark, odd_dir).persist()
    last = history.where("valid_to is null").withColumnRenamed("valid_from", "updated_at")
    first = history.where("version = 1").select("review_id", F.col("valid_from").alias("created_at"))
    assert stored(last.join(first, "review_id")) == stored(S.review_upsert(spark, odd_dir))


def test_history_of_changes(spark):
    raw = spark.createDataFrame(ROWS, RAW)
    found = store.version_history(store.review_versions(store.incoming_rows(raw))).where("review_id in ('back', 'ties')")
    got = sorted((r.review_id, r.version, r.review_text, r.valid_from, r.valid_to, r.rating_change) for r in found.collect())
    assert got == [
        ("back", 1, "a", RUNS[0], RUNS[1], None), ("back", 2, "b", RUNS[1], RUNS[3], 0), ("back", 3, "a", RUNS[3], None, 0),
        ("ties", 1, "fine", RUNS[1], None, None),
    ]
    assert found.schema["version"].dataType.simpleString() == "int" and found.first().review_date == date(2024, 8, 1)


def test_missing_app_ids_are_no_repeats(spark):
    day = datetime(2024, 1, 1)
    banks = spark.createDataFrame([(1, "a", None, day), (2, "b", None, day), (3, "b", "x", day)], "bank_id long, bank_name string, app_id string, created_at timestamp")
    found = {r.check_name: r.violations for r in store.integrity_checks(spark.createDataFrame(ROWS, RAW), banks).collect()}
    assert found["app_id_repeats"] == 0 and found["bank_name_repeats"] == 1
