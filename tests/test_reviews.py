from pyspark.sql import functions as F

from riskloom.operators import reviews as rv
from riskloom.operators import store
from riskloom.plans import reviews as R
from riskloom.plans import store as S
from tests.oracle import assert_matches

LEXICON = "entry_id long, kind string, theme_rank int, theme string, term string"


def lexicon(spark):
    rows = [
        (1, "theme", 1, "Access", "login"), (2, "theme", 1, "Access", "reset password"),
        (3, "theme", 2, "Speed", "slow"), (4, "theme", 2, "Speed", "money was deducted"),
        (5, "theme", 3, "Support", "support"), (6, "driver", 1, "Ease", "easy"),
    ]
    return spark.createDataFrame(rows, LEXICON)


def themes_of(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "review_id string, review_text string")
    out = rv.assign_themes(df, lexicon(spark)).orderBy(F.col("review_id").cast("int")).collect()
    return [(r.identified_theme, r.theme_keywords, r.theme_score) for r in out]


def test_theme_matching_rules(spark):
    got = themes_of(spark, [
        "LOGIN fails", "my logins", "Slow and the money was deducted; login!",
        "slow support", "nothing here", None, "Reset  Password please and login",
    ])
    assert got[0] == ("Access", "login", 1)
    assert got[1] == (rv.DEFAULT_THEME, "", 0)  # 'login' does not match 'logins'
    assert got[2] == ("Speed", "money was deducted, slow", 4)  # the phrase outweighs
    assert got[3] == ("Speed", "slow", 1)  # equal scores: the smaller theme rank wins
    assert got[4] == (rv.DEFAULT_THEME, "", 0)
    assert got[5] == (rv.DEFAULT_THEME, "", 0)
    assert got[6] == ("Access", "login, reset password", 3)


def test_cleaning_keeps_latest_valid_version(spark):
    schema = ("review_id string, bank_id long, review_text string, rating int, review_date string, "
              "thumbs_up long, app_version string, source string, scraped_at timestamp")
    import datetime as dt

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)
    # Review texts below are made up for the test.
    rows = [
        ("a", 1, "  good   app ", 5, "2024-01-01 10:00:00", 1, None, "Google Play ", t0),
        ("a", 1, "bad now", 1, "2024-01-01T10:00:00Z", 0, None, "google_play", t1),
        ("b", 1, "fine", 4, "2024-01-02", 0, None, "google_play", t0),
        ("b", 1, "   ", 4, "2024-01-02", 0, None, "google_play", t1),  # latest is blank: dropped
        ("c", 99, "ok", 7, "2024-01-03", 0, None, "google_play", t0),
        ("d", 2, "ok", 3, "2024-02-30", 0, None, "google_play", t0),
    ]
    raw = spark.createDataFrame(rows, schema)
    got = {r.review_id: r for r in rv.clean_reviews(raw).collect()}
    assert set(got) == {"a"}
    assert got["a"].review_text == "bad now" and got["a"].rating == 1 and got["a"].source == "google_play"
    st = {r.review_id: r for r in store.upsert_reviews(store.incoming_rows(raw)).collect()}
    assert set(st) == {"a", "b"}
    assert st["a"].created_at == t0 and st["a"].updated_at == t1
    assert st["b"].review_text == "fine" and st["b"].updated_at == t0
    twice = store.upsert_reviews(store.incoming_rows(raw.unionByName(raw)))
    assert twice.exceptAll(store.upsert_reviews(store.incoming_rows(raw))).count() == 0


def test_review_jobs_match_sql(spark, sf001):
    for name in ("review_cleaning", "sentiment_label_polarity", "theme_assign", "review_sentiment_enrichment",
                 "sentiment_distribution", "sentiment_by_rating", "theme_distribution", "leading_issue",
                 "bank_comparison", "rating_distribution", "monthly_sentiment_trend", "theme_sentiment_crosstab",
                 "rating_sentiment_mismatch", "satisfaction_drivers", "pain_points", "tfidf_keywords",
                 "negative_review_keywords"):
        assert_matches(getattr(R, name)(spark, sf001), getattr(R, name.upper() + "_SQL"), sf001)


def test_review_jobs_on_odd_rows(spark, odd_dir):
    for name in ("review_cleaning", "sentiment_distribution", "theme_distribution", "pain_points"):
        assert_matches(getattr(R, name)(spark, odd_dir), getattr(R, name.upper() + "_SQL"), odd_dir)


def test_store_jobs_match_sql(spark, sf001):
    assert_matches(S.review_upsert(spark, sf001), S.REVIEW_UPSERT_SQL, sf001)
    assert_matches(S.review_integrity_checks(spark, sf001), S.REVIEW_INTEGRITY_CHECKS_SQL, sf001)
    assert_matches(S.review_store_rejects(spark, sf001), S.REVIEW_STORE_REJECTS_SQL, sf001)


def test_distribution_laws(spark, sf001):
    dist = R.sentiment_distribution(spark, sf001).collect()
    overall = [r for r in dist if r.bank_id is None][0]
    banks = [r for r in dist if r.bank_id is not None]
    assert sum(r.reviews for r in banks) == overall.reviews
    for r in dist:
        assert abs(r.positive_share + r.negative_share + r.neutral_share - 1) < 1e-9
    themes = R.theme_distribution(spark, sf001).groupBy("bank_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in themes)


def test_store_load_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "store")
    first = S.review_store_load(spark, sf0001, out)
    rows1 = first.collect()
    rejects1 = spark.read.parquet(out + "/rejects").collect()
    second = S.review_store_load(spark, sf0001, out)
    assert sorted(map(tuple, rows1)) == sorted(map(tuple, second.collect()))
    assert sorted(map(tuple, rejects1)) == sorted(map(tuple, spark.read.parquet(out + "/rejects").collect()))
    assert str(first.schema["sentiment_score"].dataType) == "DecimalType(7,6)"


def test_sentiment_classifier_quality(spark, sf001):
    scored = R.sentiment_score(spark, sf001)
    labels = R.sentiment(spark, sf001).select("review_id", "model_label")
    held = scored.where("in_holdout").join(labels, "review_id")
    acc = held.agg(F.avg((F.col("predicted_label") == F.col("model_label")).cast("double"))).first()[0]
    assert acc >= 0.75
    bounds = scored.agg(F.min("confidence"), F.max("confidence")).first()
    assert bounds[0] >= 0.5 and bounds[1] <= 1.0
    assert scored.count() == R.cleaned(spark, sf001).count()


def test_long_lexicon_gives_the_same_themes(spark, sf001):
    reviews = R.cleaned(spark, sf001).limit(400).select("review_id", "review_text")
    entries = rv.lexicon_entries(spark.read.parquet(f"{sf001}/theme_lexicon.parquet"), "theme")
    unused = [(99, "unused", f"unusedterm{i} x", 2) for i in range(300)]
    short, long = rv.match_themes(reviews, entries), rv.match_themes(reviews, entries + unused)
    assert sorted(short.collect()) == sorted(long.collect())
