"""Release comparison, long lexicons and sentiment models that the caller brings."""

import math
import time

import numpy as np
import regex
from pyspark.sql import functions as F

from riskloom.operators import reviews as rv
from riskloom.operators import sentiment_model as sm
from riskloom.plans import reviews as R


def _number(version):
    numbers = [int(n) for n in version.split(".")]
    while numbers and not numbers[-1]:
        numbers.pop()
    return numbers, version


def test_releases_are_ordered_by_their_numbers(spark):
    versions = ["4.0.10", "4.0.9", "4", "4.0", "4.0.0.1", "10.1", "9.99999999999999999999999", "09.2", "0", "0.0.1", "4.00"]
    got = spark.createDataFrame([(v,) for v in versions], "v string").orderBy(rv.release_order(F.col("v")), "v")
    assert [r.v for r in got.collect()] == sorted(versions, key=_number)


def test_complaints_of_a_release_against_the_one_before(spark):
    rows = [
        (1, "4.0.9", "negative", "A"), (1, "4.0.9", "negative", "B"), (1, "4.0.9", None, "A"), (1, "4.0.9", "positive", "A"),
        (1, "4.0.10", "negative", "A"), (1, "4.0.10", "neutral", "B"), (2, "4.0.10", "positive", "A"),
        (1, "beta", "negative", "A"), (1, None, "negative", "A"), (1, "4.0.11-b", "negative", "B"),
    ]
    reviews = spark.createDataFrame(rows, "bank_id long, app_version string, sentiment_label string, identified_theme string")
    got = sorted(tuple(r) for r in rv.release_impact(reviews, ["A", "B", "C"]).collect())
    assert got == [
        (1, "4.0.10", "A", 2, 1, 0.5, "4.0.9", 0.25), (1, "4.0.10", "B", 2, 0, 0.0, "4.0.9", -0.25),
        (1, "4.0.10", "C", 2, 0, 0.0, "4.0.9", 0.0), (1, "4.0.9", "A", 4, 1, 0.25, None, None),
        (1, "4.0.9", "B", 4, 1, 0.25, None, None), (1, "4.0.9", "C", 4, 0, 0.0, None, None),
        (2, "4.0.10", "A", 1, 0, 0.0, None, None), (2, "4.0.10", "B", 1, 0, 0.0, None, None), (2, "4.0.10", "C", 1, 0, 0.0, None, None),
    ]


def test_release_report_counts_each_review_once(spark, sf001):
    report = R.release_impact_report(spark, sf001).persist()
    themes = report.select("identified_theme").distinct().count()
    releases = report.select("bank_id", "app_version", "reviews").distinct()
    assert report.count() == themes * releases.count() and themes == 5
    raw = spark.read.parquet(f"{sf001}/app_reviews.parquet")
    versions = rv.clean_reviews(raw, keep=("app_version",)).join(spark.read.parquet(f"{sf001}/banks.parquet").select("bank_id"), "bank_id")
    dated = versions.where(F.trim("app_version").rlike(r"^\d+(\.\d+)*$"))
    assert releases.agg(F.sum("reviews")).first()[0] == dated.count()


def test_thousands_of_terms_give_the_same_themes(spark, sf001):
    reviews = R.cleaned(spark, sf001).select("review_id", "review_text").persist()
    entries = rv.lexicon_entries(spark.read.parquet(f"{sf001}/theme_lexicon.parquet"), "theme")
    unused = [(99, "unused", f"unusedterm{i} x", 2) for i in range(5000)]
    want = sorted(rv.match_themes(reviews, entries).collect())
    start = time.monotonic()
    assert sorted(rv.match_themes(reviews, entries + unused).collect()) == want
    assert time.monotonic() - start < 60


def test_any_model_scores_whole_texts_in_batches(spark, tmp_path):
    texts = ["good", "Bad bad", "", "good", "x" * 9000 + " good", "so so"]
    loads = str(tmp_path)

    def load():  # made-up model: the share of its own word decides
        import tempfile

        tempfile.mkstemp(dir=loads)

        def predict(batch):
            assert len(batch) <= 2
            good = np.array(["good" in text for text in batch])
            return {"model_label": np.where(good, "POSITIVE", "NEGATIVE").astype(object), "confidence": np.array([0.6 + min(len(t), 30) / 100 for t in batch])}

        return predict

    reviews = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "review_id string, review_text string").coalesce(1)
    got = {r.review_id: r for r in sm.score_with_model(reviews, load, batch_size=2).collect()}
    assert len(list(tmp_path.iterdir())) == 1  # loaded once for three batches
    assert got["4"].sentiment_label == "positive" and math.isclose(got["4"].sentiment_polarity, 0.9)
    assert got["0"][1:] == got["3"][1:] and got["0"].sentiment_label == "neutral" and got["0"].sentiment_polarity == 0


def test_keyword_model_weighs_praise_against_complaints(spark, odd_dir):
    lexicon = spark.read.parquet(f"{odd_dir}/theme_lexicon.parquet").collect()
    got = {r.review_id: r for r in R.review_scoring_own_model(spark, odd_dir).collect()}
    reviews = R.cleaned(spark, odd_dir).collect()
    assert len(got) == len(reviews)
    terms = {kind: {" ".join(regex.findall(r"[\p{L}\p{N}]+", r.term.lower())) for r in lexicon if r.kind == kind} for kind in ("driver", "theme")}
    for r in reviews:
        text = " " + " ".join(regex.findall(r"[\p{L}\p{N}]+", r.review_text.lower())) + " "
        good, bad = (sum(f" {term} " in text for term in terms[kind]) for kind in ("driver", "theme"))
        assert got[r.review_id].model_label == ("POSITIVE" if good >= bad else "NEGATIVE")
        assert math.isclose(got[r.review_id].sentiment_score, (0.5 + max(good, bad)) / (1 + good + bad))
