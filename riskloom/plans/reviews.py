"""Review analytics jobs over the scraped reviews, model outputs, banks and lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import reviews as rv
from riskloom.session import materialize, table_path, work_dir

REVIEWS = "app_reviews"
OUTPUTS = "review_model_outputs"
BANKS = "banks"
LEXICON = "theme_lexicon"


def _read(spark, table_dir, name) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def cleaned(spark: SparkSession, table_dir: str) -> DataFrame:
    return rv.clean_reviews(_read(spark, table_dir, REVIEWS))


def sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    return rv.label_sentiment(_read(spark, table_dir, OUTPUTS))


def enriched(spark: SparkSession, table_dir: str) -> DataFrame:
    return rv.enrich(cleaned(spark, table_dir), sentiment(spark, table_dir), _read(spark, table_dir, LEXICON))


def base(spark: SparkSession, table_dir: str) -> DataFrame:
    """Enriched reviews of known banks: the rows every report counts."""
    return rv.known_banks(enriched(spark, table_dir), _read(spark, table_dir, BANKS))


def labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reviews of known banks with their sentiment, for reports that use no theme."""
    joined = cleaned(spark, table_dir).join(sentiment(spark, table_dir), "review_id", "left")
    return rv.known_banks(joined, _read(spark, table_dir, BANKS))


def shared_base(spark: SparkSession, table_dir: str) -> DataFrame:
    """The report base materialised once in the checkpoint folder, for reports that
    read it several times (per-bank totals, filtered subsets, keyword counts)."""
    return materialize(base(spark, table_dir), "review_base")


def review_cleaning(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current normalised row per review, written to the cleaned review table."""
    out = f"{(out_dir or work_dir(spark, 'review_cleaning')).rstrip('/')}/cleaned_reviews"
    cleaned(spark, table_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sentiment_label_polarity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Positive / negative / neutral (confidence below 0.70) and signed polarity."""
    return sentiment(spark, table_dir)


def theme_assign(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best-matching theme per cleaned review by weighted keyword match."""
    themed = rv.assign_themes(cleaned(spark, table_dir), _read(spark, table_dir, LEXICON))
    return themed.select("review_id", "identified_theme", "theme_keywords", "theme_score")


def review_sentiment_enrichment(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned reviews with sentiment and theme, written as the enriched table; the
    labelled coverage is written beside it."""
    out = (out_dir or work_dir(spark, "review_sentiment_enrichment")).rstrip("/")
    table = enriched(spark, table_dir).drop("_matched")
    table.write.mode("overwrite").parquet(f"{out}/enriched_reviews")
    result = spark.read.parquet(f"{out}/enriched_reviews")
    result.agg(
        F.count(F.lit(1)).alias("reviews"), F.count("sentiment_label").alias("labelled")
    ).withColumn("labelled_share", F.col("labelled") / F.col("reviews")).write.mode("overwrite").parquet(
        f"{out}/coverage"
    )
    return result


def sentiment_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Label counts and shares per bank plus an overall row, with labelled share."""
    return rv.sentiment_distribution(labelled(spark, table_dir))


def sentiment_by_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    """Label shares per bank and star rating."""
    return rv.sentiment_by_rating(labelled(spark, table_dir))


def theme_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reviews, share and mean polarity per theme, per bank and overall."""
    return rv.theme_distribution(base(spark, table_dir))


def _theme_ranks(spark, table_dir) -> DataFrame:
    entries = rv.lexicon_entries(_read(spark, table_dir, LEXICON), "theme")
    return rv.theme_rank_table(spark, entries)


def leading_issue(spark: SparkSession, table_dir: str) -> DataFrame:
    """The largest specific theme per bank with its share of all the bank's reviews."""
    return rv.leading_issue(shared_base(spark, table_dir), _theme_ranks(spark, table_dir))


def bank_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reviews, mean rating, positive / negative shares and mean polarity per bank."""
    return rv.bank_comparison(labelled(spark, table_dir))


def rating_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reviews per bank and star rating, pivoted to one row per bank."""
    return rv.rating_distribution(labelled(spark, table_dir))


def monthly_sentiment_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Review and label counts and mean polarity per bank and month."""
    return rv.monthly_sentiment_trend(labelled(spark, table_dir))


def theme_sentiment_crosstab(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reviews per bank, theme and sentiment (unlabelled included)."""
    return rv.theme_sentiment_crosstab(base(spark, table_dir))


def rating_sentiment_mismatch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Low-star reviews labelled positive and high-star reviews labelled negative."""
    return rv.rating_sentiment_mismatch(labelled(spark, table_dir))


def satisfaction_drivers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Praise categories of positive reviews per bank, ranked, with keywords."""
    return rv.satisfaction_drivers(shared_base(spark, table_dir), _read(spark, table_dir, LEXICON))


def pain_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Specific complaint themes of negative reviews per bank, ranked, with keywords."""
    return rv.pain_points(shared_base(spark, table_dir), _read(spark, table_dir, LEXICON))


def tfidf_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top ten TF-IDF terms per bank over all its reviews."""
    return rv.tfidf_top_terms(
        materialize(labelled(spark, table_dir).select("review_id", "bank_id", "review_text"), "review_base")
    )


def negative_review_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top ten TF-IDF terms per bank over its negative reviews (idf on those only)."""
    neg = labelled(spark, table_dir).where(F.col("sentiment_label") == "negative")
    neg = materialize(neg, "review_base")
    return rv.tfidf_top_terms(neg.select("review_id", "bank_id", "review_text"))


# --- results stated in SQL (DuckDB dialect) ---------------------------------------

# Current row per review, normalised and filtered; latest model score per review with
# its three-way label; the best theme per review; the report base of known banks.
REVIEW_BASE_CTE = r"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
      ORDER BY scraped_at DESC, thumbs_up DESC, review_text DESC NULLS LAST,
               bank_id DESC, rating DESC, review_date DESC, app_version DESC, source DESC) AS rn
    FROM app_reviews) WHERE rn = 1
), norm AS (
  SELECT review_id, CAST(bank_id AS BIGINT) AS bank_id,
    trim(regexp_replace(review_text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS review_text,
    CAST(rating AS INTEGER) AS rating,
    CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}Z?)?')
          AND try_strptime(substr(review_date, 1, 10) || ' ' ||
                CASE WHEN length(review_date) > 10 THEN substr(review_date, 12, 8) ELSE '00:00:00' END,
                '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(review_date, 1, 10) AS DATE) END AS review_date,
    replace(lower(trim(source)), ' ', '_') AS source,
    scraped_at
  FROM latest
), cleaned AS (
  SELECT * FROM norm
  WHERE review_text IS NOT NULL AND review_text <> '' AND rating BETWEEN 1 AND 5
    AND review_date IS NOT NULL
), sent AS (
  SELECT review_id,
    CASE WHEN confidence < 0.70 THEN 'neutral' WHEN model_label = 'POSITIVE' THEN 'positive'
         WHEN model_label = 'NEGATIVE' THEN 'negative' END AS sentiment_label,
    confidence AS sentiment_score,
    CASE WHEN confidence < 0.70 THEN 0.0 WHEN model_label = 'POSITIVE' THEN confidence
         WHEN model_label = 'NEGATIVE' THEN -confidence END AS sentiment_polarity,
    model_label
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id
          ORDER BY scored_at DESC, confidence DESC, (model_label = 'NEGATIVE') DESC) AS rn
        FROM review_model_outputs) WHERE rn = 1
), lex AS (
  SELECT DISTINCT kind, theme_rank, theme,
    array_to_string(regexp_extract_all(lower(term), '[\p{L}\p{N}]+'), ' ') AS words
  FROM theme_lexicon
), padded AS (
  SELECT review_id, ' ' || array_to_string(regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+'), ' ') || ' ' AS p
  FROM cleaned
), hits AS (
  SELECT p.review_id, l.kind, l.theme, l.theme_rank, l.words,
         length(l.words) - length(replace(l.words, ' ', '')) + 1 AS n_words
  FROM padded p JOIN lex l ON contains(p.p, ' ' || l.words || ' ')
), theme_scores AS (
  SELECT review_id, kind, theme, theme_rank, CAST(sum(n_words) AS BIGINT) AS score,
         string_agg(words, ', ' ORDER BY words) AS keywords
  FROM hits GROUP BY ALL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, kind
                 ORDER BY score DESC, theme_rank, theme) AS rn FROM theme_scores) WHERE rn = 1
), themed AS (
  SELECT c.review_id, coalesce(b.theme, 'User Experience & General Satisfaction') AS identified_theme,
         coalesce(b.keywords, '') AS theme_keywords, coalesce(b.score, 0) AS theme_score
  FROM cleaned c LEFT JOIN best b ON b.review_id = c.review_id AND b.kind = 'theme'
), enriched AS (
  SELECT c.*, s.sentiment_label, s.sentiment_score, s.sentiment_polarity, s.model_label,
         t.identified_theme, t.theme_keywords
  FROM cleaned c LEFT JOIN sent s USING (review_id) JOIN themed t USING (review_id)
), base AS (
  SELECT e.*, b.bank_name FROM enriched e JOIN banks b ON b.bank_id = e.bank_id
)
"""

REVIEW_CLEANING_SQL = REVIEW_BASE_CTE + "SELECT * FROM cleaned"
SENTIMENT_LABEL_POLARITY_SQL = REVIEW_BASE_CTE + "SELECT * FROM sent"
THEME_ASSIGN_SQL = REVIEW_BASE_CTE + "SELECT * FROM themed"
REVIEW_SENTIMENT_ENRICHMENT_SQL = REVIEW_BASE_CTE + "SELECT * FROM enriched"

SENTIMENT_DISTRIBUTION_SQL = REVIEW_BASE_CTE + r"""
, g AS (
  SELECT bank_id, bank_name, count(*) AS reviews, count(sentiment_label) AS labelled,
    count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
    count(*) FILTER (WHERE sentiment_label = 'negative') AS negative,
    count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral
  FROM base GROUP BY GROUPING SETS ((bank_id, bank_name), ())
)
SELECT bank_id, bank_name, reviews, labelled,
  CASE WHEN reviews > 0 THEN labelled / reviews END AS labelled_share,
  positive, negative, neutral,
  CASE WHEN labelled > 0 THEN positive / labelled END AS positive_share,
  CASE WHEN labelled > 0 THEN negative / labelled END AS negative_share,
  CASE WHEN labelled > 0 THEN neutral / labelled END AS neutral_share
FROM g
"""

SENTIMENT_BY_RATING_SQL = REVIEW_BASE_CTE + r"""
SELECT bank_id, rating, count(*) AS reviews, count(sentiment_label) AS labelled,
  CASE WHEN count(sentiment_label) > 0 THEN count(*) FILTER (WHERE sentiment_label = 'positive') / count(sentiment_label) END AS positive_share,
  CASE WHEN count(sentiment_label) > 0 THEN count(*) FILTER (WHERE sentiment_label = 'negative') / count(sentiment_label) END AS negative_share,
  CASE WHEN count(sentiment_label) > 0 THEN count(*) FILTER (WHERE sentiment_label = 'neutral') / count(sentiment_label) END AS neutral_share
FROM base GROUP BY bank_id, rating
"""

THEME_DISTRIBUTION_SQL = REVIEW_BASE_CTE + r"""
, per_bank AS (
  SELECT bank_id, identified_theme, count(*) AS reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY bank_id) AS share, avg(sentiment_polarity) AS mean_polarity
  FROM base GROUP BY bank_id, identified_theme
), overall AS (
  SELECT NULL::BIGINT AS bank_id, identified_theme, count(*) AS reviews,
    count(*) / sum(count(*)) OVER () AS share, avg(sentiment_polarity) AS mean_polarity
  FROM base GROUP BY identified_theme
)
SELECT * FROM per_bank UNION ALL SELECT * FROM overall
"""

LEADING_ISSUE_SQL = REVIEW_BASE_CTE + r"""
, ranks AS (SELECT DISTINCT theme, theme_rank FROM lex WHERE kind = 'theme')
, per AS (
  SELECT bank_id, bank_name, identified_theme, count(*) AS reviews, avg(sentiment_polarity) AS mean_polarity,
         sum(count(*)) OVER (PARTITION BY bank_id) AS total
  FROM base GROUP BY bank_id, bank_name, identified_theme
)
SELECT bank_id, bank_name, identified_theme, reviews, reviews / total AS share, mean_polarity FROM (
  SELECT per.*, row_number() OVER (PARTITION BY bank_id ORDER BY reviews DESC, r.theme_rank, identified_theme) AS rn
  FROM per LEFT JOIN ranks r ON r.theme = per.identified_theme
  WHERE identified_theme <> 'User Experience & General Satisfaction') WHERE rn = 1
"""

BANK_COMPARISON_SQL = REVIEW_BASE_CTE + r"""
SELECT bank_id, bank_name, count(*) AS reviews, avg(rating) AS average_rating,
  CASE WHEN count(sentiment_label) > 0 THEN count(*) FILTER (WHERE sentiment_label = 'positive') / count(sentiment_label) END AS positive_share,
  CASE WHEN count(sentiment_label) > 0 THEN count(*) FILTER (WHERE sentiment_label = 'negative') / count(sentiment_label) END AS negative_share,
  avg(sentiment_polarity) AS mean_polarity
FROM base GROUP BY bank_id, bank_name
"""

RATING_DISTRIBUTION_SQL = REVIEW_BASE_CTE + r"""
SELECT bank_id, bank_name,
  count(*) FILTER (WHERE rating = 1) AS rating_1, count(*) FILTER (WHERE rating = 2) AS rating_2,
  count(*) FILTER (WHERE rating = 3) AS rating_3, count(*) FILTER (WHERE rating = 4) AS rating_4,
  count(*) FILTER (WHERE rating = 5) AS rating_5, count(*) AS total
FROM base GROUP BY bank_id, bank_name
"""

MONTHLY_SENTIMENT_TREND_SQL = REVIEW_BASE_CTE + r"""
SELECT bank_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
  count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
  count(*) FILTER (WHERE sentiment_label = 'negative') AS negative,
  count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
  avg(sentiment_polarity) AS mean_polarity
FROM base GROUP BY ALL
"""

THEME_SENTIMENT_CROSSTAB_SQL = REVIEW_BASE_CTE + r"""
SELECT bank_id, identified_theme, coalesce(sentiment_label, 'unlabelled') AS sentiment, count(*) AS reviews,
  count(*) / sum(count(*)) OVER (PARTITION BY bank_id, identified_theme) AS share
FROM base GROUP BY bank_id, identified_theme, coalesce(sentiment_label, 'unlabelled')
"""

RATING_SENTIMENT_MISMATCH_SQL = REVIEW_BASE_CTE + r"""
SELECT review_id, bank_id, rating, sentiment_label, sentiment_score, review_text FROM base
WHERE (rating IN (1, 2) AND sentiment_label = 'positive') OR (rating IN (4, 5) AND sentiment_label = 'negative')
"""

_KEYWORDS_TAIL = r"""
, kw_counts AS (
  SELECT bank_id, grp, term, count(*) AS n FROM (
    SELECT bank_id, grp, unnest(string_split(kws, ', ')) AS term FROM sel WHERE kws <> '') GROUP BY ALL
), kw AS (
  SELECT bank_id, grp, list(term ORDER BY n DESC, term) AS all_terms FROM kw_counts GROUP BY ALL
)
"""

SATISFACTION_DRIVERS_SQL = REVIEW_BASE_CTE + r"""
, drv AS (
  SELECT b.bank_id, d.theme AS grp, d.theme_rank, d.keywords AS kws
  FROM base b JOIN best d ON d.review_id = b.review_id AND d.kind = 'driver'
  WHERE b.sentiment_label = 'positive'
), sel AS (SELECT * FROM drv)
""" + _KEYWORDS_TAIL + r"""
, per AS (
  SELECT bank_id, grp, min(theme_rank) AS theme_rank, count(*) AS reviews FROM drv GROUP BY bank_id, grp
), pos AS (SELECT bank_id, count(*) AS n FROM base WHERE sentiment_label = 'positive' GROUP BY bank_id)
SELECT per.bank_id, per.grp AS driver,
  CAST(row_number() OVER (PARTITION BY per.bank_id ORDER BY reviews DESC, theme_rank, per.grp) AS INTEGER) AS rank,
  reviews, reviews / pos.n AS share, kw.all_terms[1:5] AS keywords
FROM per JOIN pos USING (bank_id) LEFT JOIN kw ON kw.bank_id = per.bank_id AND kw.grp = per.grp
"""

PAIN_POINTS_SQL = REVIEW_BASE_CTE + r"""
, ranks AS (SELECT DISTINCT theme, theme_rank FROM lex WHERE kind = 'theme')
, sel AS (
  SELECT bank_id, identified_theme AS grp, theme_keywords AS kws, sentiment_polarity FROM base
  WHERE sentiment_label = 'negative' AND identified_theme <> 'User Experience & General Satisfaction'
)
""" + _KEYWORDS_TAIL + r"""
, per AS (
  SELECT bank_id, grp, count(*) AS reviews, avg(sentiment_polarity) AS mean_polarity FROM sel GROUP BY ALL
), neg AS (SELECT bank_id, count(*) AS n FROM base WHERE sentiment_label = 'negative' GROUP BY bank_id)
SELECT per.bank_id, per.grp AS identified_theme,
  CAST(row_number() OVER (PARTITION BY per.bank_id ORDER BY reviews DESC, r.theme_rank, per.grp) AS INTEGER) AS rank,
  reviews, reviews / neg.n AS share, mean_polarity, kw.all_terms[1:5] AS keywords
FROM per JOIN neg USING (bank_id) LEFT JOIN ranks r ON r.theme = per.grp
LEFT JOIN kw ON kw.bank_id = per.bank_id AND kw.grp = per.grp
"""

_TFIDF_TAIL = r"""
, toks AS (
  SELECT review_id, bank_id, regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+') AS t FROM corpus
), terms AS (
  SELECT review_id, bank_id, unnest(t) AS term FROM toks
  UNION ALL
  SELECT review_id, bank_id, t[i] || ' ' || t[i + 1] AS term
  FROM (SELECT review_id, bank_id, t, unnest(range(1, len(t))) AS i FROM toks)
), tf AS (
  SELECT review_id, bank_id, term, count(*) AS tf FROM terms GROUP BY ALL
), idf AS (
  SELECT term, ln((1 + (SELECT count(*) FROM corpus)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY term
), w AS (
  SELECT tf.review_id, tf.bank_id, tf.term, tf.tf * idf.idf AS w FROM tf JOIN idf USING (term)
), normed AS (
  SELECT review_id, bank_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS w FROM w
), docs AS (SELECT bank_id, count(*) AS n FROM corpus GROUP BY bank_id)
, scores AS (
  SELECT normed.bank_id, term, sum(w) / docs.n AS score FROM normed JOIN docs USING (bank_id)
  GROUP BY normed.bank_id, term, docs.n
)
SELECT bank_id, CAST(rn AS INTEGER) AS rank, term, score FROM (
  SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY round(score, 12) DESC, term) AS rn FROM scores)
WHERE rn <= 10
"""

TFIDF_KEYWORDS_SQL = REVIEW_BASE_CTE + ", corpus AS (SELECT review_id, bank_id, review_text FROM base)" + _TFIDF_TAIL
NEGATIVE_REVIEW_KEYWORDS_SQL = (
    REVIEW_BASE_CTE
    + ", corpus AS (SELECT review_id, bank_id, review_text FROM base WHERE sentiment_label = 'negative')"
    + _TFIDF_TAIL
)


def sentiment_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text classifier trained on the external labels of 80% of labelled reviews,
    scoring every cleaned review; in_holdout marks the 20% kept out of training."""
    from riskloom.operators import sentiment_model as sm

    reviews = cleaned(spark, table_dir).select("review_id", "review_text")
    labels = sentiment(spark, table_dir).select("review_id", "model_label")
    data = reviews.join(labels, "review_id", "left").withColumn(
        "in_holdout", F.col("model_label").isNotNull() & sm.holdout_flag("review_id")
    )
    model = sm.train_sentiment(data.where(F.col("model_label").isNotNull() & ~F.col("in_holdout")))
    scored = sm.score_sentiment(model, data)
    return scored.select("review_id", "predicted_label", "confidence", "in_holdout")


def review_scoring_own_model(spark: SparkSession, table_dir: str, load_model=None) -> DataFrame:
    """Score every cleaned review with the model that ``load_model`` loads; by default with one
    that weighs the lexicon's terms of praise against those of complaint."""
    from riskloom.operators import sentiment_model as sm

    if load_model is None:
        lexicon = _read(spark, table_dir, LEXICON)
        praise, complaints = ([term for *_, term, _ in rv.lexicon_entries(lexicon, kind)] for kind in ("driver", "theme"))
        load_model = sm.keyword_model(praise, complaints)
    return sm.score_with_model(cleaned(spark, table_dir), load_model)


def release_impact_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which complaint themes grew or shrank with each app release of a bank."""
    raw = _read(spark, table_dir, REVIEWS).withColumn("app_version", F.trim("app_version"))
    lexicon = _read(spark, table_dir, LEXICON)
    reviews = rv.enrich(rv.clean_reviews(raw, keep=("app_version",)), sentiment(spark, table_dir), lexicon)
    themes = sorted({theme for _, theme, *_ in rv.lexicon_entries(lexicon, "theme")} | {rv.DEFAULT_THEME})
    return rv.release_impact(rv.known_banks(reviews, _read(spark, table_dir, BANKS)), themes)


def review_insight_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report set (comparison, drivers, pain points, keywords, chart tables)
    to one folder per report; returns the index: report name, rows and location."""
    out = (out_dir or work_dir(spark, "review_insight_report")).rstrip("/")
    base_path = f"{out}/_base"
    # The enriched, bank-joined base feeds every report: write it once.
    base(spark, table_dir).write.mode("overwrite").parquet(base_path)
    b = spark.read.parquet(base_path)
    lexicon = _read(spark, table_dir, LEXICON)
    reports = {
        "bank_comparison": rv.bank_comparison(b),
        "sentiment_distribution": rv.sentiment_distribution(b),
        "sentiment_by_rating": rv.sentiment_by_rating(b),
        "theme_distribution": rv.theme_distribution(b),
        "leading_issue": rv.leading_issue(b, _theme_ranks(spark, table_dir)),
        "satisfaction_drivers": rv.satisfaction_drivers(b, lexicon),
        "pain_points": rv.pain_points(b, lexicon),
        "tfidf_keywords": rv.tfidf_top_terms(b.select("review_id", "bank_id", "review_text")),
        "negative_review_keywords": rv.tfidf_top_terms(
            b.where(F.col("sentiment_label") == "negative").select("review_id", "bank_id", "review_text")
        ),
        "rating_distribution": rv.rating_distribution(b),
        "monthly_sentiment_trend": rv.monthly_sentiment_trend(b),
        "theme_sentiment_crosstab": rv.theme_sentiment_crosstab(b),
        "rating_sentiment_mismatch": rv.rating_sentiment_mismatch(b),
    }
    index = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "report string, rows bigint, path string")
