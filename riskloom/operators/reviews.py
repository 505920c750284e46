"""Store-review analytics: cleaning, sentiment labels, themes, reports, keywords.

Reviews are re-scraped weekly, so every job first reduces the feed to one current
row per review with a mergeable ``max(struct(...))`` aggregate (map-side combined; no
window over a possibly hot key). Theme matching against the small keyword lexicon is
a pure projection: each term becomes a substring test on the space-joined tokens, so
assigning themes needs no explode, join or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import bigrams, padded_token_text, squeeze_whitespace, tokens

DEFAULT_THEME = "User Experience & General Satisfaction"
LABELS = ("positive", "negative", "neutral")
NEUTRAL_BELOW = 0.70
TERMS_AS_EXPRESSIONS = 200  # a longer lexicon is looked up instead; results are the same

_DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}Z?)?$"


# --- cleaning ---------------------------------------------------------------------


def parse_review_date(text: Column) -> Column:
    """Calendar date of 'YYYY-MM-DD[( |T)HH:MM:SS[Z]]' text; NULL when invalid."""
    date_part = F.substring(text, 1, 10)
    time_part = F.when(F.length(text) > 10, F.substring(text, 12, 8)).otherwise(F.lit("00:00:00"))
    instant = F.try_to_timestamp(F.concat(date_part, F.lit(" "), time_part), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(text.rlike(_DATE_LAYOUT) & instant.isNotNull(), F.to_date(date_part, "yyyy-MM-dd"))


def normalise_source(source: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(source)), " ", "_")


# Review columns the cleaned table carries besides the key and the ordering columns.
_REVIEW_CONTENT = ("bank_id", "rating", "review_date", "source")


def latest_per_review(raw: DataFrame, keep=()) -> DataFrame:
    """The row of each review_id with the latest scraped_at (ties: more thumbs up,
    then the larger text by code points); only the columns the cleaned table keeps
    and those in ``keep`` are carried, so the scan reads no others."""
    rest = [c for c in (*_REVIEW_CONTENT, *keep) if c in raw.columns]
    order = F.struct(
        F.col("scraped_at").alias("scraped_at"),
        F.col("thumbs_up").alias("thumbs_up"),
        F.col("review_text").alias("review_text"),
        *[F.col(c).alias(c) for c in rest],
    )
    return raw.groupBy("review_id").agg(F.max(order).alias("_r")).select("review_id", "_r.*")


def normalised(rows: DataFrame, keep=()) -> DataFrame:
    return rows.select(
        "review_id",
        F.col("bank_id").cast("bigint").alias("bank_id"),
        squeeze_whitespace(F.col("review_text")).alias("review_text"),
        F.col("rating").cast("int").alias("rating"),
        parse_review_date(F.col("review_date")).alias("review_date"),
        normalise_source(F.col("source")).alias("source"),
        "scraped_at",
        "thumbs_up",
        *keep,
    )


def valid_review() -> Column:
    return (
        F.col("review_text").isNotNull()
        & (F.length("review_text") > 0)
        & F.col("rating").between(1, 5)
        & F.col("review_date").isNotNull()
    )


def clean_reviews(raw: DataFrame, keep=()) -> DataFrame:
    """One current, normalised row per review, with the columns ``keep`` as they are; dropped
    when that row is unusable."""
    out = normalised(latest_per_review(raw, keep), keep).where(valid_review())
    return out.select("review_id", "bank_id", "review_text", "rating", "review_date", "source", "scraped_at", *keep)


# --- sentiment ----------------------------------------------------------------------


def latest_model_output(outputs: DataFrame) -> DataFrame:
    """Latest score per review (ties: higher confidence, then NEGATIVE)."""
    order = F.struct(
        F.col("scored_at").alias("scored_at"),
        F.col("confidence").alias("confidence"),
        (F.col("model_label") == "NEGATIVE").alias("_neg"),
        F.col("model_label").alias("model_label"),
        F.col("model_name").alias("model_name"),
    )
    return outputs.groupBy("review_id").agg(F.max(order).alias("_r")).select("review_id", "_r.*")


def label_and_polarity(neutral_below: float = NEUTRAL_BELOW) -> tuple[Column, Column]:
    """Three-way label and signed polarity of ``model_label`` and ``confidence``."""
    conf = F.col("confidence")
    label = (
        F.when(conf < F.lit(neutral_below), F.lit("neutral"))
        .when(F.col("model_label") == "POSITIVE", F.lit("positive"))
        .when(F.col("model_label") == "NEGATIVE", F.lit("negative"))
    )
    polarity = F.when(label == "positive", conf).when(label == "negative", -conf).when(label == "neutral", F.lit(0.0))
    return label, polarity


def label_sentiment(outputs: DataFrame, neutral_below: float = NEUTRAL_BELOW) -> DataFrame:
    """Three-way label and signed polarity from the binary model output."""
    label, polarity = label_and_polarity(neutral_below)
    return latest_model_output(outputs).select(
        "review_id", label.alias("sentiment_label"), F.col("confidence").alias("sentiment_score"),
        polarity.alias("sentiment_polarity"), "model_label",
    )


# --- themes -------------------------------------------------------------------------


def lexicon_entries(lexicon: DataFrame, kind: str) -> list[tuple[int, str, str, int]]:
    """(theme_rank, theme, term, word count) of one kind. The lexicon is written by hand, and so
    small enough to become part of the plan."""
    rows = lexicon.where(F.col("kind") == kind).select("theme_rank", "theme", "term").collect()
    out = []
    seen = set()
    for r in rows:
        words = " ".join(_term_tokens(r.term))
        if not words or (r.theme, words) in seen:
            continue
        seen.add((r.theme, words))
        out.append((int(r.theme_rank), r.theme, words, len(words.split(" "))))
    return out


def _term_tokens(term: str) -> list[str]:
    import regex

    return regex.findall(r"[\p{L}\p{N}]+", term.lower())


def term_finder(terms) -> Callable[[list[str]], set[str]]:
    """A function that finds which of ``terms`` (words joined by a space) occur in a list of
    words. Each run of words is looked up once, so more terms take no more time."""
    known = frozenset(terms)
    sizes = sorted({term.count(" ") + 1 for term in known})

    def find(words: list[str]) -> set[str]:
        runs = (" ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1))
        return {run for run in runs if run in known}

    return find


def looked_up_theme(padded: Column, entries) -> Column:
    """The best theme of a text of padded tokens as (score, neg_rank, theme, terms), for a lexicon
    of any length."""
    themes: dict[str, list[tuple[int, str, int]]] = {}
    for rank, theme, term, words in entries:
        themes.setdefault(term, []).append((-rank, theme, words))
    find = term_finder(themes)

    def best(text: str) -> tuple:
        found: dict[tuple[int, str], list] = {}
        for term in find(text.split()) if text else ():
            for neg_rank, theme, words in themes[term]:
                found.setdefault((neg_rank, theme), []).append((term, words))
        scored = ((sum(n for _, n in hits), *key, sorted(term for term, _ in hits)) for key, hits in found.items())
        return max(scored, default=(0, 0, None, []))

    @F.pandas_udf("score long, neg_rank int, theme string, terms array<string>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(text) for text in texts], columns=["score", "neg_rank", "theme", "terms"])

    return look_up(padded)


def spelled_out_theme(entries) -> Column:
    """The same as ``looked_up_theme`` for a short lexicon: each term is a search in ``_padded``,
    so that no text leaves the JVM."""
    themes: dict[str, tuple[int, list]] = {}
    for rank, theme, term, words in entries:
        themes.setdefault(theme, (rank, []))[1].append((term, words))
    per_theme = []
    for theme, (rank, terms) in themes.items():
        hits = [F.when(F.instr(F.col("_padded"), f" {t} ") > 0, F.lit(t)) for t, _ in terms]
        score = sum(
            (F.when(F.instr(F.col("_padded"), f" {t} ") > 0, F.lit(w)).otherwise(F.lit(0)) for t, w in terms),
            F.lit(0),
        )
        per_theme.append(
            F.struct(
                score.cast("bigint").alias("score"),
                F.lit(-rank).alias("neg_rank"),
                F.lit(theme).alias("theme"),
                F.array_sort(F.array_compact(F.array(*hits))).alias("terms"),
            )
        )
    if not per_theme:
        return F.lit(None).cast("struct<score:bigint,neg_rank:int,theme:string,terms:array<string>>")
    return F.array_max(F.array(*per_theme))


def match_themes(df: DataFrame, entries, text_col: str = "review_text", default=DEFAULT_THEME,
                 prefix: str = "identified_theme") -> DataFrame:
    """Best theme per row: score = sum of word counts of distinct matched terms,
    ties to the smaller theme rank; no match gives ``default`` (may be NULL) and 0.

    Adds ``{prefix}``, ``theme_keywords`` (sorted, ', '-joined) and ``theme_score``,
    plus ``_matched`` (array of the chosen theme's terms) for keyword statistics.
    """
    if len(entries) > TERMS_AS_EXPRESSIONS:
        best = looked_up_theme(F.col("_padded"), entries)
    else:
        best = spelled_out_theme(entries)
    with_pad = df.withColumn("_padded", padded_token_text(F.col(text_col)))
    hit = F.col("_best").isNotNull() & (F.col("_best.score") > 0)
    return with_pad.withColumn("_best", best).select(
        *df.columns,
        F.when(hit, F.col("_best.theme")).otherwise(F.lit(default)).alias(prefix),
        F.when(hit, F.array_join("_best.terms", ", ")).otherwise(F.lit("")).alias("theme_keywords"),
        F.when(hit, F.col("_best.score")).otherwise(F.lit(0)).cast("bigint").alias("theme_score"),
        F.when(hit, F.col("_best.terms")).otherwise(F.array().cast("array<string>")).alias("_matched"),
    )


def assign_themes(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    return match_themes(reviews, lexicon_entries(lexicon, "theme"))


# --- releases -----------------------------------------------------------------------


def release_order(version: Column) -> Column:
    """Sort key of dotted versions: their numbers from left to right, missing ones as 0. A number
    is its digits without leading zeros, ordered by length first, so it may be of any size."""
    numbers = F.split(F.regexp_replace(version, r"(\.0+)+$", ""), r"\.")
    digits = F.transform(numbers, lambda n: F.regexp_replace(n, "^0+", ""))
    return F.transform(digits, lambda n: F.struct(F.length(n).alias("length"), n.alias("digits")))


def release_impact(enriched: DataFrame, themes: list[str]) -> DataFrame:
    """Complaints per release (bank_id, app_version) and theme, against the bank's release before.

    ``enriched`` holds labelled reviews with ``app_version``. Reviews without a version of whole
    numbers joined by dots are left out. Every theme has a row for every release.
    """
    dated = enriched.where(F.col("app_version").rlike(r"^[0-9]+(\.[0-9]+)*$"))
    complaint = F.when(F.col("sentiment_label") == "negative", F.col("identified_theme"))
    counts = dated.groupBy("bank_id", "app_version", complaint.alias("theme")).agg(F.count(F.lit(1)).alias("n"))
    # From here on there is a row per release and theme, and a list of themes per release.
    per_release = counts.groupBy("bank_id", "app_version").agg(
        F.sum("n").alias("reviews"), F.collect_list(F.when(F.col("theme").isNotNull(), F.struct("theme", "n"))).alias("complaints")
    )
    order = Window.partitionBy("bank_id").orderBy(release_order(F.col("app_version")), "app_version")
    ordered = per_release.withColumns({
        "previous_version": F.lag("app_version").over(order),
        "before": F.lag(F.struct("reviews", "complaints")).over(order),
    })

    def share(complaints: Column, reviews: Column) -> tuple[Column, Column]:
        own = F.filter(complaints, lambda c: c["theme"] == F.col("identified_theme"))
        n = F.coalesce(F.get(own, F.lit(0))["n"], F.lit(0)).cast("bigint")
        return n, n / reviews

    rows = ordered.withColumn("identified_theme", F.explode(F.array(*[F.lit(t) for t in themes])))
    negative, now = share(F.col("complaints"), F.col("reviews"))
    _, before = share(F.col("before.complaints"), F.col("before.reviews"))
    return rows.select(
        "bank_id", "app_version", "identified_theme", "reviews", negative.alias("negative_reviews"), now.alias("share"),
        "previous_version", F.when(F.col("previous_version").isNotNull(), now - before).alias("share_change"),
    )


# --- enrichment and the report base ----------------------------------------------------


def enrich(cleaned: DataFrame, sentiment: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cleaned reviews + sentiment (NULL when never scored) + theme."""
    themed = assign_themes(cleaned, lexicon)
    joined = themed.join(sentiment, "review_id", "left")
    return joined.select(
        *cleaned.columns, "sentiment_label", "sentiment_score", "sentiment_polarity", "model_label",
        "identified_theme", "theme_keywords", "_matched",
    )


def known_banks(enriched: DataFrame, banks: DataFrame) -> DataFrame:
    """Reviews of banks present in the bank table, with bank_name (banks is a small
    dimension; adaptive execution broadcasts it)."""
    b = banks.select(F.col("bank_id").cast("bigint").alias("bank_id"), "bank_name")
    return enriched.join(b, "bank_id", "inner")


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment_label") == lab).cast("bigint").alias(lab) for lab in LABELS]


def _share(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def sentiment_distribution(base: DataFrame) -> DataFrame:
    grouped = base.rollup("bank_id", "bank_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("sentiment_label").cast("bigint").alias("labelled"),
        *_label_counts(),
        F.grouping_id().alias("_g"),
    ).where("_g in (0, 3)")
    return grouped.select(
        "bank_id", "bank_name", "reviews", "labelled",
        _share(F.col("labelled"), F.col("reviews")).alias("labelled_share"),
        *LABELS,
        *[_share(F.col(lab), F.col("labelled")).alias(f"{lab}_share") for lab in LABELS],
    )


def sentiment_by_rating(base: DataFrame) -> DataFrame:
    g = base.groupBy("bank_id", "rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("sentiment_label").cast("bigint").alias("labelled"),
        *_label_counts(),
    )
    return g.select(
        "bank_id", "rating", "reviews", "labelled",
        *[_share(F.col(lab), F.col("labelled")).alias(f"{lab}_share") for lab in LABELS],
    )


def theme_distribution(base: DataFrame) -> DataFrame:
    g = base.cube("bank_id", "identified_theme").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("sentiment_polarity").alias("mean_polarity"),
        F.grouping_id().alias("_g"),
    )
    cells = g.where("_g in (0, 2)")  # (bank, theme) and (overall, theme)
    totals = g.where("_g in (1, 3)").select(F.col("bank_id").alias("_b"), F.col("reviews").alias("_total"), "_g")
    totals = totals.select(F.col("_b"), "_total", (F.col("_g") == 3).alias("_overall"))
    joined = cells.join(
        F.broadcast(totals),
        (cells["bank_id"].eqNullSafe(totals["_b"])) & ((cells["_g"] == 2) == totals["_overall"]),
    )
    return joined.select(
        "bank_id", "identified_theme", "reviews",
        (F.col("reviews") / F.col("_total")).alias("share"), "mean_polarity",
    )


def leading_issue(base: DataFrame, theme_rank: DataFrame) -> DataFrame:
    per = base.groupBy("bank_id", "bank_name", "identified_theme").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("sentiment_polarity").alias("mean_polarity")
    )
    totals = per.groupBy("bank_id").agg(F.sum("reviews").alias("_all"))
    specific = per.where(F.col("identified_theme") != DEFAULT_THEME).join(totals, "bank_id").join(
        F.broadcast(theme_rank), "identified_theme", "left"
    )
    w = Window.partitionBy("bank_id").orderBy(F.desc("reviews"), F.asc("_rank"), F.asc("identified_theme"))
    return specific.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "bank_id", "bank_name", "identified_theme", "reviews",
        (F.col("reviews") / F.col("_all")).alias("share"), "mean_polarity",
    )


def bank_comparison(base: DataFrame) -> DataFrame:
    g = base.groupBy("bank_id", "bank_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("average_rating"),
        F.count("sentiment_label").alias("_labelled"),
        F.count_if(F.col("sentiment_label") == "positive").alias("_pos"),
        F.count_if(F.col("sentiment_label") == "negative").alias("_neg"),
        F.avg("sentiment_polarity").alias("mean_polarity"),
    )
    return g.select(
        "bank_id", "bank_name", "reviews", "average_rating",
        _share(F.col("_pos"), F.col("_labelled")).alias("positive_share"),
        _share(F.col("_neg"), F.col("_labelled")).alias("negative_share"),
        "mean_polarity",
    )


def rating_distribution(base: DataFrame) -> DataFrame:
    g = base.groupBy("bank_id", "bank_name").agg(
        *[F.count_if(F.col("rating") == r).cast("bigint").alias(f"rating_{r}") for r in range(1, 6)]
    )
    return g.withColumn("total", sum((F.col(f"rating_{r}") for r in range(1, 6)), F.lit(0)).cast("bigint"))


def monthly_sentiment_trend(base: DataFrame) -> DataFrame:
    month = F.trunc("review_date", "month")
    return base.groupBy("bank_id", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), *_label_counts(),
        F.avg("sentiment_polarity").alias("mean_polarity"),
    )


def theme_sentiment_crosstab(base: DataFrame) -> DataFrame:
    sentiment = F.coalesce(F.col("sentiment_label"), F.lit("unlabelled"))
    g = base.groupBy("bank_id", "identified_theme", sentiment.alias("sentiment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews")
    )
    w = Window.partitionBy("bank_id", "identified_theme")
    return g.withColumn("share", F.col("reviews") / F.sum("reviews").over(w))


def rating_sentiment_mismatch(base: DataFrame) -> DataFrame:
    mismatch = (F.col("rating").isin(1, 2) & (F.col("sentiment_label") == "positive")) | (
        F.col("rating").isin(4, 5) & (F.col("sentiment_label") == "negative")
    )
    return base.where(mismatch).select(
        "review_id", "bank_id", "rating", "sentiment_label", "sentiment_score", "review_text"
    )


def _top_keywords(rows: DataFrame, group_cols, k: int = 5) -> DataFrame:
    """The k most frequent matched terms per group (ties to the smaller term)."""
    counts = rows.select(*group_cols, F.explode("_matched").alias("_term")).groupBy(*group_cols, "_term").agg(
        F.count(F.lit(1)).alias("_n")
    )
    top = top_k(counts, group_cols, [F.desc("_n"), F.asc("_term")], k)
    ordered = top.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_rank").alias("r"), F.col("_term").alias("t")))).alias("_l")
    )
    return ordered.select(*group_cols, F.transform("_l", lambda s: s["t"]).alias("keywords"))


def top_k(df: DataFrame, group_cols, order, k: int, salt_buckets: int = 32) -> DataFrame:
    """Exact top ``k`` rows per group, adding ``_rank`` 1..k.

    A first pass keeps the top k within (group, hash bucket of the row), so a group
    with a huge number of candidates is split over many tasks; the second pass ranks
    at most k * buckets survivors per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    first = df.withColumn("_salt", salt).withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return first.withColumn("_rank", F.row_number().over(w2)).where(F.col("_rank") <= k).drop("_salt", "_r1")


def theme_rank_table(spark, entries, name: str = "identified_theme") -> DataFrame:
    """(theme, _rank) of the lexicon entries: a lexicon-sized lookup."""
    ranks = sorted({(theme, rank) for rank, theme, _, _ in entries})
    return spark.createDataFrame(ranks, f"{name} string, _rank int")


def satisfaction_drivers(base: DataFrame, lexicon: DataFrame) -> DataFrame:
    entries = lexicon_entries(lexicon, "driver")
    positive = base.where(F.col("sentiment_label") == "positive").select("bank_id", "review_id", "review_text")
    pos_counts = positive.groupBy("bank_id").agg(F.count(F.lit(1)).alias("_positive"))
    driven = match_themes(positive, entries, default=None, prefix="driver").where(F.col("driver").isNotNull())
    per = driven.groupBy("bank_id", "driver").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    ranks = theme_rank_table(base.sparkSession, entries, "driver")
    w = Window.partitionBy("bank_id").orderBy(F.desc("reviews"), F.asc("_rank"), F.asc("driver"))
    ranked = per.join(F.broadcast(ranks), "driver", "left").withColumn("rank", F.row_number().over(w).cast("int"))
    kw = _top_keywords(driven, ["bank_id", "driver"])
    return ranked.join(pos_counts, "bank_id").join(kw, ["bank_id", "driver"], "left").select(
        "bank_id", "driver", "rank", "reviews", (F.col("reviews") / F.col("_positive")).alias("share"), "keywords",
    )


def pain_points(base: DataFrame, lexicon: DataFrame) -> DataFrame:
    entries = lexicon_entries(lexicon, "theme")
    negative = base.where(F.col("sentiment_label") == "negative")
    neg_counts = negative.groupBy("bank_id").agg(F.count(F.lit(1)).alias("_negative"))
    specific = negative.where(F.col("identified_theme") != DEFAULT_THEME)
    per = specific.groupBy("bank_id", "identified_theme").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("sentiment_polarity").alias("mean_polarity")
    )
    ranks = theme_rank_table(base.sparkSession, entries, "identified_theme")
    w = Window.partitionBy("bank_id").orderBy(F.desc("reviews"), F.asc("_rank"), F.asc("identified_theme"))
    ranked = per.join(F.broadcast(ranks), "identified_theme", "left").withColumn("rank", F.row_number().over(w).cast("int"))
    kw = _top_keywords(specific, ["bank_id", "identified_theme"])
    return ranked.join(neg_counts, "bank_id").join(kw, ["bank_id", "identified_theme"], "left").select(
        "bank_id", "identified_theme", "rank", "reviews", (F.col("reviews") / F.col("_negative")).alias("share"),
        "mean_polarity", "keywords",
    )


# --- TF-IDF keywords --------------------------------------------------------------------


def tfidf_top_terms(corpus: DataFrame, k: int = 10, by: str = "bank_id") -> DataFrame:
    """Top ``k`` terms per group by mean L2-normalised TF-IDF over the group's reviews.

    Terms are tokens and adjacent token pairs; idf = ln((1 + N) / (1 + df)) + 1.
    """
    toks = tokens(F.col("review_text"))
    docs = corpus.select("review_id", by, toks.alias("_t"))
    terms = docs.select(
        "review_id", by, F.explode(F.concat("_t", bigrams(F.col("_t")))).alias("term")
    )
    tf = terms.groupBy("review_id", by, "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = corpus.count()
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = dfreq.select("term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    w = tf.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = w.groupBy("review_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    normed = w.join(norms, "review_id").withColumn("w", F.col("w") / F.col("_norm"))
    group_size = corpus.groupBy(by).agg(F.count(F.lit(1)).alias("_docs"))
    scores = normed.groupBy(by, "term").agg(F.sum("w").alias("_sum")).join(group_size, by).select(
        by, "term", (F.col("_sum") / F.col("_docs")).alias("score")
    )
    # Scores that are equal in exact arithmetic can differ in the last bits with the
    # order of summation; ranking on 12 decimals lets such ties go to the smaller term.
    top = top_k(scores, [by], [F.desc(F.round("score", 12)), F.asc("term")], k)
    return top.select(by, F.col("_rank").cast("int").alias("rank"), "term", "score")
