"""Fitted feature transforms as Spark ML stages.

Numeric predictors: median imputation, then standard scaling (population deviation,
a constant column divided by 1). Categorical predictors: most-frequent imputation,
then smoothed, clipped Weight of Evidence against the binary label.

Each stage is an ``Estimator`` whose fit runs as a few grouped aggregations over the
training rows and whose ``Model`` keeps only the small fitted state (values per
column, or WoE per category) in Params. ``transform`` emits plain column expressions,
so the same fitted stages work on batch and streaming DataFrames and save/load with
the ordinary ML persistence.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.stats import exact_medians, melt

MISSING_CATEGORY = "__missing__"
WOE_CLIP = 20.0


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to transform", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _HasState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", TypeConverters.toString)

    def _state(self):
        return json.loads(self.getOrDefault(self.state))


class _StatelessWritable(DefaultParamsReadable, DefaultParamsWritable):
    pass


# --- median imputation ---------------------------------------------------------


class MedianImputerModel(Model, _HasColumns, _HasState, _StatelessWritable):
    """Fills NULL (and NaN) numeric inputs with the fitted medians."""

    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def medians(self) -> dict[str, float]:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        med = self.medians()
        cols = {}
        for c in self.getInputCols():
            v = F.col(c).cast("double")
            cols[c] = F.coalesce(F.when(~F.isnan(v), v), F.lit(float(med[c])))
        return df.withColumns(cols)


class MedianImputer(Estimator, _HasColumns, _StatelessWritable):
    """Exact median per column (mean of the middle pair for even counts).

    A column without any non-null value fails the fit, naming it.
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fit_table(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        clean = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])
        return exact_medians(clean, cols)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        rows = {r.feature: r for r in self.fit_table(df).collect()}
        empty = sorted(c for c in self.getInputCols() if rows[c].median is None)
        if empty:
            raise ValueError(f"Columns without any observed value: {empty}")
        state = {c: float(rows[c].median) for c in self.getInputCols()}
        return MedianImputerModel(inputCols=self.getInputCols(), state=json.dumps(state))


# --- standard scaling ----------------------------------------------------------


class StandardScalerModel(Model, _HasColumns, _HasState, _StatelessWritable):
    """(x - mean) / divisor, divisor = population std or 1 for a constant column."""

    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def moments(self) -> dict[str, dict[str, float]]:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.moments()
        return df.withColumns(
            {c: (F.col(c).cast("double") - F.lit(m[c]["mean"])) / F.lit(m[c]["divisor"]) for c in self.getInputCols()}
        )


def scaling_table(df: DataFrame, columns) -> DataFrame:
    """(feature, mean, std, divisor) with population deviation, in one aggregation."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std")) for c in columns])
        ).alias("r")
    ).select("r.*")
    return long.withColumn("divisor", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


class StandardScaler(Estimator, _HasColumns, _StatelessWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        state = {
            r.feature: {"mean": float(r.mean), "std": float(r.std), "divisor": float(r.divisor)}
            for r in scaling_table(df, self.getInputCols()).collect()
        }
        return StandardScalerModel(inputCols=self.getInputCols(), state=json.dumps(state))


# --- most-frequent imputation --------------------------------------------------


def most_frequent_table(df: DataFrame, columns) -> DataFrame:
    """(feature, fill_value, null_count): the mode as text, ties to the smallest text."""
    long = melt(df, columns, dtype="string")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
    top = (
        counts.where(F.col("value").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("feature", F.col("value").alias("fill_value"))
    )
    nulls = counts.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count")
    )
    return nulls.join(top, "feature", "left").select("feature", "fill_value", "null_count")


class MostFrequentImputerModel(Model, _HasColumns, _HasState, _StatelessWritable):
    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fill_values(self) -> dict[str, str]:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fill_values()
        return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(fills[c])) for c in self.getInputCols()})


class MostFrequentImputer(Estimator, _HasColumns, _StatelessWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MostFrequentImputerModel:
        state = {r.feature: r.fill_value for r in most_frequent_table(df, self.getInputCols()).collect()}
        missing = sorted(c for c in self.getInputCols() if state.get(c) is None)
        if missing:
            raise ValueError(f"Columns without any observed value: {missing}")
        return MostFrequentImputerModel(inputCols=self.getInputCols(), state=json.dumps(state))


# --- weight of evidence --------------------------------------------------------


class _WoeParams(_HasColumns):
    labelCol = Param(Params._dummy(), "labelCol", "binary label column", TypeConverters.toString)
    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing", TypeConverters.toFloat)
    unknownValue = Param(Params._dummy(), "unknownValue", "WoE of unseen categories", TypeConverters.toFloat)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of output columns", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", smoothing=0.5, unknownValue=0.0, outputPrefix="woe_")

    def output_columns(self) -> list[str]:
        p = self.getOrDefault(self.outputPrefix)
        return [p + c for c in self.getInputCols()]


def woe_table(df: DataFrame, columns, label: str, smoothing: float = 0.5) -> DataFrame:
    """(feature, category, events, non_events, woe) for every category of every column.

    woe = clip(ln(((n + s) / (N + sK)) / ((e + s) / (E + sK))), -20, 20); positive
    means lower risk. NULL categories form ``__missing__``. The label must be binary
    with both classes and no NULLs, otherwise the fit fails.
    """
    check = df.agg(
        F.count_if(F.col(label).isNull()).alias("nulls"),
        F.count_if(~F.col(label).cast("double").isin(0.0, 1.0)).alias("other"),
        F.count_if(F.col(label).cast("double") == 1.0).alias("pos"),
        F.count_if(F.col(label).cast("double") == 0.0).alias("neg"),
    ).first()
    if check is None or check.nulls or check.other or not check.pos or not check.neg:
        raise ValueError("WoE needs a binary target with both classes and no nulls")
    y = F.col(label).cast("int")
    long = df.select(
        y.alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in columns])).alias("_kv"),
    ).select("_kv.feature", F.coalesce("_kv.category", F.lit(MISSING_CATEGORY)).alias("category"), "_y")
    counts = long.groupBy("feature", "category").agg(
        F.sum("_y").cast("bigint").alias("events"),
        F.sum(1 - F.col("_y")).cast("bigint").alias("non_events"),
    )
    w = Window.partitionBy("feature")
    s = float(smoothing)
    tot = counts.withColumns(
        {
            "_E": F.sum("events").over(w),
            "_N": F.sum("non_events").over(w),
            "_K": F.count(F.lit(1)).over(w),
        }
    )
    good = (F.col("non_events") + s) / (F.col("_N") + s * F.col("_K"))
    bad = (F.col("events") + s) / (F.col("_E") + s * F.col("_K"))
    ratio = good / bad
    raw = (
        F.when((good == 0) & (bad == 0), F.lit(0.0))
        .when(good == 0, F.lit(-WOE_CLIP))
        .when(bad == 0, F.lit(WOE_CLIP))
        .otherwise(F.log(ratio))
    )
    return tot.select(
        "feature", "category", "events", "non_events",
        F.greatest(F.lit(-WOE_CLIP), F.least(F.lit(WOE_CLIP), raw)).alias("woe"),
    )


class WoeEncoderModel(Model, _WoeParams, _HasState, _StatelessWritable):
    """Replaces each category with its WoE; unseen categories get ``unknownValue``."""

    @keyword_only
    def __init__(self, inputCols=None, labelCol=None, smoothing=None, unknownValue=None, outputPrefix=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def woe(self) -> dict[str, dict[str, float]]:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        table = self.woe()
        unknown = F.lit(float(self.getOrDefault(self.unknownValue)))
        out = {}
        for c, o in zip(self.getInputCols(), self.output_columns()):
            entries = table.get(c, {})
            m = F.create_map(*[x for k, v in sorted(entries.items()) for x in (F.lit(k), F.lit(float(v)))]) if entries else None
            cat = F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY))
            out[o] = F.coalesce(F.try_element_at(m, cat), unknown) if m is not None else unknown
        return df.withColumns(out)


class WoeEncoder(Estimator, _WoeParams, _StatelessWritable):
    @keyword_only
    def __init__(self, inputCols=None, labelCol=None, smoothing=None, unknownValue=None, outputPrefix=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> WoeEncoderModel:
        table = woe_table(df, self.getInputCols(), self.getOrDefault(self.labelCol), self.getOrDefault(self.smoothing))
        state: dict[str, dict[str, float]] = {c: {} for c in self.getInputCols()}
        for r in table.collect():
            state[r.feature][r.category] = float(r.woe)
        return WoeEncoderModel(
            inputCols=self.getInputCols(),
            labelCol=self.getOrDefault(self.labelCol),
            smoothing=self.getOrDefault(self.smoothing),
            unknownValue=self.getOrDefault(self.unknownValue),
            outputPrefix=self.getOrDefault(self.outputPrefix),
            state=json.dumps(state),
        )


# --- the preprocessor ------------------------------------------------------------


def build_preprocessor(numeric, categorical, label: str, features_col: str = "features") -> Pipeline:
    """Impute + scale numerics, impute + WoE-encode categoricals, assemble in order."""
    woe = WoeEncoder(inputCols=list(categorical), labelCol=label)
    return Pipeline(
        stages=[
            MedianImputer(inputCols=list(numeric)),
            StandardScaler(inputCols=list(numeric)),
            MostFrequentImputer(inputCols=list(categorical)),
            woe,
            VectorAssembler(inputCols=list(numeric) + woe.output_columns(), outputCol=features_col),
        ]
    )


def is_finite(x: float) -> bool:
    return x is not None and math.isfinite(x)
