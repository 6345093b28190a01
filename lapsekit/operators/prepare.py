"""Cleaning, imputation, encoding and scaling of the customer table.

Statistics that a step learns (modes, non-zero means, category levels,
scales) come from one aggregate pass each; the results are small, checked
and inlined as literals, so applying a fitted step is a pure projection that
stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.features import training_feature_columns
from lapsekit.functions.labels import churn_label, strict_label
from lapsekit.operators.ordering import positions
from lapsekit.operators.small import collect_bounded, one_row
from lapsekit.sources.schemas import CATEGORICAL, KEY, LABEL, NAIVE_BAYES, NUMERIC_FEATURES, FLAG

MAX_LEVELS = 10_000

# Labels for readers of reports; callers can pass their own.
DISPLAY_NAMES = {
    "CLIENTNUM": "Customer key",
    "Attrition_Flag": "Existing or churned",
    "Customer_Age": "Age in years",
    "Gender": "Gender",
    "Dependent_count": "Dependants",
    "Education_Level": "Education",
    "Marital_Status": "Marital status",
    "Income_Category": "Income band",
    "Card_Category": "Card grade",
    "Months_on_book": "Months as a customer",
    "Total_Relationship_Count": "Products held",
    "Months_Inactive_12_mon": "Months without activity, last 12",
    "Contacts_Count_12_mon": "Contacts, last 12 months",
    "Credit_Limit": "Credit limit",
    "Avg_Open_To_Buy": "Unused part of the limit",
    "Total_Revolving_Bal": "Revolving balance",
    "Total_Amt_Chng_Q4_Q1": "Spend, Q4 over Q1",
    "Total_Ct_Chng_Q4_Q1": "Transactions, Q4 over Q1",
    "Total_Trans_Amt": "Spend over 12 months",
    "Total_Trans_Ct": "Transactions over 12 months",
    "Avg_Utilization_Ratio": "Balance over limit",
    "Naive_Bayes_Classifier_1": "Earlier model, first output",
    "Naive_Bayes_Classifier_2": "Earlier model, second output",
}


def to_display_names(df: DataFrame, mapping: dict[str, str] = DISPLAY_NAMES) -> DataFrame:
    """Rename columns to display labels; columns without a label are kept."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def from_display_names(df: DataFrame, mapping: dict[str, str] = DISPLAY_NAMES) -> DataFrame:
    back = {v: k for k, v in mapping.items()}
    return df.withColumnsRenamed({k: v for k, v in back.items() if k in df.columns})


def derive_label(customers: DataFrame, key: str = KEY) -> DataFrame:
    return customers.select(key, churn_label().alias(LABEL))


def map_label(customers: DataFrame, key: str = KEY) -> DataFrame:
    return customers.select(key, strict_label().alias("label"))


def drop_leak_columns(customers: DataFrame, key: str = KEY) -> DataFrame:
    """Drop the flag and the earlier-model columns; keep the key apart and add the label."""
    keep = [c for c in customers.columns if c not in (key, FLAG, *NAIVE_BAYES, LABEL)]
    return customers.select(key, *keep, churn_label().alias(LABEL))


def sequential_id(customers: DataFrame, key: str = KEY) -> DataFrame:
    """Consecutive numbers 1..N in key order, computed without a single-task window."""
    return positions(customers.select(key), [key], name="seq_id").select(key, "seq_id")


def fill_constant(customers: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, value=0,
                  key: str = KEY) -> DataFrame:
    """NULL becomes ``value``; types stay as stored."""
    return customers.select(
        key, *[F.coalesce(F.col(c), F.lit(value).cast(customers.schema[c].dataType)).alias(c) for c in columns])


# --------------------------------------------------------------------- fitting


def fit_modes_and_levels(df: DataFrame, columns: Sequence[str]) -> tuple[dict, dict]:
    """Most frequent non-null value per column (ties to the smallest) and sorted levels."""
    if not columns:
        return {}, {}
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])))
    counts = long.where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    rows = collect_bounded(counts, MAX_LEVELS, "category levels")
    modes: dict[str, str | None] = {c: None for c in columns}
    levels: dict[str, list[str]] = {c: [] for c in columns}
    best: dict[str, tuple] = {}
    for r in rows:
        levels[r["c"]].append(r["v"])
        cand = (-r["n"], r["v"].encode("utf-8"))
        if r["c"] not in best or cand < best[r["c"]]:
            best[r["c"]] = cand
            modes[r["c"]] = r["v"]
    for c in levels:
        levels[c] = sorted(levels[c], key=lambda s: s.encode("utf-8"))
    return modes, levels


def fit_nonzero_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    x = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    row = one_row(df.agg(*[F.avg(F.when(x[c] != 0, x[c])).alias(f"m{i}") for i, c in enumerate(columns)]),
                  "non-zero means")
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def nonzero_mean_fill(column: str, mean: float | None) -> Column:
    x = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    m = F.lit(mean).cast("double")
    return F.when(x.isNull() | (x == 0), m).otherwise(x)


def mode_fill(column: str, mode: str | None) -> Column:
    return F.coalesce(F.col(column), F.lit(mode).cast("string"))


def indicator(value: Column, level: str) -> Column:
    return value.eqNullSafe(F.lit(level)).cast("int")


def feature_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def impute_mode(customers: DataFrame, columns: Sequence[str] = CATEGORICAL, key: str = KEY) -> DataFrame:
    modes, _ = fit_modes_and_levels(customers, columns)
    return customers.select(key, *[mode_fill(c, modes[c]).alias(c) for c in columns])


def impute_nonzero_mean(customers: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES,
                        key: str = KEY) -> DataFrame:
    means = fit_nonzero_means(customers, columns)
    return customers.select(key, *[nonzero_mean_fill(c, means[c]).alias(c) for c in columns])


def one_hot_drop_first(customers: DataFrame, columns: Sequence[str] = CATEGORICAL,
                       key: str = KEY, levels: dict | None = None) -> DataFrame:
    """Long-form drop-first indicators: one row per customer and kept level."""
    if levels is None:
        _, levels = fit_modes_and_levels(customers, columns)
    structs = [
        F.struct(F.lit(c).alias("column"), F.lit(lv).alias("level"), F.lit(feature_name(c, lv)).alias("feature"),
                 indicator(F.col(c), lv).alias("indicator"))
        for c in columns
        for lv in levels[c][1:]
    ]
    if not structs:
        return customers.sparkSession.createDataFrame(
            [], f"{key} long, column string, level string, feature string, indicator int")
    return customers.select(key, F.inline(F.array(*structs)))


def align_features(batch: DataFrame, levels: dict[str, list[str]], columns: Sequence[str] = CATEGORICAL,
                   key: str = KEY) -> DataFrame:
    """Encode a batch against fitted levels: every fitted feature, absent ones as 0."""
    return one_hot_drop_first(batch, columns, key, levels).select(key, "feature", "indicator")


def _scale(customers: DataFrame, columns: Sequence[str], key: str, kind: str) -> DataFrame:
    x = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    if kind == "standard":
        aggs = [a for i, c in enumerate(columns) for a in (F.avg(x[c]).alias(f"a{i}"), F.stddev_pop(x[c]).alias(f"b{i}"))]
    else:
        aggs = [a for i, c in enumerate(columns) for a in (F.min(x[c]).alias(f"a{i}"), F.max(x[c]).alias(f"b{i}"))]
    r = one_row(customers.agg(*aggs), "scale statistics")
    out = []
    for i, c in enumerate(columns):
        a, b = r[f"a{i}"], r[f"b{i}"]
        if a is None:
            out.append(x[c].alias(c))
            continue
        if kind == "standard":
            e = F.lit(0.0) if not b else (x[c] - F.lit(a)) / F.lit(b)
        else:
            e = F.lit(0.0) if a == b else (x[c] - F.lit(a)) / F.lit(b - a)
        out.append(F.when(x[c].isNull(), F.lit(None).cast("double")).otherwise(e).alias(c))
    return customers.select(key, *out)


def standard_scale(customers: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, key: str = KEY) -> DataFrame:
    """(x - mean) / population std; 0 for a constant column; NULL stays NULL."""
    return _scale(customers, columns, key, "standard")


def minmax_scale(customers: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, key: str = KEY) -> DataFrame:
    """(x - min) / (max - min); 0 for a constant column; NULL stays NULL."""
    return _scale(customers, columns, key, "minmax")


# ------------------------------------------------------- fitted preparation stage


class _PrepParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns", TypeConverters.toListString)
    featuresCol = Param(Params._dummy(), "featuresCol", "output vector column", TypeConverters.toString)
    engineer = Param(Params._dummy(), "engineer", "add the four derived training features", TypeConverters.toBoolean)
    excludeFeatures = Param(Params._dummy(), "excludeFeatures", "feature names left out", TypeConverters.toListString)
    select = Param(Params._dummy(), "select", "leave out near-constant features and those unrelated to the label", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=list(NUMERIC_FEATURES), categoricalCols=list(CATEGORICAL),
                         featuresCol="features", engineer=False, excludeFeatures=[], select=False)


class ChurnPreparation(Estimator, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns modes, non-zero means and category levels; the model builds the feature vector.

    Missing categories take the training mode, zero or missing numbers the
    training non-zero mean, and each categorical column becomes drop-first
    indicators of the training levels (unseen values encode as all zeros).
    Nothing is refitted at scoring time, so a customer scores the same alone
    or in any batch.  The original columns are left untouched.
    """

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, featuresCol="features", engineer=False,
                 excludeFeatures=None, select=False):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "ChurnPreparationModel":
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        modes, levels = fit_modes_and_levels(dataset, cat)
        means = fit_nonzero_means(dataset, num)
        model = ChurnPreparationModel(
            numericCols=num, categoricalCols=cat, featuresCol=self.getOrDefault(self.featuresCol),
            engineer=self.getOrDefault(self.engineer), excludeFeatures=self.getOrDefault(self.excludeFeatures),
            state=json.dumps({"modes": modes, "means": means, "levels": levels}),
        )
        if self.getOrDefault(self.select):
            from lapsekit.operators.selection import dropped_features

            model.set(model.excludeFeatures, [*model.getOrDefault(model.excludeFeatures), *dropped_features(dataset, model)])
        return model


class ChurnPreparationModel(Model, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "fitted modes, means and levels as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, featuresCol="features", engineer=False,
                 excludeFeatures=None, state=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def imputed_numeric(self) -> dict[str, Column]:
        means = self.fitted["means"]
        return {c: nonzero_mean_fill(c, means.get(c)) for c in self.getOrDefault(self.numericCols)}

    def filled_categorical(self) -> dict[str, Column]:
        modes = self.fitted["modes"]
        return {c: mode_fill(c, modes.get(c)) for c in self.getOrDefault(self.categoricalCols)}

    def indicators(self) -> list[tuple[str, Column]]:
        levels = self.fitted["levels"]
        filled = self.filled_categorical()
        return [(feature_name(c, lv), indicator(filled[c], lv))
                for c in self.getOrDefault(self.categoricalCols) for lv in levels.get(c, [])[1:]]

    def derived(self) -> dict[str, Column]:
        if not self.getOrDefault(self.engineer):
            return {}
        imputed = self.imputed_numeric()
        # Derived features read the imputed values, as training derives them after imputation.
        return training_feature_columns(lambda name: imputed[name])

    def feature_columns(self) -> list[tuple[str, Column]]:
        drop = set(self.getOrDefault(self.excludeFeatures))
        cols = list(self.imputed_numeric().items()) + list(self.derived().items()) + self.indicators()
        return [(n, e) for n, e in cols if n not in drop]

    def feature_names(self) -> list[str]:
        return [n for n, _ in self.feature_columns()]

    def indicator_map(self) -> Column:
        ind = self.indicators()
        if not ind:
            return F.create_map().cast("map<string,int>")
        return F.map_from_arrays(F.array(*[F.lit(n) for n, _ in ind]), F.array(*[e for _, e in ind]))

    def required_columns(self) -> list[str]:
        return list(self.getOrDefault(self.numericCols)) + list(self.getOrDefault(self.categoricalCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        missing = [c for c in self.required_columns() if c not in dataset.columns]
        if missing:
            raise ValueError(f"input lacks the model's columns: {', '.join(missing)}")
        values = [F.coalesce(e.cast("double"), F.lit(0.0)) for _, e in self.feature_columns()]
        return dataset.withColumn(self.getOrDefault(self.featuresCol), array_to_vector(F.array(*values)))


def preprocess_columns(model: ChurnPreparationModel, key: str = KEY, with_label: bool = True) -> list[Column]:
    """The prepared table's columns: key, imputed numerics, indicator map and the label."""
    cols = [F.col(key)] + [e.alias(n) for n, e in model.imputed_numeric().items()]
    cols.append(model.indicator_map().alias("indicators"))
    if with_label:
        cols.append(churn_label().alias(LABEL))
    return cols
