"""Profiling and churned-versus-retained statistics of the customer table.

Every operator returns a small long-format DataFrame.  All column statistics
of one kind share a single aggregate pass over the customers; order
statistics go through :mod:`lapsekit.operators.ordering`, so no column or
class is ever handled by one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.functions.labels import churn_label
from lapsekit.functions.stats import safe_corr, student_t_two_sided_p
from lapsekit.operators.ordering import exact_quantiles, value_counts
from lapsekit.operators.small import one_row, small_table
from lapsekit.session import cut_lineage
from lapsekit.sources.schemas import (
    CATEGORICAL,
    COMPARED_VARIABLES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    STRING_COLUMNS,
)

PROFILE_CATEGORIES = ["Dependent_count", "Gender", "Education_Level", "Marital_Status", "Income_Category", "Card_Category"]


def with_label(customers: DataFrame, name: str = LABEL) -> DataFrame:
    return customers.withColumn(name, churn_label())


def _rows_from_struct_array(df: DataFrame, structs) -> DataFrame:
    """Turn one aggregate row into many rows: explode an array of structs."""
    return df.select(F.inline(F.array(*structs)))


def table_profile(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Stored rows, distinct customers and the count of string and numeric columns."""
    fields = raw.schema.fields
    n_str = sum(isinstance(f.dataType, T.StringType) for f in fields)
    n_num = sum(isinstance(f.dataType, T.NumericType) for f in fields)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("customers"),
        F.lit(len(fields)).cast("int").alias("columns"),
        F.lit(n_str).cast("int").alias("string_columns"),
        F.lit(n_num).cast("int").alias("numeric_columns"),
    )


def _unknown_counts(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.lower(F.col(c)) == F.lit("unknown")).alias(c) for c in columns],
    )


def unknown_audit(customers: DataFrame, columns: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    """Per text column, values equal to 'unknown' in any letter case (blanks count)."""
    counts = _unknown_counts(customers, columns)
    rows = _rows_from_struct_array(
        counts,
        [
            F.struct(
                F.lit(c).alias("column"),
                F.col(c).cast("long").alias("unknown_count"),
                (F.lit(100.0) * F.col(c) / F.col("customers")).alias("unknown_pct"),
            )
            for c in columns
        ],
    )
    return rows.where(F.col("unknown_count") > 0)


def unknown_cell_rate(customers: DataFrame, columns: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    """Share of all cells (customers x all columns) that hold an 'unknown' value."""
    n_cols = len(customers.columns)
    counts = _unknown_counts(customers, columns)
    total = sum((F.col(c) for c in columns), F.lit(0))
    cells = F.col("customers") * F.lit(n_cols)
    return counts.select(
        total.cast("long").alias("unknown_cells"),
        cells.cast("long").alias("cells"),
        F.try_divide(F.lit(100.0) * total, cells.cast("double")).alias("unknown_pct"),
    )


def duplicate_rows(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Rows repeating an earlier row, ignoring the key and over all columns.

    Grouping treats NULL = NULL and NaN = NaN, like a duplicate check should.
    The three counts are tagged, unioned and folded into one row lazily.
    """
    others = [c for c in raw.columns if c != key]
    parts = [
        raw.agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("rows")),
        raw.select(*others).distinct().agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("without_key")),
        raw.distinct().agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("all")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def pick(k):
        return F.max(F.when(F.col("k") == k, F.col("v")))

    return u.agg(
        (pick("rows") - pick("without_key")).cast("long").alias("duplicate_rows"),
        (pick("rows") - pick("all")).cast("long").alias("repeated_rows"),
    )


def overall_churn_rate(labelled: DataFrame, label: str = LABEL) -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(label)).cast("long").alias("churned"),
    ).select("customers", F.coalesce("churned", F.lit(0)).alias("churned"),
             F.try_divide(F.col("churned").cast("double"), F.col("customers").cast("double")).alias("churn_rate"))


def churn_rate_by_category(labelled: DataFrame, variables: Sequence[str] = PROFILE_CATEGORIES,
                           label: str = LABEL) -> DataFrame:
    """Churn rate and customer count for every non-null level of each variable."""
    levels = labelled.select(
        F.col(label),
        F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"))
                           for v in variables])),
    ).where(F.col("level").isNotNull())
    return levels.groupBy("variable", "level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(label)).cast("long").alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def _class_moment_aggs(variables, label):
    aggs = []
    for v in variables:
        x = F.col(v).cast("double")
        for cls, tag in ((1, "churned"), (0, "retained")):
            xc = F.when(F.col(label) == cls, x)
            aggs += [
                F.count(xc).alias(f"{v}__n_{tag}"),
                F.avg(xc).alias(f"{v}__mean_{tag}"),
                F.stddev_samp(xc).alias(f"{v}__std_{tag}"),
            ]
    return aggs


def class_moments(labelled: DataFrame, variables: Sequence[str] = COMPARED_VARIABLES,
                  label: str = LABEL) -> DataFrame:
    """n, mean and sample std per class and variable in one pass; diff = churned - retained."""
    wide = labelled.agg(*_class_moment_aggs(variables, label))
    structs = []
    for v in variables:

        def g(stat, v=v):
            return F.col(f"{v}__{stat}")

        structs.append(
            F.struct(
                F.lit(v).alias("variable"),
                g("n_churned").alias("n_churned"),
                g("mean_churned").alias("mean_churned"),
                g("std_churned").alias("std_churned"),
                g("n_retained").alias("n_retained"),
                g("mean_retained").alias("mean_retained"),
                g("std_retained").alias("std_retained"),
                (g("mean_churned") - g("mean_retained")).alias("diff"),
            )
        )
    rows = _rows_from_struct_array(wide, structs)
    return rows.where((F.col("n_churned") > 0) & (F.col("n_retained") > 0))


def _pooled(moments: DataFrame) -> DataFrame:
    n1 = F.col("n_churned").cast("double")
    n0 = F.col("n_retained").cast("double")
    s1 = F.coalesce(F.col("std_churned"), F.lit(0.0))
    s0 = F.coalesce(F.col("std_retained"), F.lit(0.0))
    dof = n1 + n0 - F.lit(2.0)
    sp = F.sqrt(F.try_divide((n1 - 1) * s1 * s1 + (n0 - 1) * s0 * s0, dof))
    return moments.withColumn("_df", (F.col("n_churned") + F.col("n_retained") - 2).cast("long")).withColumn("_sp", sp)


def t_test(labelled: DataFrame, variables: Sequence[str] = COMPARED_VARIABLES, label: str = LABEL) -> DataFrame:
    """Pooled-variance (equal variances) two-sample t-test, churned minus retained."""
    m = _pooled(class_moments(labelled, variables, label))
    ok = (F.col("_sp") > 0) & (F.col("_df") >= 1)
    t = F.when(
        ok,
        F.col("diff") / (F.col("_sp") * F.sqrt(F.lit(1.0) / F.col("n_churned") + F.lit(1.0) / F.col("n_retained"))),
    )
    m = m.withColumn("t_stat", t)
    return m.select(
        "variable",
        "t_stat",
        F.col("_df").alias("df"),
        F.when(ok, student_t_two_sided_p(F.col("t_stat"), F.col("_df"))).alias("p_value"),
    )


def cohens_d(labelled: DataFrame, variables: Sequence[str] = COMPARED_VARIABLES, label: str = LABEL) -> DataFrame:
    m = _pooled(class_moments(labelled, variables, label))
    return m.select(
        "variable",
        F.when(F.col("_sp") > 0, F.col("diff") / F.col("_sp")).otherwise(F.lit(0.0)).alias("cohens_d"),
    )


def significance_report(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Stars and a p-value rank for the (few) rows of :func:`t_test`."""
    small = small_table(tests.select("variable", "p_value"), 10_000, "t-test rows")
    p = F.col("p_value")
    stars = (
        F.when(p < 0.001, F.lit("***")).when(p < 0.01, F.lit("**")).when(p < alpha, F.lit("*")).otherwise(F.lit(""))
    )
    w = Window.orderBy(p.asc_nulls_last(), F.col("variable").asc())
    return small.select(
        "variable",
        "p_value",
        F.coalesce(p < alpha, F.lit(False)).alias("significant"),
        stars.alias("stars"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def _long_numeric(df: DataFrame, columns: Sequence[str], name: str = "column", extra: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *extra,
        F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in columns])),
    )


def iqr_outliers(customers: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, whisker: float = 1.5) -> DataFrame:
    """Exact quartiles, 1.5 x IQR fences and outlier counts for every numeric column.

    The customers are scanned into (column, value, rows) counts, written once;
    quartiles, fences and outlier counts come from that table, and the
    moments from one plain aggregate over the values.
    """
    long = _long_numeric(customers, columns)
    counts = cut_lineage(value_counts(long, ["column"], "value", "c"))
    quants = exact_quantiles(counts, ["column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                             counted=True, count_col="c")
    iqr = F.col("q3") - F.col("q1")
    fences = small_table(
        quants.select(
            "column", "q1", "median", "q3",
            (F.col("q1") - F.lit(whisker) * iqr).alias("lower_fence"),
            (F.col("q3") + F.lit(whisker) * iqr).alias("upper_fence"),
        ),
        10_000,
        "fence rows",
    )
    moments = small_table(
        long.where(F.col("value").isNotNull()).groupBy("column").agg(
            F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean")),
        10_000, "column moments")
    joined = counts.join(F.broadcast(fences), "column")
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    summary = joined.groupBy("column", "q1", "q3", "median", "lower_fence", "upper_fence").agg(
        F.sum("c").alias("non_null"),
        F.sum(F.when(outside, F.col("c")).otherwise(F.lit(0))).alias("outliers"),
    ).join(F.broadcast(moments), "column")
    return summary.select(
        "column", "non_null", "q1", "q3", "lower_fence", "upper_fence", "outliers",
        (F.lit(100.0) * F.col("outliers") / F.col("non_null")).alias("outlier_pct"),
        "min", "max", "mean", "median",
    )


def approx_iqr_outliers(customers: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES,
                        whisker: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable sketch (rank error at most n/accuracy); outliers counted exactly."""
    long = _long_numeric(customers, columns).where(F.col("value").isNotNull())
    quarts = long.groupBy("column").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("non_null"),
    )
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = small_table(
        quarts.select(
            "column", "non_null",
            F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
            (F.col("_q")[0] - F.lit(whisker) * iqr).alias("lower_fence"),
            (F.col("_q")[1] + F.lit(whisker) * iqr).alias("upper_fence"),
        ),
        10_000,
        "fence rows",
    )
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    counted = long.join(F.broadcast(fences), "column").groupBy(
        "column", "non_null", "q1", "q3", "lower_fence", "upper_fence"
    ).agg(F.count_if(outside).alias("outliers"))
    return counted.select(
        "column", "non_null", "q1", "q3", "lower_fence", "upper_fence", "outliers",
        (F.lit(100.0) * F.col("outliers") / F.col("non_null")).alias("outlier_pct"),
    )


def box_stats_by_group(labelled: DataFrame, variables: Sequence[str] = COMPARED_VARIABLES,
                       label: str = LABEL, whisker: float = 1.5) -> DataFrame:
    """Quartiles and whiskers of each variable per churn class, and of age per gender."""
    by_class = labelled.select(
        F.lit("label").alias("group_column"),
        F.col(label).cast("string").alias("group"),
        F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                           for v in variables])),
    )
    by_gender = labelled.where(F.col("Gender").isNotNull()).select(
        F.lit("Gender").alias("group_column"),
        F.col("Gender").alias("group"),
        F.lit("Customer_Age").alias("variable"),
        F.col("Customer_Age").cast("double").alias("value"),
    )
    long = by_class.unionByName(by_gender)
    keys = ["variable", "group_column", "group"]
    counts = cut_lineage(value_counts(long, keys, "value", "c"))
    quants = exact_quantiles(counts, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                             counted=True, count_col="c")
    iqr = F.col("q3") - F.col("q1")
    fences = small_table(
        quants.select(*keys, "n", "q1", "median", "q3",
                      (F.col("q1") - F.lit(whisker) * iqr).alias("_lo"),
                      (F.col("q3") + F.lit(whisker) * iqr).alias("_hi")),
        10_000,
        "box groups",
    )
    joined = counts.join(F.broadcast(fences), keys)
    return joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
    )


def _value_range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    r = one_row(df.agg(F.min(F.col(column).cast("double")).alias("a"),
                       F.max(F.col(column).cast("double")).alias("b")), "value range")
    return r["a"], r["b"]


def class_histogram(labelled: DataFrame, column: str = "Customer_Age", bins: int = 20,
                    label: str = LABEL) -> DataFrame:
    """Shared-bin histogram per class, normalised so each class's density integrates to 1."""
    a, b = _value_range(labelled, column)
    schema = "label int, bin int, bin_start double, bin_end double, count long, density double"
    if a is None:
        return labelled.sparkSession.createDataFrame([], schema)
    w = (b - a) / bins
    x = F.col(column).cast("double")
    k = F.least(F.lit(bins), F.floor(F.try_divide(x - F.lit(a), F.lit(w))) + F.lit(1)) if w > 0 else F.lit(1)
    counts = (
        labelled.where(F.col(column).isNotNull())
        .groupBy(F.col(label).cast("int").alias("label"), k.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    counts = small_table(counts, 10_000, "histogram bins")
    size = F.sum("count").over(Window.partitionBy("label"))
    return counts.select(
        "label", "bin",
        (F.lit(a) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
        (F.lit(a) + F.col("bin") * F.lit(w)).alias("bin_end"),
        "count",
        F.try_divide(F.col("count").cast("double"), size * F.lit(w)).alias("density"),
    )


def class_kde(labelled: DataFrame, column: str = "Customer_Age", points: int = 100,
              label: str = LABEL) -> DataFrame:
    """Gaussian kernel density per class on a shared grid, Scott's bandwidth s * n^(-1/5)."""
    a, b = _value_range(labelled, column)
    schema = "label int, point int, x double, bandwidth double, density double"
    spark = labelled.sparkSession
    if a is None:
        return spark.createDataFrame([], schema)
    vals = labelled.where(F.col(column).isNotNull()).select(
        F.col(label).cast("int").alias("label"), F.col(column).cast("double").alias("v"))
    stats = vals.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"))
    stats = small_table(stats, 1_000, "kde classes").where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    counts = vals.groupBy("label", "v").agg(F.count(F.lit(1)).alias("c"))
    step = (b - a) / points
    grid = counts.join(F.broadcast(stats), "label").select(
        "label", "v", "c", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points))).alias("point"))
    x = F.lit(a) + F.col("point") * F.lit(step)
    z = (x - F.col("v")) / F.col("h")
    kernel = F.col("c") * F.exp(-(z * z) / F.lit(2.0))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return grid.groupBy("label", "point", "n", "h").agg(F.sum(kernel).alias("_k")).select(
        "label", F.col("point").cast("int").alias("point"),
        (F.lit(a) + F.col("point") * F.lit(step)).alias("x"),
        F.col("h").alias("bandwidth"),
        (F.col("_k") / norm).alias("density"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson's r and pair count for every ordered pair of ``columns``.

    Each row is exploded into one (pair, x, y) entry per unordered pair and
    grouped by pair: the partial aggregate collapses the pairs inside each
    task, so only one small buffer per pair crosses the shuffle.  The mirror
    image of each pair reuses the same numbers.
    """
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    exploded = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                             F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                    for a, b in pairs
                ]
            )
        )
    )
    stats = exploded.groupBy("a", "b").agg(
        F.regr_count("y", "x").cast("long").alias("n"), safe_corr("x", "y").alias("correlation"))
    mirrored = stats.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "n", "correlation")
    return stats.unionByName(mirrored).select(
        F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "n", "correlation")


def target_correlations(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Pearson's r of each feature with the label, in one pass."""
    wide = df.agg(*[safe_corr(f, label).alias(f"r{i}") for i, f in enumerate(features)])
    return _rows_from_struct_array(
        wide, [F.struct(F.lit(f).alias("feature"), F.col(f"r{i}").alias("correlation")) for i, f in enumerate(features)]
    )


def top_target_correlations(labelled: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                            label: str = LABEL, k: int = 5) -> DataFrame:
    corr = target_correlations(labelled, features, label).where(F.col("correlation").isNotNull())
    corr = small_table(corr, 100_000, "feature correlations")
    w = Window.orderBy(F.abs("correlation").desc(), F.col("feature").asc())
    return corr.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "correlation").where(
        F.col("rank") <= k)


def collinear_pairs(customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                    threshold: float = 0.85) -> DataFrame:
    m = correlation_matrix(customers, features)
    return m.where((F.col("feature_a") < F.col("feature_b")) & (F.abs("correlation") > threshold)).select(
        "feature_a", "feature_b", "correlation")
