"""Statistical expressions that stay inside Spark's aggregate and codegen paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson's r over rows where both sides are non-null; NULL when either is constant.

    ``corr`` raises on a zero variance under ANSI mode; the regression
    aggregates give the same value and a NULL instead.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x = x.cast("double")
    y = y.cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t: I(df/(df+t^2); df/2, 1/2).

    The regularised incomplete beta function comes from commons-math, which
    ships with Spark; it is evaluated once per result row.
    """
    d = df.cast("double")
    x = d / (d + t * t)
    p = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        d / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    return F.when(t.isNull() | df.isNull() | (df < 1), F.lit(None).cast("double")).otherwise(p)
