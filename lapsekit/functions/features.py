"""Derived customer features as native column expressions.

Training features: transaction change ratio, inactivity score, engagement
score and utilisation risk level.  Advice features: activity index, average
transaction amount, risk score (and the shared inactivity score).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _by_name(name: str) -> Column:
    return F.col(name)


def trans_change_ratio(c=_by_name) -> Column:
    return F.try_divide(c("Total_Trans_Ct").cast("double"), c("Total_Ct_Chng_Q4_Q1").cast("double") + F.lit(1.0))


def inactivity_score(c=_by_name) -> Column:
    return c("Months_Inactive_12_mon").cast("double") * c("Avg_Utilization_Ratio").cast("double")


def engagement_score(c=_by_name) -> Column:
    return (
        F.lit(0.4) * c("Total_Trans_Amt").cast("double")
        + F.lit(0.4) * c("Total_Trans_Ct").cast("double")
        - F.lit(0.2) * c("Months_Inactive_12_mon").cast("double")
    )


def utilization_risk_level(c=_by_name) -> Column:
    """0 for [0, 0.3], 1 for (0.3, 0.6], 2 for (0.6, 1]; NULL counts as 0; outside [0, 1] is NULL."""
    u = F.coalesce(F.nanvl(c("Avg_Utilization_Ratio").cast("double"), F.lit(None).cast("double")), F.lit(0.0))
    return (
        F.when((u < 0.0) | (u > 1.0), F.lit(None))
        .when(u <= 0.3, F.lit(0))
        .when(u <= 0.6, F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def activity_index(c=_by_name) -> Column:
    return F.log1p(c("Total_Trans_Amt").cast("double") * c("Total_Trans_Ct").cast("double"))


def avg_transaction_amount(c=_by_name) -> Column:
    return F.log1p(F.try_divide(c("Total_Trans_Amt").cast("double"), c("Total_Trans_Ct").cast("double") + F.lit(1.0)))


def risk_score(c=_by_name) -> Column:
    return F.lit(0.4) * c("Avg_Utilization_Ratio").cast("double") + F.lit(0.6) * F.log1p(c("Total_Revolving_Bal").cast("double"))


TRAINING_FEATURES = {
    "Trans_Change_Ratio": trans_change_ratio,
    "Inactivity_Score": inactivity_score,
    "Engagement_Score": engagement_score,
    "Utilization_Risk_Level": utilization_risk_level,
}

ADVICE_FEATURES = {
    "Activity_Index": activity_index,
    "Avg_Transaction_Amount": avg_transaction_amount,
    "Risk_Score": risk_score,
    "Inactivity_Score": inactivity_score,
}


def training_feature_columns(c=_by_name) -> dict[str, Column]:
    """The four training features; ``c`` maps an input name to the column to use."""
    return {name: make(c) for name, make in TRAINING_FEATURES.items()}


def advice_feature_columns(c=_by_name) -> dict[str, Column]:
    return {name: make(c) for name, make in ADVICE_FEATURES.items()}
