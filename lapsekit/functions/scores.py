"""Score scales: risk tiers, advice tiers, rescaling, F2 and the meta score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-level dashboard risk tiers and their lower cutoffs (inclusive).
RISK_TIERS = [("danger", 0.8), ("caution", 0.6), ("safe", 0.4)]
RISK_TIER_DEFAULT = "normal"
AT_RISK_TIERS = ["danger", "caution"]

# Three-level advice tiers and their lower cutoffs (exclusive).
ADVICE_TIERS = [("high", 0.7), ("medium", 0.4)]
ADVICE_TIER_DEFAULT = "low"


def no_nan(c: Column) -> Column:
    """NaN becomes NULL, so comparisons behave as for a missing value."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def risk_tier(p: Column) -> Column:
    p = no_nan(p)
    out = None
    for name, cutoff in RISK_TIERS:
        out = (F.when(p >= cutoff, F.lit(name)) if out is None else out.when(p >= cutoff, F.lit(name)))
    return out.otherwise(F.lit(RISK_TIER_DEFAULT))


def is_at_risk(tier: Column) -> Column:
    return tier.isin(*AT_RISK_TIERS)


def rescale_probability(p: Column, offset: float = 0.15, slope: float = 0.7,
                        low: float = 0.01, high: float = 0.99) -> Column:
    """offset + slope * p clipped to [low, high]; NULL stays NULL."""
    q = F.lit(offset) + F.lit(slope) * no_nan(p)
    return F.when(q.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(q, F.lit(low)), F.lit(high)))


def advice_tier(q: Column) -> Column:
    q = no_nan(q)
    out = None
    for name, cutoff in ADVICE_TIERS:
        out = (F.when(q > cutoff, F.lit(name)) if out is None else out.when(q > cutoff, F.lit(name)))
    return out.otherwise(F.lit(ADVICE_TIER_DEFAULT))


def f2_score(precision: Column, recall: Column) -> Column:
    """5PR / (4P + R), and 0 when P + R = 0."""
    return F.when(precision + recall == 0, F.lit(0.0)).otherwise(
        F.lit(5.0) * precision * recall / (F.lit(4.0) * precision + recall)
    )


def meta_score(f2: Column, pr_auc: Column, roc_auc: Column) -> Column:
    return F.lit(0.5) * f2 + F.lit(0.3) * pr_auc + F.lit(0.2) * roc_auc
