"""Customer advice texts: tier headlines, warning notes and retention actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsekit.functions.scores import no_nan

# Headline per advice tier.
HEADLINES = {
    "high": "High churn risk: act now.",
    "medium": "Moderate churn risk: keep watching.",
    "low": "Relatively stable customer.",
}

# Warning rules in their fixed order: (column, comparison, threshold, note).
FEEDBACK_RULES = [
    ("Avg_Utilization_Ratio", ">", 0.6, "High credit use may signal financial stress."),
    ("Months_Inactive_12_mon", ">", 3, "Long inactivity: interest has dropped."),
    ("Total_Ct_Chng_Q4_Q1", "<", 0.8, "Transaction frequency has fallen."),
    ("Contacts_Count_12_mon", ">", 3, "More service contacts: possible dissatisfaction."),
    ("Total_Trans_Ct", ">", 60, "Many transactions: loyalty potential."),
]

# Ordered retention actions per advice tier.
ACTION_PLANS = {
    "high": [
        "Assign a VIP counsellor now",
        "Offer a tailored benefit or limit change",
        "Call back to resolve complaints",
        "Send a re-engagement campaign",
    ],
    "medium": [
        "Send a reminder",
        "Offer points or a coupon",
        "Recommend offers to restore usage",
    ],
    "low": [
        "Offer the loyalty programme",
        "Recommend services automatically",
        "Keep long-term benefits",
    ],
}


def _literal_by_tier(tier: Column, values: dict) -> Column:
    out = None
    for name, value in values.items():
        lit = F.array(*[F.lit(v) for v in value]) if isinstance(value, list) else F.lit(value)
        out = F.when(tier == name, lit) if out is None else out.when(tier == name, lit)
    return out


def feedback(tier: Column) -> Column:
    """Tier headline followed by each applicable note; NULL or NaN inputs make a rule false."""
    notes = []
    for column, op, threshold, note in FEEDBACK_RULES:
        x = no_nan(F.col(column))
        cond = (x > threshold) if op == ">" else (x < threshold)
        notes.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(note)))
    return F.array_compact(F.array(_literal_by_tier(tier, HEADLINES), *notes))


def action_plan(tier: Column) -> Column:
    return _literal_by_tier(tier, ACTION_PLANS)
