"""Churn label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsekit.sources.schemas import FLAG

ATTRITED = "Attrited Customer"
EXISTING = "Existing Customer"


def churn_label(flag: str = FLAG) -> Column:
    """1 when the flag is exactly 'Attrited Customer', else 0 (also for NULL)."""
    return F.col(flag).eqNullSafe(F.lit(ATTRITED)).cast("int")


def strict_label(flag: str = FLAG) -> Column:
    """1 for 'Attrited Customer', 0 for 'Existing Customer', NULL for anything else."""
    c = F.col(flag)
    return F.when(c == ATTRITED, F.lit(1)).when(c == EXISTING, F.lit(0)).cast("int")
