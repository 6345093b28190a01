"""Shared SQL fragments (DuckDB dialect) describing the clean customer view."""

from __future__ import annotations

from pyspark.sql import types as T

from lapsekit.sources.schemas import CUSTOMER_SCHEMA


def _clean_column(field: T.StructField) -> str:
    if isinstance(field.dataType, T.DoubleType):
        # Text comparison: DuckDB folds an isnan() test on a Parquet column away.
        return f"CASE WHEN CAST({field.name} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {field.name} END AS {field.name}"
    return field.name


def clean_customers_sql(table: str, name: str) -> str:
    """One row per customer key, NaN read as NULL, plus the 0/1 churn label."""
    return (
        f"{name} AS (SELECT "
        + ", ".join(_clean_column(f) for f in CUSTOMER_SCHEMA.fields)
        + ", CAST(CASE WHEN Attrition_Flag = 'Attrited Customer' THEN 1 ELSE 0 END AS INTEGER) AS Attrition_Binary"
        + f" FROM (SELECT DISTINCT ON (CLIENTNUM) * FROM {table} ORDER BY CLIENTNUM))"
    )


CLEAN_CUSTOMERS_CTE = clean_customers_sql("card_customers", "customers")
