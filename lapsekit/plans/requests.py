"""Batch jobs over the scoring-request table: validation, features and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import requests as Q
from lapsekit.plans.sql_common import CLEAN_CUSTOMERS_CTE
from lapsekit.session import work_path
from lapsekit.sources.schemas import FORM_BOUNDS, FORM_INPUTS
from lapsekit.sources.tables import customers, read_table


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate(Q.distinct_requests(read_table(spark, tables_dir, "score_requests")))


def validate_score_requests(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid flag and first failing input per request; invalid requests go to a quarantine table."""
    checked = checked_requests(spark, tables_dir)
    quarantine_path = quarantine_path or work_path(spark, "request-quarantine")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    return checked.select("request_id", "valid", "reason")


def request_advice_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.advice_features(checked_requests(spark, tables_dir).where(F.col("valid")))


def lookup_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.stored_form_inputs(customers(spark, tables_dir), read_table(spark, tables_dir, "score_requests"))


# ---------------------------------------------------------------- reference SQL


def _reason_sql() -> str:
    parts = []
    for name, lo, hi in FORM_BOUNDS:
        x = f"CAST({name} AS DOUBLE)"
        parts.append(f"WHEN {name} IS NULL OR CAST({name} AS VARCHAR) IN ('nan', '-nan') OR {x} < {lo} OR {x} > {hi} "
                     f"THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


CHECKED_CTE = f"""req AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
chk AS (SELECT *, {_reason_sql()} AS reason FROM req)"""

VALIDATE_SCORE_REQUESTS_SQL = f"WITH {CHECKED_CTE} SELECT request_id, reason IS NULL AS valid, reason FROM chk"


def _ln1p(x: str) -> str:
    return f"CASE WHEN 1 + ({x}) > 0 THEN ln(1 + ({x})) END"


REQUEST_ADVICE_FEATURES_SQL = f"""
WITH {CHECKED_CTE}
SELECT request_id, CLIENTNUM, entered_at,
       {_ln1p('CAST(Total_Trans_Amt AS DOUBLE) * Total_Trans_Ct')} AS Activity_Index,
       {_ln1p('CAST(Total_Trans_Amt AS DOUBLE) / (Total_Trans_Ct + 1)')} AS Avg_Transaction_Amount,
       CAST(0.4 AS DOUBLE) * Avg_Utilization_Ratio + CAST(0.6 AS DOUBLE) * {_ln1p('CAST(Total_Revolving_Bal AS DOUBLE)')} AS Risk_Score,
       Months_Inactive_12_mon * Avg_Utilization_Ratio AS Inactivity_Score
FROM chk WHERE reason IS NULL
"""

LOOKUP_CUSTOMER_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT CLIENTNUM, {', '.join(FORM_INPUTS)} FROM customers
WHERE CLIENTNUM IN (SELECT CLIENTNUM FROM score_requests WHERE CLIENTNUM IS NOT NULL)
"""
