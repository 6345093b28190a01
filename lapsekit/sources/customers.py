"""Readers of the customer export in its CSV or Parquet form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.sources.schemas import CUSTOMER_SCHEMA
from lapsekit.sources.tables import distinct_customers, read_csv_checked, read_parquet_checked


def read_customers(spark: SparkSession, path: str, fmt: str | None = None, clean: bool = True) -> DataFrame:
    """Read a customer export (headed CSV or Parquet) with the fixed 23-column schema.

    A missing or mistyped column fails the read.  With ``clean`` the result
    has one row per customer and NaN read as NULL.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = read_csv_checked(spark, path, CUSTOMER_SCHEMA, "customer export")
    elif fmt == "parquet":
        raw = read_parquet_checked(spark, path, CUSTOMER_SCHEMA, "customer export")
    else:
        raise ValueError(f"unsupported customer export format {fmt!r}")
    return distinct_customers(raw) if clean else raw
