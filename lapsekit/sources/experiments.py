"""Reading and writing experiment logs (CSV or Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.schemas import EXPERIMENT_SCHEMA

REQUIRED = ["roc_auc", "pr_auc", "f1", "recall", "precision"]


def read_experiments(spark: SparkSession, path: str, required=REQUIRED) -> DataFrame:
    """Read an experiment log; empty cells are missing values; raise if a required column is absent.

    CSV logs are read as text and cast column by column, so a budget written
    as ``240.0`` and a blank strategy both load; absent optional columns are NULL.
    """
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise ValueError(f"experiment log lacks column(s): {', '.join(missing)}")
    cols = []
    for f in EXPERIMENT_SCHEMA.fields:
        if f.name in raw.columns:
            c = F.col(f.name)
            if f.dataType.simpleString() == "int":
                c = c.cast("double").cast("int")
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in raw.columns if c not in EXPERIMENT_SCHEMA.fieldNames()]
    return raw.select(*cols, *extra)


def write_experiments(df: DataFrame, path: str) -> None:
    """Write a headed CSV log (one file), replacing what was there."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
