"""Validation and feature derivation for scoring requests from the new-customer form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.features import advice_feature_columns
from lapsekit.sources.schemas import FORM_BOUNDS, FORM_INPUTS, KEY


def first_failing_input(bounds=FORM_BOUNDS) -> Column:
    """Name of the first input that is NULL, NaN or outside its inclusive bounds; NULL when all pass."""
    out = None
    for name, lo, hi in bounds:
        x = F.col(name).cast("double")
        bad = x.isNull() | F.isnan(x) | (x < F.lit(float(lo))) | (x > F.lit(float(hi)))
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    return out


def distinct_requests(requests: DataFrame) -> DataFrame:
    """A redelivered request repeats its request_id and every value, so one row per id is exact."""
    return requests.dropDuplicates(["request_id"])


def validate(requests: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing input) and ``valid``."""
    return requests.withColumn("reason", first_failing_input()).withColumn("valid", F.col("reason").isNull())


def advice_features(valid_requests: DataFrame) -> DataFrame:
    return valid_requests.select("request_id", KEY, "entered_at",
                                 *[e.alias(n) for n, e in advice_feature_columns().items()])


def stored_form_inputs(customers: DataFrame, requests: DataFrame, key: str = KEY) -> DataFrame:
    """The stored form inputs of customers named in requests (each customer once)."""
    keys = requests.where(F.col(key).isNotNull()).select(key).distinct()
    return customers.join(keys, key, "left_semi").select(key, *FORM_INPUTS)
