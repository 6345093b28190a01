"""Cleaning, encoding, scaling, derived features and feature selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.features import advice_feature_columns, training_feature_columns
from lapsekit.operators import prepare as PR
from lapsekit.operators import selection as SEL
from lapsekit.plans.sql_common import CLEAN_CUSTOMERS_CTE
from lapsekit.session import work_path
from lapsekit.sources.schemas import CATEGORICAL, CUSTOMER_SCHEMA, KEY, NUMERIC_FEATURES
from lapsekit.sources.tables import (
    customers,
    distinct_customers,
    read_parquet_checked,
    table_path,
)


def load_customers(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Read the raw export by its fixed 23-column schema, drop repeats, NaN to NULL, write the clean table.

    The clean table is written to ``output_path`` (overwriting; a fresh folder
    below the checkpoint root when not given) and read back, so later jobs
    start from the clean copy.
    """
    raw = read_parquet_checked(spark, table_path(tables_dir, "card_customers"), CUSTOMER_SCHEMA, "card_customers")
    clean = distinct_customers(raw)
    output_path = output_path or work_path(spark, "clean-customers")
    clean.write.mode("overwrite").parquet(output_path)
    return spark.read.schema(CUSTOMER_SCHEMA).parquet(output_path)


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table under the dashboard's display labels."""
    return PR.to_display_names(customers(spark, tables_dir))


def derive_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.derive_label(customers(spark, tables_dir))


def map_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.map_label(customers(spark, tables_dir))


def drop_leak_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.drop_leak_columns(customers(spark, tables_dir))


def sequential_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.sequential_id(customers(spark, tables_dir))


def fill_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.fill_constant(customers(spark, tables_dir))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.impute_mode(customers(spark, tables_dir))


def impute_nonzero_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.impute_nonzero_mean(customers(spark, tables_dir))


def one_hot_drop_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.one_hot_drop_first(customers(spark, tables_dir))


def align_features(spark: SparkSession, tables_dir: str, batch_card: str = "Platinum") -> DataFrame:
    """Encode one card grade's customers against levels fitted on all customers."""
    allc = customers(spark, tables_dir)
    _, levels = PR.fit_modes_and_levels(allc, CATEGORICAL)
    batch = allc.where(F.col("Card_Category") == batch_card)
    return PR.align_features(batch, levels)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.standard_scale(customers(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.minmax_scale(customers(spark, tables_dir))


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = customers(spark, tables_dir)
    return c.select(KEY, *[e.alias(n) for n, e in training_feature_columns().items()])


def advice_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = customers(spark, tables_dir)
    return c.select(KEY, *[e.alias(n) for n, e in advice_feature_columns().items()])


def fitted_preparation(spark: SparkSession, tables_dir: str):
    c = customers(spark, tables_dir)
    return c, PR.ChurnPreparation().fit(c)


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the training preparation on all customers and apply it."""
    c, model = fitted_preparation(spark, tables_dir)
    return c.select(*PR.preprocess_columns(model))


def _feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, model = fitted_preparation(spark, tables_dir)
    return SEL.feature_statistics(SEL.prepared_long(c, model))


def variance_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.variance_filter(_feature_stats(spark, tables_dir))


def target_corr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.target_corr_filter(_feature_stats(spark, tables_dir))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.select_features(_feature_stats(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_NUM = NUMERIC_FEATURES
_CAT = CATEGORICAL


def _union(parts):
    return "\nUNION ALL\n".join(parts)


LOAD_CUSTOMERS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT * EXCLUDE (Attrition_Binary) FROM customers
"""

DERIVE_LABEL_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT CLIENTNUM, Attrition_Binary FROM customers"

MAP_LABEL_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT CLIENTNUM, CAST(CASE WHEN Attrition_Flag = 'Attrited Customer' THEN 1
                            WHEN Attrition_Flag = 'Existing Customer' THEN 0 END AS INTEGER) AS label
FROM customers
"""

DROP_LEAK_COLUMNS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT * EXCLUDE (Attrition_Flag, Naive_Bayes_Classifier_1, Naive_Bayes_Classifier_2) FROM customers
"""

SEQUENTIAL_ID_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT CLIENTNUM, CAST(row_number() OVER (ORDER BY CLIENTNUM) AS BIGINT) AS seq_id FROM customers
"""

FILL_CONSTANT_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT CLIENTNUM, {', '.join(f'coalesce({c}, 0) AS {c}' for c in _NUM)} FROM customers
"""

_CAT_LONG = _union([f"SELECT CLIENTNUM, '{c}' AS c, {c} AS v FROM customers" for c in _CAT])
_MODES_CTE = f"""cat_long AS ({_CAT_LONG}),
modes AS (SELECT c, v FROM (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY n DESC, v) AS rn
                            FROM (SELECT c, v, COUNT(*) AS n FROM cat_long WHERE v IS NOT NULL GROUP BY c, v))
          WHERE rn = 1)"""

IMPUTE_MODE_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}, {_MODES_CTE}
SELECT CLIENTNUM, {', '.join(f"coalesce({c}, (SELECT v FROM modes WHERE c = '{c}')) AS {c}" for c in _CAT)}
FROM customers
"""

_MEANS_CTE = "means AS (SELECT " + ", ".join(
    f"AVG(CASE WHEN {c} <> 0 THEN CAST({c} AS DOUBLE) END) AS m_{c}" for c in _NUM) + " FROM customers)"
_IMPUTED = ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = 0 THEN m_{c} ELSE CAST({c} AS DOUBLE) END AS {c}" for c in _NUM)

IMPUTE_NONZERO_MEAN_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}, {_MEANS_CTE}
SELECT CLIENTNUM, {_IMPUTED} FROM customers, means
"""


def _one_hot_sql(source_long: str) -> str:
    return f"""levels AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS pos
            FROM (SELECT DISTINCT c, v FROM {source_long} WHERE v IS NOT NULL)),
onehot AS (SELECT l.CLIENTNUM, l.c AS "column", lv.v AS level, l.c || '_' || lv.v AS feature,
                  CAST(CASE WHEN l.v = lv.v THEN 1 ELSE 0 END AS INTEGER) AS indicator
           FROM {source_long} l JOIN levels lv ON l.c = lv.c AND lv.pos > 1)"""


ONE_HOT_DROP_FIRST_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}, cat_long AS ({_CAT_LONG}), {_one_hot_sql('cat_long')}
SELECT * FROM onehot
"""

ALIGN_FEATURES_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}, cat_long AS ({_CAT_LONG}), {_one_hot_sql('cat_long')}
SELECT o.CLIENTNUM, o.feature, o.indicator FROM onehot o
JOIN customers c ON o.CLIENTNUM = c.CLIENTNUM WHERE c.Card_Category = 'Platinum'
"""


def _scale_sql(kind: str) -> str:
    if kind == "standard":
        stats = ", ".join(f"AVG(CAST({c} AS DOUBLE)) AS a_{c}, STDDEV_POP(CAST({c} AS DOUBLE)) AS b_{c}" for c in _NUM)
        body = ", ".join(
            f"CASE WHEN {c} IS NULL THEN NULL WHEN b_{c} = 0 THEN 0.0 ELSE ({c} - a_{c}) / b_{c} END AS {c}" for c in _NUM)
    else:
        stats = ", ".join(f"MIN(CAST({c} AS DOUBLE)) AS a_{c}, MAX(CAST({c} AS DOUBLE)) AS b_{c}" for c in _NUM)
        body = ", ".join(
            f"CASE WHEN {c} IS NULL THEN NULL WHEN b_{c} = a_{c} THEN 0.0 ELSE ({c} - a_{c}) / (b_{c} - a_{c}) END AS {c}"
            for c in _NUM)
    return f"WITH {CLEAN_CUSTOMERS_CTE}, s AS (SELECT {stats} FROM customers) SELECT CLIENTNUM, {body} FROM customers, s"


STANDARD_SCALE_SQL = _scale_sql("standard")
MINMAX_SCALE_SQL = _scale_sql("minmax")

ENGINEER_FEATURES_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT CLIENTNUM,
       CASE WHEN Total_Ct_Chng_Q4_Q1 + 1 <> 0 THEN Total_Trans_Ct / (Total_Ct_Chng_Q4_Q1 + 1) END AS Trans_Change_Ratio,
       Months_Inactive_12_mon * Avg_Utilization_Ratio AS Inactivity_Score,
       CAST(0.4 AS DOUBLE) * Total_Trans_Amt + CAST(0.4 AS DOUBLE) * Total_Trans_Ct
         - CAST(0.2 AS DOUBLE) * Months_Inactive_12_mon AS Engagement_Score,
       CAST(CASE WHEN coalesce(Avg_Utilization_Ratio, 0) < 0 OR coalesce(Avg_Utilization_Ratio, 0) > 1 THEN NULL
                 WHEN coalesce(Avg_Utilization_Ratio, 0) <= 0.3 THEN 0
                 WHEN coalesce(Avg_Utilization_Ratio, 0) <= 0.6 THEN 1 ELSE 2 END AS INTEGER) AS Utilization_Risk_Level
FROM customers
"""


def _ln1p(x: str) -> str:
    return f"CASE WHEN 1 + ({x}) > 0 THEN ln(1 + ({x})) END"


ADVICE_FEATURES_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT CLIENTNUM,
       {_ln1p('CAST(Total_Trans_Amt AS DOUBLE) * Total_Trans_Ct')} AS Activity_Index,
       {_ln1p('CASE WHEN Total_Trans_Ct + 1 <> 0 THEN CAST(Total_Trans_Amt AS DOUBLE) / (Total_Trans_Ct + 1) END')} AS Avg_Transaction_Amount,
       CAST(0.4 AS DOUBLE) * Avg_Utilization_Ratio + CAST(0.6 AS DOUBLE) * {_ln1p('CAST(Total_Revolving_Bal AS DOUBLE)')} AS Risk_Score,
       Months_Inactive_12_mon * Avg_Utilization_Ratio AS Inactivity_Score
FROM customers
"""

_FILLED_LONG = f"""filled_long AS (SELECT cl.CLIENTNUM, cl.c, coalesce(cl.v, m.v) AS v
                  FROM cat_long cl LEFT JOIN modes m ON cl.c = m.c)"""

_PREPARED_CTES = f"""{CLEAN_CUSTOMERS_CTE}, {_MODES_CTE}, {_MEANS_CTE}, {_FILLED_LONG},
{_one_hot_sql('filled_long')},
imputed AS (SELECT CLIENTNUM, Attrition_Binary, {_IMPUTED} FROM customers, means)"""

PREPROCESS_SQL = f"""
WITH {_PREPARED_CTES},
maps AS (SELECT CLIENTNUM, map_from_entries(list(struct_pack(k := feature, v := indicator))) AS indicators
         FROM onehot GROUP BY CLIENTNUM)
SELECT i.CLIENTNUM, {', '.join('i.' + c for c in _NUM)}, m.indicators, i.Attrition_Binary
FROM imputed i LEFT JOIN maps m USING (CLIENTNUM)
"""

_FEATURE_LONG = f"""feature_long AS (
  {_union([f"SELECT CLIENTNUM, '{c}' AS feature, {c} AS value, Attrition_Binary FROM imputed" for c in _NUM])}
  UNION ALL
  SELECT o.CLIENTNUM, o.feature, CAST(o.indicator AS DOUBLE), i.Attrition_Binary FROM onehot o JOIN imputed i USING (CLIENTNUM)),
stats AS (SELECT feature, VAR_SAMP(value) AS variance,
                 CASE WHEN regr_sxx(Attrition_Binary, value) * regr_syy(Attrition_Binary, value) > 0
                      THEN regr_sxy(Attrition_Binary, value) / sqrt(regr_sxx(Attrition_Binary, value) * regr_syy(Attrition_Binary, value))
                 END AS correlation
          FROM feature_long GROUP BY feature)"""

VARIANCE_FILTER_SQL = f"""
WITH {_PREPARED_CTES}, {_FEATURE_LONG}
SELECT feature, variance, variance <= 0.0001 AS dropped FROM stats
"""

TARGET_CORR_FILTER_SQL = f"""
WITH {_PREPARED_CTES}, {_FEATURE_LONG}
SELECT feature, correlation, coalesce(abs(correlation) < 0.01, false) AS dropped FROM stats
"""

SELECT_FEATURES_SQL = f"""
WITH {_PREPARED_CTES}, {_FEATURE_LONG}
SELECT feature, variance, correlation,
       NOT (coalesce(variance <= 0.0001, false) OR coalesce(abs(correlation) < 0.01, false)) AS kept
FROM stats
"""
