"""Exploratory profile of the customer table and churned-versus-retained tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators import profile as P
from lapsekit.plans.sql_common import CLEAN_CUSTOMERS_CTE
from lapsekit.sources.schemas import COMPARED_VARIABLES, LABEL, NUMERIC_FEATURES
from lapsekit.sources.tables import customers, raw_customers


def labelled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_label(customers(spark, tables_dir))


def churn_eda_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every report table of the exploratory analysis; returns an index of what was written.

    The clean customer table is written once and every report reads that
    copy, so the raw export is scanned and de-duplicated a single time.
    """
    from lapsekit.session import work_path
    from lapsekit.sources.schemas import CUSTOMER_SCHEMA

    out = output_dir or work_path(spark, "churn-eda-report")
    customers(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/customers")
    clean = spark.read.schema(CUSTOMER_SCHEMA).parquet(f"{out}/customers")
    labelled = P.with_label(clean)
    raw = raw_customers(spark, tables_dir)
    tests = P.t_test(labelled)
    reports = {
        "table_profile": P.table_profile(raw),
        "unknown_audit": P.unknown_audit(clean),
        "unknown_cell_rate": P.unknown_cell_rate(clean),
        "duplicate_rows": P.duplicate_rows(raw),
        "overall_churn_rate": P.overall_churn_rate(labelled),
        "churn_rate_by_category": P.churn_rate_by_category(labelled),
        "class_moments": P.class_moments(labelled),
        "t_test": tests,
        "cohens_d": P.cohens_d(labelled),
        "significance_report": P.significance_report(tests),
        "iqr_outliers": P.iqr_outliers(clean),
        "box_stats_by_group": P.box_stats_by_group(labelled),
        "class_histogram": P.class_histogram(labelled),
        "class_kde": P.class_kde(labelled),
        "correlation_matrix": P.correlation_matrix(labelled, NUMERIC_FEATURES + [LABEL]),
        "top_target_correlations": P.top_target_correlations(labelled),
        "collinear_pairs": P.collinear_pairs(clean),
    }
    index = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "report string, rows long, path string")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_profile(raw_customers(spark, tables_dir))


def unknown_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unknown_audit(customers(spark, tables_dir))


def unknown_cell_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unknown_cell_rate(customers(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_rows(raw_customers(spark, tables_dir))


def overall_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.overall_churn_rate(labelled_customers(spark, tables_dir))


def churn_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.churn_rate_by_category(labelled_customers(spark, tables_dir))


def class_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_moments(labelled_customers(spark, tables_dir))


def t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.t_test(labelled_customers(spark, tables_dir))


def cohens_d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cohens_d(labelled_customers(spark, tables_dir))


def significance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.significance_report(P.t_test(labelled_customers(spark, tables_dir)))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.iqr_outliers(customers(spark, tables_dir))


def approx_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_iqr_outliers(customers(spark, tables_dir))


def box_stats_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.box_stats_by_group(labelled_customers(spark, tables_dir))


def class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_histogram(labelled_customers(spark, tables_dir))


def class_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_kde(labelled_customers(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.correlation_matrix(labelled_customers(spark, tables_dir), NUMERIC_FEATURES + [LABEL])


def top_target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_target_correlations(labelled_customers(spark, tables_dir))


def collinear_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.collinear_pairs(customers(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_VARS8 = COMPARED_VARIABLES
_NUM14 = NUMERIC_FEATURES


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT CLIENTNUM) AS BIGINT) AS customers,
       CAST(23 AS INTEGER) AS columns, CAST(6 AS INTEGER) AS string_columns, CAST(17 AS INTEGER) AS numeric_columns
FROM card_customers
"""

UNKNOWN_AUDIT_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
n AS (SELECT COUNT(*) AS customers FROM customers),
u AS ({_union([f"SELECT '{c}' AS \"column\", CAST(COUNT(*) FILTER (WHERE lower({c}) = 'unknown') AS BIGINT) AS unknown_count FROM customers"
               for c in ['Attrition_Flag', 'Gender', 'Education_Level', 'Marital_Status', 'Income_Category', 'Card_Category']])})
SELECT "column", unknown_count, 100.0 * unknown_count / customers AS unknown_pct FROM u, n WHERE unknown_count > 0
"""

UNKNOWN_CELL_RATE_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
u AS (SELECT COUNT(*) AS customers,
             {' + '.join(f"COUNT(*) FILTER (WHERE lower({c}) = 'unknown')" for c in ['Attrition_Flag', 'Gender', 'Education_Level', 'Marital_Status', 'Income_Category', 'Card_Category'])} AS cells_unknown
      FROM customers)
SELECT CAST(cells_unknown AS BIGINT) AS unknown_cells, CAST(customers * 23 AS BIGINT) AS cells,
       100.0 * cells_unknown / (customers * 23.0) AS unknown_pct FROM u
"""

DUPLICATE_ROWS_SQL = """
SELECT CAST((SELECT COUNT(*) FROM card_customers) -
            (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (CLIENTNUM) FROM card_customers)) AS BIGINT) AS duplicate_rows,
       CAST((SELECT COUNT(*) FROM card_customers) -
            (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM card_customers)) AS BIGINT) AS repeated_rows
"""

OVERALL_CHURN_RATE_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT CAST(COUNT(*) AS BIGINT) AS customers, CAST(SUM(Attrition_Binary) AS BIGINT) AS churned,
       SUM(Attrition_Binary) / COUNT(*) AS churn_rate
FROM customers
"""

CHURN_RATE_BY_CATEGORY_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
levels AS ({_union([f"SELECT '{v}' AS variable, CAST({v} AS VARCHAR) AS level, Attrition_Binary FROM customers"
                    for v in P.PROFILE_CATEGORIES])})
SELECT variable, level, CAST(COUNT(*) AS BIGINT) AS customers, CAST(SUM(Attrition_Binary) AS BIGINT) AS churned,
       SUM(Attrition_Binary) / COUNT(*) AS churn_rate
FROM levels WHERE level IS NOT NULL GROUP BY variable, level
"""


def _moments_sql(v: str) -> str:
    x = f"CAST({v} AS DOUBLE)"
    return (
        f"SELECT '{v}' AS variable, "
        f"COUNT({x}) FILTER (WHERE Attrition_Binary = 1) AS n_churned, "
        f"AVG({x}) FILTER (WHERE Attrition_Binary = 1) AS mean_churned, "
        f"STDDEV_SAMP({x}) FILTER (WHERE Attrition_Binary = 1) AS std_churned, "
        f"COUNT({x}) FILTER (WHERE Attrition_Binary = 0) AS n_retained, "
        f"AVG({x}) FILTER (WHERE Attrition_Binary = 0) AS mean_retained, "
        f"STDDEV_SAMP({x}) FILTER (WHERE Attrition_Binary = 0) AS std_retained FROM customers"
    )


_MOMENTS_CTE = f"{CLEAN_CUSTOMERS_CTE}, m AS ({_union([_moments_sql(v) for v in _VARS8])})"

CLASS_MOMENTS_SQL = f"""
WITH {_MOMENTS_CTE}
SELECT variable, CAST(n_churned AS BIGINT) AS n_churned, mean_churned, std_churned,
       CAST(n_retained AS BIGINT) AS n_retained, mean_retained, std_retained, mean_churned - mean_retained AS diff
FROM m WHERE n_churned > 0 AND n_retained > 0
"""

COHENS_D_SQL = f"""
WITH {_MOMENTS_CTE},
p AS (SELECT variable, mean_churned - mean_retained AS diff,
             sqrt(((n_churned - 1) * coalesce(std_churned, 0) ^ 2 + (n_retained - 1) * coalesce(std_retained, 0) ^ 2)
                  / NULLIF(n_churned + n_retained - 2, 0)) AS sp
      FROM m WHERE n_churned > 0 AND n_retained > 0)
SELECT variable, CASE WHEN sp > 0 THEN diff / sp ELSE 0.0 END AS cohens_d FROM p
"""


def _quartile_sql(source: str, keys: str) -> str:
    return (
        f"SELECT {keys}, COUNT(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, "
        f"quantile_cont(value, 0.75) AS q3 FROM {source} GROUP BY {keys}"
    )


IQR_OUTLIERS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
long AS ({_union([f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM customers WHERE {c} IS NOT NULL" for c in _NUM14])}),
q AS ({_quartile_sql('long', '"column"')}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f."column", CAST(COUNT(*) AS BIGINT) AS non_null, f.q1, f.q3, f.lower_fence, f.upper_fence,
       CAST(COUNT(*) FILTER (WHERE value < f.lower_fence OR value > f.upper_fence) AS BIGINT) AS outliers,
       100.0 * COUNT(*) FILTER (WHERE value < f.lower_fence OR value > f.upper_fence) / COUNT(*) AS outlier_pct,
       MIN(value) AS min, MAX(value) AS max, AVG(value) AS mean, f.median
FROM long JOIN f USING ("column")
GROUP BY f."column", f.q1, f.q3, f.lower_fence, f.upper_fence, f.median
"""

BOX_STATS_BY_GROUP_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
long AS ({_union([f"SELECT '{v}' AS variable, 'label' AS group_column, CAST(Attrition_Binary AS VARCHAR) AS \"group\", CAST({v} AS DOUBLE) AS value FROM customers WHERE {v} IS NOT NULL" for v in _VARS8]
                 + ["SELECT 'Customer_Age', 'Gender', Gender, CAST(Customer_Age AS DOUBLE) FROM customers WHERE Gender IS NOT NULL AND Customer_Age IS NOT NULL"])}),
q AS ({_quartile_sql('long', 'variable, group_column, "group"')})
SELECT q.variable, q.group_column, q."group", CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       MIN(value) FILTER (WHERE value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(value) FILTER (WHERE value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM long JOIN q USING (variable, group_column, "group")
GROUP BY q.variable, q.group_column, q."group", q.n, q.q1, q.median, q.q3
"""

CLASS_HISTOGRAM_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
r AS (SELECT CAST(MIN(Customer_Age) AS DOUBLE) AS a, CAST(MAX(Customer_Age) AS DOUBLE) AS b FROM customers),
v AS (SELECT Attrition_Binary AS label, CAST(Customer_Age AS DOUBLE) AS x, a, (b - a) / 20.0 AS w
      FROM customers, r WHERE Customer_Age IS NOT NULL),
c AS (SELECT label, CAST(LEAST(20, FLOOR((x - a) / w) + 1) AS INTEGER) AS bin, a, w, COUNT(*) AS count
      FROM v GROUP BY ALL)
SELECT label, bin, a + (bin - 1) * w AS bin_start, a + bin * w AS bin_end, CAST(count AS BIGINT) AS count,
       count / (SUM(count) OVER (PARTITION BY label) * w) AS density
FROM c
"""

CLASS_KDE_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
r AS (SELECT CAST(MIN(Customer_Age) AS DOUBLE) AS a, CAST(MAX(Customer_Age) AS DOUBLE) AS b FROM customers),
v AS (SELECT Attrition_Binary AS label, CAST(Customer_Age AS DOUBLE) AS x FROM customers WHERE Customer_Age IS NOT NULL),
s AS (SELECT label, COUNT(*) AS n, STDDEV_SAMP(x) AS sd FROM v GROUP BY label HAVING COUNT(*) >= 2 AND STDDEV_SAMP(x) > 0),
h AS (SELECT label, n, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT range AS point FROM range(0, 101))
SELECT h.label, CAST(g.point AS INTEGER) AS point, r.a + g.point * (r.b - r.a) / 100 AS x, h.h AS bandwidth,
       SUM(exp(-pow((r.a + g.point * (r.b - r.a) / 100 - v.x) / h.h, 2) / 2)) / (h.n * h.h * sqrt(2 * pi())) AS density
FROM h JOIN v USING (label), g, r
GROUP BY h.label, g.point, r.a, r.b, h.h, h.n
"""


def _pair_sql(a: str, b: str) -> str:
    x = f"CAST({a} AS DOUBLE)"
    y = f"CAST({b} AS DOUBLE)"
    return (
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST(regr_count({y}, {x}) AS BIGINT) AS n, "
        f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS correlation FROM customers"
    )


CORRELATION_MATRIX_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
{_union([_pair_sql(a, b) for a in _NUM14 + ['Attrition_Binary'] for b in _NUM14 + ['Attrition_Binary']])}
"""

TOP_TARGET_CORRELATIONS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
c AS ({_union([_pair_sql(f, 'Attrition_Binary') for f in _NUM14])})
SELECT CAST(rank AS INTEGER) AS rank, feature, correlation FROM (
  SELECT feature_a AS feature, correlation,
         row_number() OVER (ORDER BY abs(correlation) DESC, feature_a) AS rank
  FROM c WHERE correlation IS NOT NULL) WHERE rank <= 5
"""

COLLINEAR_PAIRS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
c AS ({_union([_pair_sql(a, b) for i, a in enumerate(_NUM14) for b in _NUM14 if a < b])})
SELECT feature_a, feature_b, correlation FROM c WHERE abs(correlation) > 0.85
"""
