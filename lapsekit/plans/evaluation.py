"""Evaluation jobs over the out-of-fold prediction log, and split jobs over customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators import metrics as M
from lapsekit.operators import split as SP
from lapsekit.operators.profile import with_label
from lapsekit.plans.sql_common import CLEAN_CUSTOMERS_CTE
from lapsekit.sources.schemas import KEY, LABEL
from lapsekit.sources.tables import customers, read_table

VOTE_WEIGHTS = {"forest": 1.0, "boosted": 2.0, "leafcapped": 2.0}


def fold_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fold_predictions")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_metrics(fold_predictions(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_auc(fold_predictions(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.average_precision(fold_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(fold_predictions(spark, tables_dir))


def fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fold_metrics(fold_predictions(spark, tables_dir))


def cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.cv_summary(M.fold_metrics(fold_predictions(spark, tables_dir)))


def best_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.best_fold(M.fold_metrics(fold_predictions(spark, tables_dir)))


def choose_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability cut-off with the best F2 score per run and learner, over all folds."""
    return M.best_threshold(fold_predictions(spark, tables_dir), ["run_id", "learner"])


def soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.soft_vote(fold_predictions(spark, tables_dir), VOTE_WEIGHTS)


def hard_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hard_vote(fold_predictions(spark, tables_dir), VOTE_WEIGHTS)


def kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.kfold(customers(spark, tables_dir).select(KEY)).select(KEY, "fold")


def stratified_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = with_label(customers(spark, tables_dir)).select(KEY, LABEL)
    return SP.stratified_kfold(labelled).select(KEY, labelled[LABEL].alias("label"), "fold")


def random_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.random_holdout(customers(spark, tables_dir).select(KEY)).select(KEY, "is_test")


def stratified_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = with_label(customers(spark, tables_dir)).select(KEY, LABEL)
    return SP.stratified_holdout(labelled).select(KEY, labelled[LABEL].alias("label"), "is_test")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.class_weights(with_label(customers(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL

_GROUP = "run_id, learner, fold"

CONFUSION_CTE = f"""c AS (SELECT {_GROUP}, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE probability > 0.5 AND label = 1) AS tp,
         COUNT(*) FILTER (WHERE probability > 0.5 AND label <> 1) AS fp,
         COUNT(*) FILTER (WHERE probability <= 0.5 AND label <> 1) AS tn,
         COUNT(*) FILTER (WHERE probability <= 0.5 AND label = 1) AS fn
  FROM fold_predictions GROUP BY {_GROUP}),
t AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
                (tp + tn) / rows AS accuracy FROM c),
m AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM t)"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {CONFUSION_CTE}
SELECT {_GROUP}, CAST(rows AS BIGINT) AS rows, accuracy, precision, recall, f1 FROM m
"""

# Pairwise definition: positives ranked above negatives, ties half; and step-wise precision at each threshold.
RANKING_CTE = f"""s AS (SELECT {_GROUP}, probability, COUNT(*) FILTER (WHERE label = 1) AS pos,
                   COUNT(*) FILTER (WHERE label <> 1) AS neg
            FROM fold_predictions GROUP BY {_GROUP}, probability),
cum AS (SELECT *, SUM(pos) OVER w AS cpos, SUM(neg) OVER w AS cneg,
               SUM(pos) OVER (PARTITION BY {_GROUP}) AS P, SUM(neg) OVER (PARTITION BY {_GROUP}) AS N
        FROM s WINDOW w AS (PARTITION BY {_GROUP} ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT {_GROUP},
             CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM(pos * (N - cneg + 0.5 * neg)) / (MAX(P) * MAX(N)) END AS roc_auc,
             CASE WHEN MAX(P) > 0 THEN SUM((pos / P) * (cpos / (cpos + cneg))) END AS average_precision
      FROM cum GROUP BY {_GROUP})"""

ROC_AUC_SQL = f"WITH {RANKING_CTE} SELECT {_GROUP}, roc_auc FROM r"
AVERAGE_PRECISION_SQL = f"WITH {RANKING_CTE} SELECT {_GROUP}, average_precision FROM r"

FOLD_METRICS_CTE = f"""{CONFUSION_CTE}, {RANKING_CTE},
fm AS (SELECT m.run_id, m.learner, m.fold, m.accuracy, r.roc_auc, r.average_precision AS pr_auc, m.f1, m.recall, m.precision
       FROM m JOIN r USING ({_GROUP}))"""

FOLD_METRICS_SQL = f"WITH {FOLD_METRICS_CTE} SELECT * FROM fm"

CLASSIFICATION_REPORT_SQL = f"""
WITH {CONFUSION_CTE},
k AS (SELECT *, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
                CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
                tn + fp AS s0, tp + fn AS s1 FROM m),
k2 AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0 FROM k)
SELECT {_GROUP}, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM k2
UNION ALL SELECT {_GROUP}, '1', precision, recall, f1, CAST(s1 AS BIGINT) FROM k2
UNION ALL SELECT {_GROUP}, 'macro avg', (p0 + precision) / 2, (r0 + recall) / 2, (f0 + f1) / 2, CAST(rows AS BIGINT) FROM k2
UNION ALL SELECT {_GROUP}, 'weighted avg', (p0 * s0 + precision * s1) / rows, (r0 * s0 + recall * s1) / rows,
                 (f0 * s0 + f1 * s1) / rows, CAST(rows AS BIGINT) FROM k2
"""

CV_SUMMARY_SQL = f"""
WITH {FOLD_METRICS_CTE},
long AS (UNPIVOT fm ON accuracy, roc_auc, pr_auc, f1, recall, precision INTO NAME metric VALUE value)
SELECT run_id, learner, metric, CAST(COUNT(value) AS BIGINT) AS folds, AVG(value) AS mean, STDDEV_POP(value) AS std
FROM long GROUP BY run_id, learner, metric
"""

BEST_FOLD_SQL = f"""
WITH {FOLD_METRICS_CTE}
SELECT run_id, learner, fold, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, learner ORDER BY f1 DESC, fold) AS rn FROM fm) WHERE rn = 1
"""

_WIDE = """w AS (SELECT run_id, CLIENTNUM, MAX(fold) AS fold, MAX(label) AS label,
                MAX(probability) FILTER (WHERE learner = 'forest') AS pf,
                MAX(probability) FILTER (WHERE learner = 'boosted') AS pb,
                MAX(probability) FILTER (WHERE learner = 'leafcapped') AS pl
         FROM fold_predictions GROUP BY run_id, CLIENTNUM)"""

SOFT_VOTE_SQL = f"""
WITH {_WIDE}
SELECT run_id, CLIENTNUM, fold, label, (1.0 * pf + 2.0 * pb + 2.0 * pl) / 5.0 AS probability,
       CAST((1.0 * pf + 2.0 * pb + 2.0 * pl) / 5.0 > 0.5 AS INTEGER) AS prediction
FROM w WHERE pf IS NOT NULL AND pb IS NOT NULL AND pl IS NOT NULL
"""

HARD_VOTE_SQL = f"""
WITH {_WIDE}
SELECT run_id, CLIENTNUM, fold, label,
       CAST((CASE WHEN pf > 0.5 THEN 1 ELSE 0 END) + (CASE WHEN pb > 0.5 THEN 2 ELSE 0 END)
            + (CASE WHEN pl > 0.5 THEN 2 ELSE 0 END) > 2.5 AS INTEGER) AS prediction
FROM w WHERE pf IS NOT NULL AND pb IS NOT NULL AND pl IS NOT NULL
"""

_CUST = CLEAN_CUSTOMERS_CTE

KFOLD_SQL = f"""
WITH {_CUST},
p AS (SELECT CLIENTNUM, row_number() OVER (ORDER BY CLIENTNUM) - 1 AS pos, COUNT(*) OVER () AS n FROM customers)
SELECT CLIENTNUM, CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
                            ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM p
"""

STRATIFIED_KFOLD_SQL = f"""
WITH {_CUST}
SELECT CLIENTNUM, Attrition_Binary AS label,
       CAST((row_number() OVER (PARTITION BY Attrition_Binary ORDER BY CLIENTNUM) - 1) % 5 AS INTEGER) AS fold
FROM customers
"""

# Seeded order: the first 15 hex digits of md5('42:<key>'), then the key.
_DIGEST = "substr(md5('42:' || CAST(CLIENTNUM AS VARCHAR)), 1, 15)"

RANDOM_HOLDOUT_SQL = f"""
WITH {_CUST},
p AS (SELECT CLIENTNUM, row_number() OVER (ORDER BY {_DIGEST}, CLIENTNUM) AS pos, COUNT(*) OVER () AS n FROM customers)
SELECT CLIENTNUM, pos <= ceil(0.2 * n) AS is_test FROM p
"""

STRATIFIED_HOLDOUT_SQL = f"""
WITH {_CUST},
sizes AS (SELECT Attrition_Binary AS label, COUNT(*) AS n_c FROM customers GROUP BY 1),
base AS (SELECT label, n_c, floor(0.2 * n_c) AS b, 0.2 * n_c - floor(0.2 * n_c) AS frac FROM sizes),
extra AS (SELECT ceil(0.2 * SUM(n_c)) - SUM(b) AS e FROM base),
quota AS (SELECT label, b + CASE WHEN row_number() OVER (ORDER BY frac DESC, label) <= (SELECT e FROM extra)
                                 THEN 1 ELSE 0 END AS q FROM base),
p AS (SELECT CLIENTNUM, Attrition_Binary AS label,
             row_number() OVER (PARTITION BY Attrition_Binary ORDER BY {_DIGEST}, CLIENTNUM) AS pos FROM customers)
SELECT p.CLIENTNUM, p.label, p.pos <= quota.q AS is_test FROM p JOIN quota USING (label)
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_CUST},
c AS (SELECT Attrition_Binary AS label, COUNT(*) AS count FROM customers GROUP BY 1),
t AS (SELECT SUM(count) AS n, SUM(count) FILTER (WHERE label = 0) AS neg, SUM(count) FILTER (WHERE label = 1) AS pos FROM c)
SELECT label, CAST(count AS BIGINT) AS count, n / (2.0 * count) AS balanced_weight,
       CASE WHEN label = 1 THEN coalesce(neg, 0) / pos ELSE 1.0 END AS boost_weight
FROM c, t
"""

CHOOSE_THRESHOLD_SQL = """
WITH c AS (SELECT run_id, learner, probability AS t, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = 1) AS pos
           FROM fold_predictions GROUP BY run_id, learner, probability),
r AS (SELECT run_id, learner, t, CAST(SUM(n) OVER w AS BIGINT) AS flagged, SUM(pos) OVER w AS tp, SUM(pos) OVER (PARTITION BY run_id, learner) AS p
      FROM c WINDOW w AS (PARTITION BY run_id, learner ORDER BY t DESC)),
f AS (SELECT *, CAST(5 * tp AS DOUBLE) / (4 * p + flagged) AS f2 FROM r)
SELECT run_id, learner, t AS threshold, flagged, CAST(tp AS DOUBLE) / flagged AS precision,
       CASE WHEN p > 0 THEN CAST(tp AS DOUBLE) / p ELSE 0 END AS recall, f2,
       COALESCE((SELECT arg_min(g.f2, g.t) FROM f g WHERE g.run_id = f.run_id AND g.learner = f.learner AND g.t > 0.5), 0) AS default_f2
FROM f QUALIFY row_number() OVER (PARTITION BY run_id, learner ORDER BY f2 DESC, t DESC) = 1
"""
