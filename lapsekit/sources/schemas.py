"""Explicit schemas and column groups of the churn workload's tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "CLIENTNUM"
FLAG = "Attrition_Flag"
LABEL = "Attrition_Binary"

# The two earlier-model columns that leak the label.
NAIVE_BAYES = ["Naive_Bayes_Classifier_1", "Naive_Bayes_Classifier_2"]

CATEGORICAL = ["Gender", "Education_Level", "Marital_Status", "Income_Category", "Card_Category"]
STRING_COLUMNS = [FLAG] + CATEGORICAL

# The 14 numeric features of a customer, in table order.
NUMERIC_FEATURES = [
    "Customer_Age",
    "Dependent_count",
    "Months_on_book",
    "Total_Relationship_Count",
    "Months_Inactive_12_mon",
    "Contacts_Count_12_mon",
    "Credit_Limit",
    "Total_Revolving_Bal",
    "Avg_Open_To_Buy",
    "Total_Amt_Chng_Q4_Q1",
    "Total_Trans_Amt",
    "Total_Trans_Ct",
    "Total_Ct_Chng_Q4_Q1",
    "Avg_Utilization_Ratio",
]

# The eight variables compared between churned and retained customers.
COMPARED_VARIABLES = [
    "Total_Trans_Amt",
    "Total_Trans_Ct",
    "Total_Revolving_Bal",
    "Customer_Age",
    "Months_on_book",
    "Credit_Limit",
    "Avg_Utilization_Ratio",
    "Total_Relationship_Count",
]

# The eight inputs of the new-customer form, in validation order, with inclusive bounds.
FORM_BOUNDS = [
    ("Customer_Age", 18, 100),
    ("Total_Trans_Amt", 0, 100000),
    ("Total_Trans_Ct", 0, 200),
    ("Avg_Utilization_Ratio", 0, 1),
    ("Total_Revolving_Bal", 0, 100000),
    ("Months_Inactive_12_mon", 0, 12),
    ("Contacts_Count_12_mon", 0, 20),
    ("Total_Ct_Chng_Q4_Q1", 0, 3),
]
FORM_INPUTS = [name for name, _, _ in FORM_BOUNDS]

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()


def _struct(fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CUSTOMER_SCHEMA = _struct(
    [
        (KEY, _L),
        (FLAG, _S),
        ("Customer_Age", _L),
        ("Gender", _S),
        ("Dependent_count", _L),
        ("Education_Level", _S),
        ("Marital_Status", _S),
        ("Income_Category", _S),
        ("Card_Category", _S),
        ("Months_on_book", _L),
        ("Total_Relationship_Count", _L),
        ("Months_Inactive_12_mon", _L),
        ("Contacts_Count_12_mon", _L),
        ("Credit_Limit", _D),
        ("Total_Revolving_Bal", _L),
        ("Avg_Open_To_Buy", _D),
        ("Total_Amt_Chng_Q4_Q1", _D),
        ("Total_Trans_Amt", _L),
        ("Total_Trans_Ct", _L),
        ("Total_Ct_Chng_Q4_Q1", _D),
        ("Avg_Utilization_Ratio", _D),
        ("Naive_Bayes_Classifier_1", _D),
        ("Naive_Bayes_Classifier_2", _D),
    ]
)

# A later export has the same columns and says when it was taken.
NEWER_CUSTOMER_SCHEMA = T.StructType([*CUSTOMER_SCHEMA.fields, T.StructField("exported_at", T.TimestampNTZType(), True)])

SCORE_REQUEST_SCHEMA = _struct(
    [
        ("request_id", _L),
        (KEY, _L),
        ("entered_at", T.TimestampType()),
        ("received_at", T.TimestampType()),
        ("Customer_Age", _L),
        ("Total_Trans_Amt", _L),
        ("Total_Trans_Ct", _L),
        ("Avg_Utilization_Ratio", _D),
        ("Total_Revolving_Bal", _L),
        ("Months_Inactive_12_mon", _L),
        ("Contacts_Count_12_mon", _L),
        ("Total_Ct_Chng_Q4_Q1", _D),
    ]
)

MESSAGE_LOG_SCHEMA = _struct(
    [
        ("customer_id", _L),
        ("risk_level", _D),
        ("message", _S),
        ("sent_time", T.TimestampNTZType()),
        ("status", _S),
    ]
)

TEMPLATE_SCHEMA = _struct([("template_id", _L), ("title", _S), ("body", _S), ("category", _S)])

EXPERIMENT_SCHEMA = _struct(
    [
        ("run_id", _L),
        ("ensemble_strategy", _S),
        ("n_trials", _D),
        ("feature_selection", T.IntegerType()),
        ("feature_engineering", T.IntegerType()),
        ("accuracy", _D),
        ("roc_auc", _D),
        ("pr_auc", _D),
        ("f1", _D),
        ("recall", _D),
        ("precision", _D),
        ("device", _S),
    ]
)

FOLD_PREDICTION_SCHEMA = _struct(
    [
        ("run_id", _L),
        ("learner", _S),
        ("fold", T.IntegerType()),
        (KEY, _L),
        ("label", T.IntegerType()),
        ("probability", _D),
    ]
)

TABLE_SCHEMAS = {
    "card_customers": CUSTOMER_SCHEMA,
    "newer_customers": NEWER_CUSTOMER_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "campaign_messages": MESSAGE_LOG_SCHEMA,
    "message_templates": TEMPLATE_SCHEMA,
    "experiment_runs": EXPERIMENT_SCHEMA,
    "fold_predictions": FOLD_PREDICTION_SCHEMA,
}
