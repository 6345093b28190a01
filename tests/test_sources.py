"""Readers and writers: schema checks, CSV round trips, experiment logs and model folders."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lapsekit.operators import retention as R
from lapsekit.sources.customers import read_customers
from lapsekit.sources.experiments import read_experiments, write_experiments
from lapsekit.sources.models import load_model, save_model
from lapsekit.sources.schemas import MESSAGE_LOG_SCHEMA
from lapsekit.sources.tables import SchemaMismatch, customers, read_parquet_checked, raw_customers, table_path
from tests.oracle import data_dir


def test_customer_csv_round_trip(spark):
    d = data_dir("sf0.001")
    raw = raw_customers(spark, d)
    path = tempfile.mkdtemp(prefix="cust-csv-") + "/export"
    raw.coalesce(1).write.option("header", True).csv(path)
    back = read_customers(spark, path, fmt="csv")
    assert back.count() == customers(spark, d).count()


def test_missing_or_mistyped_column_fails(spark):
    d = data_dir("sf0.001")
    bad = tempfile.mkdtemp(prefix="cust-bad-") + "/t"
    raw_customers(spark, d).withColumn("Customer_Age", F.col("Customer_Age").cast("string")).drop(
        "Gender").write.parquet(bad)
    with pytest.raises(SchemaMismatch) as err:
        read_customers(spark, bad)
    assert "Gender" in str(err.value) and "Customer_Age" in str(err.value)


def test_experiment_log_csv(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/log.csv"
    with open(path, "w") as fh:
        fh.write("ensemble_strategy,n_trials,roc_auc,pr_auc,f1,recall,precision\n")
        fh.write("stacking,240.0,0.99,0.96,0.87,0.95,0.80\n")
        fh.write(",,0.90,0.64,0.58,0.78,0.46\n")
    log = read_experiments(spark, path)
    rows = log.select("ensemble_strategy", "n_trials", "accuracy").collect()
    assert rows[0].n_trials == 240.0 and rows[1].ensemble_strategy is None and rows[0].accuracy is None
    out = tempfile.mkdtemp(prefix="log-out-") + "/o"
    write_experiments(log, out)
    assert read_experiments(spark, out + "/*.csv").count() == 2
    with open(path, "w") as fh:
        fh.write("ensemble_strategy,roc_auc\nstacking,0.9\n")
    with pytest.raises(ValueError):
        read_experiments(spark, path)


def test_model_folder_fallback(spark):
    from pyspark.ml import PipelineModel

    from lapsekit.operators.learners import VectorElement

    root = tempfile.mkdtemp(prefix="models-")
    save_model(PipelineModel(stages=[VectorElement()]), f"{root}/final_model")
    assert isinstance(load_model(root), PipelineModel)


def test_message_log_append_and_clear(spark):
    log = tempfile.mkdtemp(prefix="msglog-") + "/log"
    d = data_dir("sf0.001")
    base = read_parquet_checked(spark, table_path(d, "campaign_messages"), MESSAGE_LOG_SCHEMA, "log")
    R.append_message_log(base, log)
    R.append_message_log(base.limit(3), log)
    R.append_message_log(base.limit(3), log)
    assert R.read_message_log(spark, log).count() == base.count() + 6
    R.clear_message_log(spark, log)
    cleared = R.read_message_log(spark, log)
    assert cleared.count() == 0 and cleared.schema == MESSAGE_LOG_SCHEMA
