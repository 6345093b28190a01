"""Retention jobs over the message log and the customer table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators import retention as R
from lapsekit.operators.small import small_table
from lapsekit.sources.schemas import KEY
from lapsekit.sources.tables import read_table


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_messages")


def campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.campaign_summary(message_log(spark, tables_dir))


def campaign_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.campaign_history(message_log(spark, tables_dir))


def run_retention_campaign(scored: DataFrame, templates: DataFrame, log_path: str, prob: str,
                           template_id: int, sent_time: dt.datetime, status: str = "sent",
                           band: str = "all", n: int = 10, key: str = KEY,
                           name_col: str | None = None) -> DataFrame:
    """Pick the top-n at-risk customers, render the template and append the batch to the log.

    A blank template text is rejected before anything is written.  The batch
    (at most n rows) is materialised once, appended in a single write and
    returned.
    """
    targets = R.campaign_targets(scored, prob, band, n, key)
    t = R.choose_template(templates, template_id)
    batch = R.campaign_log(targets, R.check_message(t["body"]), sent_time, status, prob, key, name_col)
    batch = small_table(batch, n, "campaign batch")
    R.append_message_log(batch, log_path)
    return batch


# ---------------------------------------------------------------- reference SQL

CAMPAIGN_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS messages, CAST(COUNT(*) FILTER (WHERE status = 'sent') AS BIGINT) AS sent,
       CAST(COUNT(*) FILTER (WHERE status = 'scheduled') AS BIGINT) AS scheduled
FROM campaign_messages
"""

CAMPAIGN_HISTORY_SQL = """
SELECT customer_id, printf('%.1f', risk_level * 100) || '%' AS risk_pct,
       strftime(sent_time, '%Y-%m-%d %H:%M') AS sent_minute, status, message
FROM campaign_messages
"""
