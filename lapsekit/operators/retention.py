"""Risk tiers, advice and retention campaigns built from churn scores.

The operators take any table with a churn probability column, so they work
the same on model scores, on a stream of scored requests or on a fixed score
used for testing.  Top-N selection uses ``orderBy(...).limit(n)``, which
Spark plans as a per-partition top-N followed by a small merge.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import advice as A
from lapsekit.functions import scores as S
from lapsekit.functions.formatting import percent_one_decimal
from lapsekit.functions.labels import churn_label
from lapsekit.operators.ordering import positions
from lapsekit.operators.small import collect_bounded, small_table
from lapsekit.session import cut_lineage
from lapsekit.sources.schemas import KEY, MESSAGE_LOG_SCHEMA

PLACEHOLDER = "[customer name]"
AT_RISK_CUTOFF = 0.6
HIGH_RISK_CUTOFF = 0.7

# Campaign bands over at-risk customers: (lower bound inclusive, upper bound exclusive).
BANDS = {"all": (None, None), "high": (0.7, None), "medium": (0.5, 0.7), "low": (None, 0.5)}


class BlankMessage(ValueError):
    """A campaign message text is empty or blank."""


def with_risk(df: DataFrame, prob: str) -> DataFrame:
    tier = S.risk_tier(F.col(prob))
    return df.withColumn("risk_tier", tier).withColumn("at_risk", S.is_at_risk(F.col("risk_tier")))


def at_risk_customers(df: DataFrame, prob: str) -> DataFrame:
    return with_risk(df, prob).where(F.col("at_risk"))


def risk_kpis(df: DataFrame, prob: str, at_risk: float = AT_RISK_CUTOFF, high: float = HIGH_RISK_CUTOFF) -> DataFrame:
    p = S.no_nan(F.col(prob))
    return df.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(p >= at_risk).alias("at_risk"),
        F.count_if((p >= at_risk) & (p >= high)).alias("high_risk"),
    )


def page(df: DataFrame, page_number: int, page_size: int = 2000, key: str = KEY) -> DataFrame:
    """One page in key order; the page number is clamped to [1, max(1, ceil(n / size))]."""
    n = collect_bounded(df.agg(F.count(F.lit(1)).alias("n")), 1, "row count")[0]["n"]
    last = max(1, math.ceil(n / page_size))
    p = min(max(1, page_number), last)
    ranked = positions(df, [key])
    lo, hi = (p - 1) * page_size + 1, p * page_size
    return ranked.where(F.col("position").between(lo, hi)).withColumn("page", F.lit(p).cast("int"))


def risk_segments(scored: DataFrame, prob: str, by: tuple[str, ...] = ("Card_Category", "Income_Category"), parts: int = 10,
                  key: str = KEY) -> DataFrame:
    """Sizes, churn and probability range per decile of falling probability and per level of ``by``.

    Ties go to the smaller key.  Deciles differ by one customer at most, and larger ones come first.
    """
    rows = cut_lineage(scored.select(key, *by, prob, churn_label().alias("label"), (-F.col(prob)).alias("_falling")))
    ranked = positions(rows, ["_falling", key])
    small, larger = divmod(rows.count(), parts)
    place, ahead = F.col("position") - 1, larger * (small + 1)
    decile = F.when(place < ahead, F.floor(place / (small + 1))).otherwise(larger + F.floor((place - ahead) / max(small, 1)))
    return ranked.groupBy((decile + 1).cast("int").alias("decile"), *by).agg(
        F.count("*").alias("customers"), F.sum("label").cast("long").alias("churned"), F.avg("label").alias("churn_rate"),
        F.min(prob).alias("min_probability"), F.max(prob).alias("max_probability"))


def with_advice(df: DataFrame, prob: str, rescale: bool = True) -> DataFrame:
    q = S.rescale_probability(F.col(prob)) if rescale else S.no_nan(F.col(prob))
    return df.withColumn("q", q).withColumn("advice_tier", S.advice_tier(F.col("q")))


def band_filter(prob: Column, band: str) -> Column:
    if band not in BANDS:
        raise ValueError(f"unknown band {band!r}; expected one of {', '.join(BANDS)}")
    lo, hi = BANDS[band]
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (prob >= lo)
    if hi is not None:
        cond = cond & (prob < hi)
    return cond


def campaign_targets(scored: DataFrame, prob: str, band: str = "all", n: int = 10, key: str = KEY,
                     at_risk: float = AT_RISK_CUTOFF) -> DataFrame:
    """The n highest-probability at-risk customers of a band (ties to the smaller key), ranked 1..n."""
    p = S.no_nan(F.col(prob))
    pool = scored.where((p >= at_risk) & band_filter(p, band))
    order = [F.col(prob).desc(), F.col(key).asc()]
    top = small_table(pool.orderBy(*order).limit(n), n, "campaign targets")
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def choose_template(templates: DataFrame, template_id: int) -> dict:
    """The chosen template's title and body, and the category of the catalogue entry with that title."""
    rows = collect_bounded(templates, 100_000, "message templates")
    chosen = [r for r in rows if r["template_id"] == template_id]
    if not chosen:
        raise ValueError(f"no template {template_id}")
    title, body = chosen[0]["title"], chosen[0]["body"]
    cats = sorted({r["category"] for r in rows if r["title"] == title and r["category"] is not None})
    return {"template_id": template_id, "title": title, "body": body, "category": cats[0] if cats else None}


def check_message(text: str | None) -> str:
    if text is None or not text.strip():
        raise BlankMessage("message text is empty or blank")
    return text


def render(body: str, name_col: str | None = None) -> Column:
    """The message text; with a name column every placeholder is replaced by the name."""
    if name_col is None:
        return F.lit(body)
    return F.replace(F.lit(body), F.lit(PLACEHOLDER), F.coalesce(F.col(name_col), F.lit(PLACEHOLDER)))


def render_messages(targets: DataFrame, templates: DataFrame, template_id: int, key: str = KEY,
                    name_col: str | None = None) -> DataFrame:
    t = choose_template(templates, template_id)
    body = check_message(t["body"])
    return targets.select(
        key,
        F.lit(t["template_id"]).cast("long").alias("template_id"),
        F.lit(t["title"]).alias("title"),
        F.lit(t["category"]).cast("string").alias("category"),
        render(body, name_col).alias("message"),
    )


def campaign_log(targets: DataFrame, message: str, sent_time: dt.datetime, status: str, prob: str,
                 key: str = KEY, name_col: str | None = None) -> DataFrame:
    """Message-log records for a send: immediate sends are 'sent', later ones 'scheduled'.

    ``sent_time`` is a wall-clock time without zone; it is written as text and
    parsed as a zone-less timestamp, so no session or process time zone shifts it.
    """
    check_message(message)
    return targets.select(
        F.col(key).cast("long").alias("customer_id"),
        F.col(prob).cast("double").alias("risk_level"),
        render(message, name_col).alias("message"),
        F.lit(sent_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("sent_time"),
        F.lit(status).alias("status"),
    )


def scheduled_time(day: dt.date, time_of_day: dt.time) -> dt.datetime:
    return dt.datetime.combine(day, time_of_day)


def append_message_log(batch: DataFrame, log_path: str) -> None:
    """Append a batch to the message log in one write, with the log's schema; nothing is deduplicated."""
    batch.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_LOG_SCHEMA.fields]).write.mode(
        "append").parquet(log_path)


def clear_message_log(spark, log_path: str) -> None:
    """Replace the log by an empty table with the same five columns."""
    spark.createDataFrame([], MESSAGE_LOG_SCHEMA).write.mode("overwrite").parquet(log_path)


def read_message_log(spark, log_path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(log_path)


def campaign_summary(log: DataFrame) -> DataFrame:
    return log.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(F.col("status") == "scheduled").alias("scheduled"),
    )


def campaign_history(log: DataFrame) -> DataFrame:
    """The log for display: probability as a one-decimal percentage, time to the minute."""
    return log.select(
        "customer_id",
        percent_one_decimal(F.col("risk_level")).alias("risk_pct"),
        F.substring(F.col("sent_time").cast("string"), 1, 16).alias("sent_minute"),
        "status",
        "message",
    )


def daily_campaign_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(F.to_date("sent_time").alias("day"), "status").agg(F.count(F.lit(1)).alias("messages"))


def customer_advice_columns(prob: str) -> list[Column]:
    """Rescaled probability, advice tier, feedback notes and actions for a scored table."""
    q = S.rescale_probability(F.col(prob))
    tier = S.advice_tier(q)
    return [q.alias("q"), tier.alias("advice_tier"), A.feedback(tier).alias("feedback"),
            A.action_plan(tier).alias("actions")]
