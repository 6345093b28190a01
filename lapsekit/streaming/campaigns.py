"""Daily message counts per status, maintained while the message log is read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators.retention import daily_campaign_counts
from lapsekit.session import work_path
from lapsekit.sources.schemas import MESSAGE_LOG_SCHEMA
from lapsekit.sources.tables import stream_source_path, table_path


def start_daily_counts(spark: SparkSession, log_path: str, output_path: str, checkpoint_path: str,
                       available_now: bool = True):
    """Start the stream: counts per (day, status), all rows counted whatever their time order.

    No watermark is set, so a late or out-of-order (scheduled) message still
    counts; the state is one row per day and status.  Each micro-batch emits
    the complete, updated counts, which replace the output table, and the
    checkpoint records both the state and the consumed files, so a restart
    neither double-counts nor loses a row.
    """
    stream = spark.readStream.schema(MESSAGE_LOG_SCHEMA).parquet(log_path)
    counts = daily_campaign_counts(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_campaign_summary(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                            checkpoint_path: str | None = None) -> DataFrame:
    root = work_path(spark, "campaign-counts")
    output_path = output_path or f"{root}/counts"
    query = start_daily_counts(spark, stream_source_path(table_path(tables_dir, "campaign_messages")), output_path,
                               checkpoint_path or f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(output_path).select("day", "status", "messages")


STREAM_CAMPAIGN_SUMMARY_SQL = """
SELECT CAST(sent_time AS DATE) AS day, status, CAST(COUNT(*) AS BIGINT) AS messages
FROM campaign_messages GROUP BY 1, 2
"""
