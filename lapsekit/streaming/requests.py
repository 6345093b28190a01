"""Score form requests as they arrive, with quarantine, de-duplication and restart safety."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import scores as S
from lapsekit.operators import requests as Q
from lapsekit.plans.modeling import fit_advice_model, labelled
from lapsekit.session import work_path
from lapsekit.sources.schemas import KEY, SCORE_REQUEST_SCHEMA
from lapsekit.sources.tables import read_table, stream_source_path, table_path

OUTPUT_COLUMNS = ["request_id", KEY, "entered_at", "raw_probability", "probability", "advice_tier"]

# Every request id ever seen stays in the state, so it is kept on disk rather than in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def score_requests(valid: DataFrame, model: PipelineModel) -> DataFrame:
    """Advice-model probability, its rescaled value and the advice tier of valid requests."""
    scored = model.transform(valid)
    raw = F.col("churn_probability")
    prob = F.lit(0.15) + F.lit(0.7) * raw
    return scored.select("request_id", KEY, "entered_at", raw.alias("raw_probability"), prob.alias("probability"),
                         S.advice_tier(prob).alias("advice_tier"))


def start_request_scoring(spark: SparkSession, source_path: str, model: PipelineModel, output_path: str,
                          quarantine_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the scoring stream.

    Requests are read with a fixed schema.  Copies of a request id are dropped
    however late they come, and no request is dropped for lateness.  Each micro-batch writes valid scores and
    quarantined requests (with their reason) into a folder named by its batch
    id, overwriting it on a replay, so a restart neither repeats nor loses a
    request.
    """
    stream = (spark.readStream.schema(SCORE_REQUEST_SCHEMA).parquet(source_path)
              .dropDuplicates(["request_id"]))
    checked = Q.validate(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            score_requests(batch.where(F.col("valid")), model).write.mode("overwrite").parquet(
                f"{output_path}/batch_id={batch_id}")
            batch.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_SETTING, before)


def read_scored(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*OUTPUT_COLUMNS)


def score_request_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fit and save the advice model on the customers, then score the request table as a stream."""
    root = root or work_path(spark, "request-scoring")
    model = fit_advice_model(labelled(spark, tables_dir))
    model.write().overwrite().save(f"{root}/advice-model")
    model = PipelineModel.load(f"{root}/advice-model")
    query = start_request_scoring(spark, stream_source_path(table_path(tables_dir, "score_requests")), model, f"{root}/scored",
                                  f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    return read_scored(spark, f"{root}/scored")


def score_request_batch(spark: SparkSession, tables_dir: str, model: PipelineModel) -> DataFrame:
    """The same scores computed as a batch job, for comparison with the stream."""
    checked = Q.validate(Q.distinct_requests(read_table(spark, tables_dir, "score_requests")))
    return score_requests(checked.where(F.col("valid")), model)
