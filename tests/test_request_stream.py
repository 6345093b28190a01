"""The scoring stream publishes or quarantines every request exactly once, however late it comes."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from lapsekit.sources.schemas import SCORE_REQUEST_SCHEMA
from lapsekit.streaming.requests import start_request_scoring


def _request(request_id, received, age=40):
    # made up for the test
    values = dict(request_id=request_id, CLIENTNUM=None, entered_at=received, received_at=received, Customer_Age=age, Total_Trans_Amt=1000,
                  Total_Trans_Ct=20, Total_Revolving_Bal=500, Months_Inactive_12_mon=2, Contacts_Count_12_mon=2,
                  Avg_Utilization_Ratio=0.2, Total_Ct_Chng_Q4_Q1=0.7)
    return tuple(values[f.name] for f in SCORE_REQUEST_SCHEMA)


def test_late_requests_and_copies_count_once(spark, tmp_path):
    model = PipelineModel(stages=[SQLTransformer(statement="SELECT *, 0.5D AS churn_probability FROM __THIS__")])
    now = dt.datetime(2026, 1, 1, 12)
    late, later = now - dt.timedelta(hours=2), now + dt.timedelta(hours=3)
    deliveries = [[_request(1, now), _request(2, now, age=7)], [_request(3, late), _request(1, later)], [_request(2, later, age=7), _request(4, later)]]
    for rows in deliveries:  # the stream is started again for each delivery
        spark.createDataFrame(rows, SCORE_REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        start_request_scoring(spark, f"{tmp_path}/in", model, f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/state").awaitTermination()
    ids = lambda name: sorted(r.request_id for r in spark.read.parquet(f"{tmp_path}/{name}").select("request_id").collect())
    assert ids("out") == [1, 3, 4]
    assert ids("bad") == [2]
