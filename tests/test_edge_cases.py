"""Edge cases of JSON bodies, distinct top-k and late stream rows, on input made
up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from batchflow.operators.ordering import top_k_distinct
from batchflow.streaming.jobs import run_requests_per_hour_stream


def test_distinct_top_k_keeps_large_integers_beside_nulls(spark):
    big = 9_007_199_254_740_995
    df = spark.createDataFrame([(big,), (None,), (big - 2,), (big,)], "n bigint")
    assert [r["n"] for r in top_k_distinct(df, "n", 5).collect()] == [big, big - 2]


def test_rows_that_come_days_late_are_counted(spark, scratch):
    folder, now = f"{scratch}/requests.parquet", dt.datetime(2026, 3, 9, 12)
    schema = "request_id bigint, received_at timestamp_ntz, body string"
    for i, late in enumerate((0, 0, 2, 2)):
        row = (i, now - dt.timedelta(days=late), '{"name": "a", "age": 1, "sex": "x"}')
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    counts = run_requests_per_hour_stream(stream, f"{scratch}/out")
    assert sum(r["requests"] for r in counts.collect()) == 4
