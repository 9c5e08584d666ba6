"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchflow.sources.tables import fresh_folder


def store(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a new parquet table in the shared folder and read back.

    Later steps then read the stored rows: nothing upstream runs twice, and a
    lost executor costs only the tasks that were reading.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
