"""Runs of events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_periods(events: DataFrame, key: str, time: str, pause_hours: int = 24) -> DataFrame:
    """``key, started_at, ended_at, events``: the longest runs of each key's events in
    which none comes more than ``pause_hours`` after the one before.

    ``time`` is a zoneless timestamp.  Events of one key within a slot as long as the
    pause always belong together, so each task first reduces them to one row; only
    slots, not events, are then put in order.  A very frequent key costs no more than
    the number of its slots.
    """
    pause = pause_hours * 3_600_000_000
    micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{time}`)"
    slots = events.groupBy(key, F.floor(F.expr(micros) / pause).alias("slot")).agg(
        F.min(time).alias("started_at"), F.max(time).alias("ended_at"), F.count("*").alias("events")
    )
    order = Window.partitionBy(key).orderBy("slot")
    gap = F.expr("timestampdiff(MICROSECOND, before, started_at)")
    marked = slots.withColumn("before", F.lag("ended_at").over(order))
    numbered = marked.withColumn("period", F.count_if(gap > pause).over(order))
    return numbered.groupBy(key, "period").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events")
    ).drop("period")
