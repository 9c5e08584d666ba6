"""Physical plan checks: the join strategies, partial aggregation, pruning, and
no row-at-a-time Python in the jobs."""

from __future__ import annotations

import pytest

from batchflow.operators import joins as J
from batchflow.plans import lookups, numbers
from batchflow.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_a_small_lookup_and_shuffles_a_large_one(spark, sf01):
    names = read_table(spark, sf01, "name_lines")
    facts = read_table(spark, sf01, "fact_lines")
    assert "BroadcastHashJoin" in plan_of(lookups.lookup_join(names, facts))
    valid = lookups.R.parse_fact_records(facts).filter("valid").select("key", "f1", "f2")
    lookup = lookups.name_lookup(names).select("key", "name")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = J.broadcast_lookup_join(valid, lookup, "key", max_rows=10)
        assert "SortMergeJoin" in plan_of(big)
        assert big.count() == lookups.lookup_join(names, facts).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_routed_sort_uses_range_partitioning(spark, sf01):
    parsed = numbers._numbers(spark, sf01, keep_line=True)
    laid_out = numbers.O.bucket_sort(parsed, "n", 3, [numbers._line_tiebreak()])
    assert "rangepartitioning" in plan_of(laid_out)


def test_distinct_top_k_reduces_each_task_first(spark, sf01):
    plan = plan_of(numbers.top_k_distinct_numbers(spark, sf01))
    assert plan.index("MapInPandas") > plan.index("Exchange")


@pytest.fixture()
def no_coalescing(spark):
    """Keeps every range partition of small test data, as large inputs would
    (adaptive execution merges partitions far below its target size)."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, previous)


def test_a_hot_value_is_spread_over_several_files(spark, scratch, no_coalescing):
    import os

    from tests.helpers import lines_df, text_files_in_order

    # A third of all lines hold the same value.
    values = [str(v) for v in range(6000)] + ["42"] * 3000
    parsed = numbers.parse_int_lines(lines_df(spark, values).repartition(8))
    out = os.path.join(scratch, "sorted")
    numbers.run_routed_sort(parsed, out, "hash")
    files = text_files_in_order(os.path.join(out, "bucket=0"))
    holding = [f for f in files if "42" in f]
    assert len(holding) >= 2
    flat = [int(v) for f in files for v in f]
    assert flat == sorted(flat)
    assert max(len(f) for f in files) < 3000


def test_a_hot_join_key_is_spread_over_several_files(spark, scratch, no_coalescing):
    import os

    from tests.helpers import lines_df, text_files_in_order

    # A third of all fact lines carry key 7, many of them identical.
    facts = [f"{k} s{k} {k % 90}" for k in range(4000)] + ["7 math 90"] * 2000
    names = [f"{k}\tn{k}" for k in range(4000)]
    out = os.path.join(scratch, "joined")
    lookups.run_int_key_join(
        lines_df(spark, names, "names.txt"), lines_df(spark, facts, "facts.txt").repartition(8), out
    )
    files = [f for f in text_files_in_order(out) if f]
    holding = [f for f in files if "7 math 90\tn7" in f]
    assert len(holding) >= 2
    keys = [int(v.split(" ")[0]) for f in files for v in f]
    assert keys == sorted(keys)


@pytest.mark.parametrize("join", [J.broadcast_lookup_join, J.merge_join])
def test_a_hot_key_is_split_when_the_lookup_is_large(spark, join):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    previous = {key: spark.conf.get(key, None) for key in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        facts = spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 2 = 0, 7, id) AS key", "uuid() AS f")
        names = spark.range(60_000).selectExpr("id AS key", "CAST(id AS STRING) AS name")
        lookup = names.groupBy("key").agg({"name": "max"}).toDF("key", "name")
        joined = join(facts, lookup, "key", max_rows=10)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
