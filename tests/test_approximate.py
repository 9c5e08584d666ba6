"""The sketch-based queries stay inside their stated error bounds, checked
against exact brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchflow.operators import text as T
from batchflow.plans import numbers


def test_heavy_hitters_on_a_skewed_input(spark):
    # One token is a third of all tokens; many tokens occur once.
    rows = [("f", i, "hot " + f"w{i}") for i in range(3000)] + [("f", 10_000 + i, "hot") for i in range(500)]
    lines = spark.createDataFrame(rows, "path string, offset bigint, value string").repartition(7)
    got = {r["word"]: r["cnt_estimate"] for r in T.heavy_hitters(lines, fraction=0.001).collect()}
    assert got["hot"] == 3500
    assert all(w == "hot" for w in got)


def test_number_quantiles_within_rank_error(spark, sf01):
    values = sorted(r["n"] for r in numbers._numbers(spark, sf01).collect())
    n = len(values)
    got = {r["q"]: r["value"] for r in numbers.approx_number_quantiles(spark, sf01).collect()}
    assert got[0.0] == values[0] and got[1.0] == values[-1]
    previous = None
    for q, v in sorted(got.items()):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, v
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n
        assert previous is None or v >= previous
        previous = v


def test_quantiles_on_a_skewed_column(spark):
    # A tenth of all values are 42.
    rows = [(i % 1000,) for i in range(9000)] + [(42,)] * 1000
    df = spark.createDataFrame(rows, "n int")
    stats = df.agg(F.percentile_approx("n", [0.5], 10_000).alias("m")).first()["m"]
    assert abs(stats[0] - 450) <= 20


def test_heavy_hitters_of_an_empty_table(spark):
    lines = spark.createDataFrame([], "path string, offset bigint, value string")
    assert T.heavy_hitters(lines).count() == 0
