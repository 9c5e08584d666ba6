"""Computing expensive columns once per row.

Catalyst copies a column's defining expression into every filter that
mentions the column, including filters it infers itself (such as ``key IS NOT
NULL`` below an inner join) and pushes towards the scan.  For a parse built
from regular expressions that means splitting the same line many times per
row.  :func:`with_columns_once` computes the columns inside a one-row
generator instead; the optimizer treats generator output as real columns and
never copies its expressions, so each parse runs exactly once per row and
filters compare plain values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """``df`` plus ``cols``, each evaluated exactly once per row."""
    fields = [expr.alias(name) for name, expr in cols.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
