"""Record parsing, validation and counting for line-oriented inputs.

Line tables have the shape ``path, offset, value`` (one row per line of a text
file).  The parsers add typed columns next to the original ones and flag rows
that do not have the expected shape instead of dropping them, so that callers
can count, quarantine or skip them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.functions.text import (
    ASCII_WS_CHARS,
    ASCII_WS_RUN,
    parse_int32,
    require_int32,
    split_fields,
    split_space,
    split_ws,
    trim_control,
)
from batchflow.operators.columns import with_columns_once


def drop_empty_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose ``col`` has length > 0; white-space-only lines stay."""
    return lines.filter(F.length(col) > 0)


# Named separators of the line formats: runs of ASCII white space, one TAB,
# one space.
SEPARATORS = {
    "ws": (ASCII_WS_RUN, ASCII_WS_CHARS),
    "tab": ("\t", "\t"),
    "space": (" ", " "),
}


def parse_records(
    lines: DataFrame,
    fields: Sequence[str],
    sep: str = "ws",
    trim: bool = False,
    exact: bool = True,
    col: str = "value",
) -> DataFrame:
    """Split each line into the named ``fields``.

    ``sep`` is ``"ws"`` (runs of ASCII white space), ``"tab"`` or ``"space"``;
    with ``trim`` the line is first trimmed of U+0000..U+0020.  Adds
    ``nfields`` and ``valid``: exactly ``len(fields)`` fields when ``exact``,
    at least that many otherwise.  Field columns are NULL unless valid.
    """
    regex, chars = SEPARATORS[sep]
    source = trim_control(col) if trim else F.col(col)
    parsed = with_columns_once(lines, {"_fields": split_fields(source, regex, chars)})
    n = F.size("_fields")
    valid = (n == len(fields)) if exact else (n >= len(fields))
    return parsed.select(
        *lines.columns,
        n.alias("nfields"),
        valid.alias("valid"),
        *[F.when(valid, F.get("_fields", i)).alias(name) for i, name in enumerate(fields)],
    )


def parse_fact_records(lines: DataFrame, col: str = "value") -> DataFrame:
    """Facts ``KEY F1 F2`` split on runs of ASCII white space.

    Adds ``nfields``, ``valid`` (exactly three fields) and the text fields
    ``key``, ``f1``, ``f2`` (NULL unless valid).  A line indented before two
    words is valid with the empty key.
    """
    return parse_records(lines, ["key", "f1", "f2"], "ws", col=col)


def parse_name_records(lines: DataFrame, col: str = "value") -> DataFrame:
    """Names ``KEY<TAB>NAME``: the line is trimmed of U+0000..U+0020, then split
    on each TAB.  ``valid`` means exactly two fields; ``key`` and ``name`` are
    text (NULL unless valid)."""
    return parse_records(lines, ["key", "name"], "tab", trim=True, col=col).drop("nfields")


def parse_integer_key_names(lines: DataFrame, col: str = "value", strict: bool = False) -> DataFrame:
    """Names in the integer-key format: for every non-empty line, ``key`` is the
    first white-space field read as a 32-bit integer, ``valid`` is true when the
    key parsed and the trimmed line has exactly two white-space fields, and
    ``name`` is the second field when valid.

    With ``strict`` a non-empty line whose first field is not an integer fails
    the job instead of giving a NULL key.
    """
    non_empty = with_columns_once(
        drop_empty_lines(lines, col),
        {"_first": F.get(split_ws(col), 0), "_fields": split_ws(trim_control(col))},
    )
    first = F.col("_first")
    if strict:
        # The guard keeps empty lines out of the check whatever order Spark
        # evaluates predicates in.
        key = F.when(
            F.length(col) > 0,
            require_int32(F.coalesce(first, F.lit("")), "name key is not a 32-bit integer"),
        )
    else:
        key = parse_int32(first)
    # The key and validity come out of one step, so no filter on the field
    # count can run before the key check.
    valid = key.isNotNull() & (F.size("_fields") == 2)
    parsed = with_columns_once(non_empty, {"key": key, "valid": valid})
    return parsed.select(
        *lines.columns,
        "key",
        "valid",
        F.when(F.col("valid"), F.get("_fields", 1)).alias("name"),
    )


def parse_integer_key_facts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Facts in the integer-key format: ``valid`` when the line has exactly three
    white-space fields; then the first must be a 32-bit integer, else the job
    fails.  Adds ``key`` (INT, NULL unless valid) and ``line`` (the line trimmed
    of U+0000..U+0020, inner white space kept)."""
    parsed = with_columns_once(lines, {"_fields": split_ws(col)})
    valid = F.size("_fields") == 3
    key = F.when(valid, require_int32(F.get("_fields", 0), "fact key is not a 32-bit integer"))
    keyed = with_columns_once(parsed, {"valid": valid, "key": key})
    return keyed.select(*lines.columns, "valid", "key", trim_control(col).alias("line"))


def parse_integer_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """Non-empty lines ``X Y [REST]`` split on single spaces.  ``x`` and ``y``
    must be 32-bit integers or the job fails; ``rest`` is the text after the
    second separating space (NULL when there is none)."""
    non_empty = drop_empty_lines(lines, col)
    parsed = with_columns_once(non_empty, {"_fields": split_space(col)})
    message = "integer pair line without two leading 32-bit integers"
    non_empty_line = F.length(col) > 0
    x = F.when(non_empty_line, require_int32(F.coalesce(F.get("_fields", 0), F.lit("")), message))
    y = F.when(non_empty_line, require_int32(F.coalesce(F.get("_fields", 1), F.lit("")), message))
    has_rest = F.col(col).rlike(r"\A[^ ]* [^ ]* ")
    rest = F.when(has_rest, F.regexp_extract(col, r"(?s)\A[^ ]* [^ ]* (.*)\z", 1))
    return parsed.select(*lines.columns, x.alias("x"), y.alias("y"), rest.alias("rest"))


def parse_int_lines(lines: DataFrame, col: str = "value", drop_empty: bool = True) -> DataFrame:
    """Integer-list lines as ``n INT``.  Empty lines are dropped first unless
    ``drop_empty`` is false, in which case an empty line fails the job like any
    other non-integer line."""
    if not drop_empty:
        return lines.withColumn("n", require_int32(col, "line is not a 32-bit integer"))
    n = F.when(F.length(col) > 0, require_int32(col, "line is not a 32-bit integer"))
    return drop_empty_lines(lines, col).withColumn("n", n)


def record_counters(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count rows meeting each condition in one aggregate pass and return them as
    ``counter STRING, value BIGINT`` rows.

    A plain aggregate (not an accumulator) is used, so each counter is exact
    however tasks are retried or re-run.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    wide = df.agg(*aggs)
    return wide.unpivot([], list(conditions), "counter", "value").select(
        "counter", F.col("value").cast("bigint").alias("value")
    )


def tagged_union(inputs: Sequence[DataFrame], key: str) -> DataFrame:
    """UNION ALL of keyed inputs, tagged by position (0, 1, ...).

    The result is hash-partitioned by ``key`` and sorted by (key, tag) inside
    each partition, so all rows of a key sit together with lower tags first.
    """
    tagged = [df.withColumn("tag", F.lit(i)) for i, df in enumerate(inputs)]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    return union.repartition(key).sortWithinPartitions(key, "tag")
