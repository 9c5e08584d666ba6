"""Bulk operators for the user table: decoding insert requests, validation,
id assignment, audit stamping, column mapping and JSON export.

The stored table has columns ``id, f_name, f_age, f_sex, f_create_time,
f_modify_time``; the public record is ``id, name, age, sex`` without the audit
times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.functions.json import STRICT_JSON, single_object
from batchflow.operators.columns import with_columns_once
from batchflow.operators.ordering import with_global_position

# Stored column name -> public field name.  The audit times have no public name.
STORED_TO_PUBLIC = {"id": "id", "f_name": "name", "f_age": "age", "f_sex": "sex"}
PUBLIC_TO_STORED = {v: k for k, v in STORED_TO_PUBLIC.items()}
AUDIT_COLUMNS = ("f_create_time", "f_modify_time")
STORED_COLUMNS = ("id", "f_name", "f_age", "f_sex", *AUDIT_COLUMNS)

# Declared limits of the stored table: column lengths in characters.
MAX_LENGTH = {"f_name": 30, "f_sex": 11}
# The first id the table hands out.
FIRST_ID = 6

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def project_columns(df: DataFrame, mapping: Mapping[str, str] = STORED_TO_PUBLIC) -> DataFrame:
    """Select and rename columns by ``mapping`` (source -> target), in mapping
    order.  ``PUBLIC_TO_STORED`` maps back."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def stamp_audit_times(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Sets ``f_create_time`` and ``f_modify_time`` to one instant for every row.

    The instant is fixed once on the Spark driver (``at`` or the current time at
    whole microseconds) and becomes a literal, so every task and every retry
    sees the same value.
    """
    at = at or dt.datetime.now()
    # Built from text, so no time zone of the Python process or the session
    # shifts the wall-clock value.
    stamp = F.lit(at.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")
    return df.withColumns({"f_create_time": stamp, "f_modify_time": stamp})


def check_constraints(
    df: DataFrame,
    not_null: Sequence[str] = STORED_COLUMNS,
    max_len: Mapping[str, int] = MAX_LENGTH,
    key: str | None = "id",
) -> DataFrame:
    """Adds ``violations ARRAY<STRING>``: ``null <col>`` for each NULL column in
    ``not_null`` order, ``<col> too long`` for each over-long string, and
    ``duplicate id`` when another row has the same ``key``.  Nothing is changed
    or truncated.

    Duplicate keys are found with a count per key (one aggregate and a join on
    the key), so a frequent key never gathers its rows into one window.
    """
    checks: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in not_null]
    checks += [F.when(F.char_length(c) > n, F.lit(f"{c} too long")) for c, n in max_len.items()]
    out = df
    if key is not None:
        dup_keys = (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("_copies"))
            .filter(F.col("_copies") > 1)
            .select(key, F.lit(True).alias("_dup"))
        )
        out = df.join(dup_keys, key, "left")
        checks.append(F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit(f"duplicate {key}")))
    violations = F.filter(F.array(*checks), lambda v: v.isNotNull())
    out = out.withColumn("violations", violations)
    return out.drop("_dup") if key is not None else out


def _last_member(members: str, key: str) -> Column:
    """Value of the last member named ``key``, NULL if there is none."""
    return F.try_element_at(F.filter(members, lambda m: m["key"] == key), F.lit(-1))["value"]


def _int_value(text: Column) -> Column:
    """The 32-bit integer that ``text`` holds (optional minus and ASCII digits), else
    NULL."""
    value = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
    return F.when(value.between(_INT32_MIN, _INT32_MAX), value.cast("int"))


def decode_json_objects(
    df: DataFrame,
    body: str,
    fields: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
    required: Sequence[str] = (),
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Decode a column of flat JSON objects into typed columns and ``error``.

    ``fields`` maps each key to ``"int"`` (a JSON integer or a string holding
    one, within 32 bits) or ``"string"`` (a JSON string decoded exactly, never
    trimmed; another value as its JSON text).
    ``error`` is NULL for a usable document, else the first that applies:

    * ``malformed``: NULL, empty, unparseable, or not exactly one JSON object;
    * ``unknown key``: a key outside ``fields`` and ``ignored``;
    * ``bad <key>``: an int field that is not one (in ``fields`` order);
    * ``null <key>``: a ``required`` field missing or JSON null (in order).

    A missing or null field takes its value from ``defaults`` (else NULL).  Of a
    repeated key the last value counts, also where it is null.
    Decoded fields are NULL when the error is ``malformed``, ``unknown key``
    or ``bad ...``.  Every parse runs once per row.  Other input columns are
    kept; ``body`` is dropped.
    """
    defaults = dict(defaults or {})
    b = F.col(body)
    # The parser keeps every member of an object in order, repeated keys included.
    members = F.map_entries(F.from_json(b, "map<string,string>", STRICT_JSON))
    staged = with_columns_once(df, {"_members": F.when(single_object(b), members)})
    staged = with_columns_once(staged, {f"_raw_{k}": _last_member("_members", k) for k in fields})
    values: dict[str, Column] = {}
    checks: list[tuple[Column, str]] = []
    for key, kind in fields.items():
        text = F.col(f"_raw_{key}")
        if kind == "int":
            value = _int_value(text)
            checks.append((text.isNotNull() & value.isNull(), f"bad {key}"))
        elif kind == "string":
            value = text
        else:
            raise ValueError(f"unknown field type {kind!r}")
        if key in defaults:
            value = F.when(text.isNull(), F.lit(defaults[key])).otherwise(value)
        values[key] = value
    checks += [(values[k].isNull(), f"null {k}") for k in required]
    allowed = [*fields, *ignored]
    error = F.when(F.col("_members").isNull(), F.lit("malformed")).when(
        F.exists("_members", lambda m: ~m["key"].isin(*allowed)), F.lit("unknown key")
    )
    for condition, reason in checks:
        error = error.when(condition, F.lit(reason))
    decoded = with_columns_once(staged, {"error": error, **{f"_v_{k}": c for k, c in values.items()}})
    hidden = F.coalesce(
        F.col("error").isin("malformed", "unknown key") | F.col("error").startswith("bad "), F.lit(False)
    )
    keep = [c for c in df.columns if c != body]
    return decoded.select(
        *keep,
        *[F.when(~hidden, F.col(f"_v_{k}")).alias(k) for k in fields],
        "error",
    )


def ingest_json(requests: DataFrame, body: str = "body") -> DataFrame:
    """Decode insert request bodies into ``name, age, sex, error``.

    ``error`` is NULL for a usable body, else the first reason that applies:

    * ``malformed``: NULL, empty, unparseable, or not exactly one JSON object;
    * ``unknown key``: a key other than id, name, age, sex;
    * ``bad age``: not a JSON integer or a string holding one (optional minus
      and ASCII digits), or outside 32 bits; a missing or null age is 0;
    * ``null name`` / ``null sex``: missing or null;
    * ``too long``: name over 30 or sex over 11 characters.

    Strings are decoded exactly (never trimmed or cut); of a repeated key the last
    value counts; a supplied id is ignored.  Fields are NULL when the error is
    malformed, unknown key or bad age.  All other input columns are kept.
    """
    decoded = decode_json_objects(
        requests,
        body,
        {"name": "string", "age": "int", "sex": "string"},
        defaults={"age": 0},
        required=("name", "sex"),
        ignored=("id",),
    )
    too_long = (F.char_length("name") > MAX_LENGTH["f_name"]) | (F.char_length("sex") > MAX_LENGTH["f_sex"])
    error = F.coalesce(F.col("error"), F.when(too_long, F.lit("too long")))
    keep = [c for c in requests.columns if c != body]
    return decoded.select(*keep, "name", "age", "sex", error.alias("error"))


def next_id_start(users: DataFrame, first_id: int = FIRST_ID) -> Column:
    """Column expression of max(first_id, largest stored id + 1), as a scalar
    aggregate over ``users``."""
    return F.greatest(F.lit(first_id), F.coalesce(F.max("id") + 1, F.lit(first_id)))


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int = 1,
    existing: DataFrame | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Gives rows consecutive ids in ``order_by`` order, from the larger of
    ``start`` and the largest ``id_col`` of ``existing`` plus one.

    Built on :func:`batchflow.operators.ordering.with_global_position`: ranges
    are numbered locally and shifted by per-range offsets, so no single task
    sees every row.  ``order_by`` should be unique; equal rows are numbered in
    an arbitrary order.
    """
    if existing is not None:
        top = existing.agg(F.max(id_col).alias("m")).first()["m"]
        start = max(start, (top or 0) + 1)
    return with_global_position(df, order_by, pos_col=id_col, start=start)
