"""Bulk jobs and reports for the user table: get-by-id lookups, insert
requests, and the stored table itself (``user_rows``, ``user_requests``,
``user_lookups``).

A get-by-id request names the id as text; it matches when the text is an
optional sign and ASCII digits whose value fits 32 bits and is a stored id.
Insert requests are JSON bodies decoded and validated by
:func:`batchflow.operators.users.ingest_json`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.functions.json import flat_json
from batchflow.functions.text import parse_int32
from batchflow.operators import joins as J
from batchflow.operators import users as U
from batchflow.operators.ordering import max_before, top_k
from batchflow.operators.periods import activity_periods
from batchflow.sources.lines import tab_line, write_lines
from batchflow.sources.tables import fresh_folder, read_appended, read_table

USER_ROWS = "user_rows"
USER_REQUESTS = "user_requests"
USER_LOOKUPS = "user_lookups"

# Arrival order of insert requests.
ARRIVAL_ORDER = ("received_at", "request_id")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_ROWS)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_REQUESTS)


def _lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_LOOKUPS)


# -- get by id ---------------------------------------------------------------


def requested_id(id_text: str = "id_text") -> F.Column:
    """The id a lookup asks for, as BIGINT, or NULL when the text is not a
    32-bit integer (no trimming: a leading space never matches)."""
    return parse_int32(id_text).cast("bigint")


def answer_lookups(
    lookups: DataFrame, users: DataFrame, max_broadcast_rows: int = J.DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One row per lookup: ``lookup_id, found, id, name, age, sex, body``
    (public record and its JSON; NULLs when not found).  The user table is
    broadcast up to ``max_broadcast_rows`` rows, if proven small, else both sides are shuffled and adaptive
    execution splits a hot id."""
    public = U.project_columns(users).withColumn("body", flat_json("id", "name", "age", "sex"))
    requests = lookups.select("lookup_id", requested_id().alias("id"))
    answered = J.lookup_by_key(requests, public, "id", max_broadcast_rows, bound=users)
    return answered.select(
        "lookup_id",
        "found",
        F.when(F.col("found"), F.col("id")).alias("id"),
        "name",
        "age",
        "sex",
        "body",
    )


def user_get_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every get-by-id lookup answered in bulk: ``lookup_id, found, id, name,
    age, sex, body``."""
    return answer_lookups(_lookups(spark, tables_dir), _users(spark, tables_dir))


def user_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup answered as of its own time: it finds the users stored or
    inserted up to that instant.  ``lookup_id, found, id, name, age, sex,
    request_id``, the last one naming the insert request that made the user.

    An id belongs to one user for good, so one join on the id and a comparison
    of the two times replay the whole log."""
    users = _users(spark, tables_dir)
    inserted = U.assign_ids(_accepted(_requests(spark, tables_dir)), list(ARRIVAL_ORDER), first_new_id(users))
    everyone = (
        U.project_columns(users, {**U.STORED_TO_PUBLIC, "f_create_time": "created"})
        .withColumn("request_id", F.lit(None).cast("bigint"))
        .unionByName(inserted.withColumnRenamed("received_at", "created"))
    )
    lookups = _lookups(spark, tables_dir).select("lookup_id", "requested_at", requested_id().alias("id"))
    answered = J.lookup_by_key(lookups, everyone, "id")
    existed = F.col("found") & F.coalesce(F.col("created") <= F.col("requested_at"), F.lit(False))
    known = [F.when(existed, F.col(c)).alias(c) for c in ("id", "name", "age", "sex", "request_id")]
    return answered.select("lookup_id", existed.alias("found"), *known)


def _lookup_counts(lookups: DataFrame, users: DataFrame, by: list[str]) -> DataFrame:
    """Lookups pre-counted per ``by`` (which holds ``id_text``), then marked found or not
    by one join on distinct keys, so a hot id never crowds a task."""
    counted = lookups.groupBy(*by).agg(F.count("*").alias("lookups"))
    ids = users.select("id").distinct().withColumn("found", F.lit(True))
    marked = counted.withColumn("id", requested_id())
    joined = marked.join(J.checked_broadcast(ids, bound=users), "id", "left")
    return joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def missing_user_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested id texts that found no user, with their count and whether the
    text is a 32-bit integer: ``id_text, lookups, numeric``."""
    counts = _lookup_counts(_lookups(spark, tables_dir), _users(spark, tables_dir), ["id_text"])
    missing = counts.filter(~F.col("found"))
    return missing.select("id_text", "lookups", F.col("id").isNotNull().alias("numeric"))


def top_looked_up_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users found by most lookups, ties by smaller id:
    ``rank, id, name, lookups``."""
    lookups = _lookups(spark, tables_dir).select(requested_id().alias("id")).filter(F.col("id").isNotNull())
    per_id = lookups.groupBy("id").agg(F.count("*").alias("lookups"))
    users = _users(spark, tables_dir).select("id", F.col("f_name").alias("name"))
    found = per_id.join(J.checked_broadcast(users, bound=users), "id", "inner")
    ranked = top_k(found, k, [F.col("lookups").desc(), F.col("id").asc()])
    return ranked.select("rank", "id", "name", "lookups")


def lookup_outcomes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups per calendar day split into found and not found:
    ``day, lookups, found, not_found``."""
    lookups = _lookups(spark, tables_dir).withColumn("day", F.to_date("requested_at"))
    counts = _lookup_counts(lookups, _users(spark, tables_dir), ["day", "id_text"])
    return counts.groupBy("day").agg(
        F.sum("lookups").alias("lookups"),
        F.sum(F.when(F.col("found"), F.col("lookups")).otherwise(0)).alias("found"),
        F.sum(F.when(~F.col("found"), F.col("lookups")).otherwise(0)).alias("not_found"),
    )


def user_interest_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a user was looked up again and again, without a pause of more
    than a day: ``id, started_at, ended_at, lookups``."""
    lookups = _lookups(spark, tables_dir).select(requested_id().alias("id"), "requested_at")
    periods = activity_periods(lookups.filter(F.col("id").isNotNull()), "id", "requested_at")
    users = _users(spark, tables_dir)
    known = periods.join(J.checked_broadcast(users.select("id"), bound=users), "id", "left_semi")
    return known.withColumnRenamed("events", "lookups")


# -- insert requests ---------------------------------------------------------


def ingest_user_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every insert request decoded: ``request_id, received_at, name, age,
    sex, error``."""
    return U.ingest_json(_requests(spark, tables_dir))


def _accepted(requests: DataFrame) -> DataFrame:
    decoded = U.ingest_json(requests)
    return decoded.filter(F.col("error").isNull()).drop("error")


def stamp_audit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests with one creation and modification instant for the
    run: ``request_id, name, age, sex, f_create_time, f_modify_time``."""
    accepted = _accepted(_requests(spark, tables_dir))
    stamped = U.stamp_audit_times(accepted)
    return stamped.select("request_id", "name", "age", "sex", "f_create_time", "f_modify_time")


def first_new_id(users: DataFrame) -> int:
    """max(6, largest stored id + 1), one scalar aggregate."""
    return users.agg(U.next_id_start(users).alias("s")).first()["s"]


def assign_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests with consecutive new ids in arrival order:
    ``id, request_id, name, age, sex``."""
    accepted = _accepted(_requests(spark, tables_dir))
    start = first_new_id(_users(spark, tables_dir))
    with_ids = U.assign_ids(accepted, list(ARRIVAL_ORDER), start)
    return with_ids.select("id", "request_id", "name", "age", "sex")


def insert_rejections_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per outcome (``accepted`` or the rejection reason):
    ``outcome, requests, distinct_ids``."""
    decoded = U.ingest_json(_requests(spark, tables_dir))
    outcome = F.coalesce(F.col("error"), F.lit("accepted"))
    return decoded.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("requests"), F.count_distinct("request_id").alias("distinct_ids")
    )


def redelivered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that arrived more than once: ``request_id, copies,
    received_at``.  A report only; every copy stays a separate insert."""
    per_id = _requests(spark, tables_dir).groupBy("request_id").agg(
        F.count("*").alias("copies"), F.max("received_at").alias("received_at")
    )
    return per_id.filter(F.col("copies") > 1)


def late_insert_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests received earlier than some request with a smaller id:
    ``request_id, received_at, lateness_seconds``."""
    one_per_id = _requests(spark, tables_dir).groupBy("request_id").agg(
        F.max("received_at").alias("received_at")
    )
    with_ahead = max_before(one_per_id, "request_id", "received_at", "ahead")
    late = with_ahead.filter(F.col("ahead") > F.col("received_at"))
    seconds = F.expr("timestampdiff(MICROSECOND, received_at, ahead)") / 1e6
    return late.select("request_id", "received_at", seconds.alias("lateness_seconds"))


# -- the insert job ----------------------------------------------------------


NEW_ROWS = (
    "request_id bigint, id bigint, f_name string, f_age int, f_sex string, "
    "f_create_time timestamp_ntz, f_modify_time timestamp_ntz, run string, attempt string"
)
QUARANTINE = "request_id bigint, received_at timestamp_ntz, reason string, run string, attempt string"
RUNS = "run string, attempt string, committed_at timestamp, accepted bigint, next_id bigint"


def _committed(spark: SparkSession, table_dir: str, name: str, schema: str) -> DataFrame:
    runs = read_appended(spark, f"{table_dir}/runs", RUNS)
    attempts = runs.groupBy("run").agg(F.min("attempt").alias("attempt"))
    rows = read_appended(spark, f"{table_dir}/{name}", schema)
    return rows.join(J.checked_broadcast(attempts, bound=runs), ["run", "attempt"], "left_semi").drop("attempt")


def committed_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """User rows appended by committed runs of :func:`run_user_insert`, with
    their ``request_id`` and ``run``."""
    return _committed(spark, table_dir, "rows", NEW_ROWS)


def committed_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requests rejected by committed runs: ``request_id, received_at, reason, run``."""
    return _committed(spark, table_dir, "quarantine", QUARANTINE)


def user_table(users: DataFrame, table_dir: str) -> DataFrame:
    """The user table as lookups see it: stored rows and those that committed
    runs appended."""
    appended = committed_rows(users.sparkSession, table_dir)
    return users.select(*U.STORED_COLUMNS).unionByName(appended.select(*U.STORED_COLUMNS))


def run_user_insert(
    requests: DataFrame,
    users: DataFrame,
    table_dir: str,
    run: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Validate insert requests and append the accepted ones as new users.

    Writes under ``table_dir``: ``rows`` (new user rows), ``quarantine``
    (rejected requests with ``reason``) and ``runs`` (one row per committed run).
    Every attempt of a run writes under an id of its own, and its ``runs`` row,
    written last, is the commit: readers take committed attempts only, so what a
    crashed attempt left behind never shows.

    A rerun is recognised by its name: a ``run`` that is already committed adds
    nothing.  Give a job that may be retried, or a micro-batch, a fixed name;
    without one every call is a new run.  Requests are never compared with those
    of other runs, since a redelivered copy is an insert of its own.

    New ids continue after the stored ones, then from run to run; ``users`` is
    searched for its largest id by the first run only.  Runs on one table must
    not overlap.  Returns the rows of this run: ``request_id, id, name, age, sex``.
    """
    spark = requests.sparkSession
    run = run or f"run-{uuid.uuid4().hex}"
    done = read_appended(spark, f"{table_dir}/runs", RUNS).agg(
        F.count_if(F.col("run") == run).alias("commits"), F.max("next_id").alias("next_id")
    ).first()
    if done["commits"] == 0:
        start = done["next_id"] or first_new_id(users)
        _insert_attempt(requests, table_dir, run, start, at)
    return as_public_rows(committed_rows(spark, table_dir).filter(F.col("run") == run))


def _insert_attempt(
    requests: DataFrame, table_dir: str, run: str, start: int, at: dt.datetime | None
) -> None:
    spark = requests.sparkSession
    attempt = f"attempt-{uuid.uuid4().hex}"
    tags = {"run": F.lit(run), "attempt": F.lit(attempt)}
    decoded = U.ingest_json(requests)
    accepted = decoded.filter(F.col("error").isNull()).drop("error")
    stamped = U.stamp_audit_times(U.assign_ids(accepted, list(ARRIVAL_ORDER), start), at)
    new_rows = U.project_columns(
        stamped, {"request_id": "request_id", **U.PUBLIC_TO_STORED, **{c: c for c in U.AUDIT_COLUMNS}}
    )
    rejected = decoded.filter(F.col("error").isNotNull()).select(
        "request_id", "received_at", F.col("error").alias("reason")
    )
    for name, rows in (("rows", new_rows), ("quarantine", rejected)):
        rows.withColumns(tags).write.mode("append").partitionBy("attempt").parquet(f"{table_dir}/{name}")
    written = read_appended(spark, f"{table_dir}/rows", NEW_ROWS).filter(F.col("attempt") == attempt)
    summary = written.agg(F.count("*").alias("accepted")).select(
        F.lit(run).alias("run"),
        F.lit(attempt).alias("attempt"),
        F.current_timestamp().alias("committed_at"),
        "accepted",
        (F.lit(start).cast("bigint") + F.col("accepted")).alias("next_id"),
    )
    summary.coalesce(1).write.mode("append").parquet(f"{table_dir}/runs")


def as_public_rows(rows: DataFrame) -> DataFrame:
    """Appended user rows as ``request_id, id, name, age, sex``."""
    return rows.select(
        "request_id",
        "id",
        F.col("f_name").alias("name"),
        F.col("f_age").alias("age"),
        F.col("f_sex").alias("sex"),
    )


def user_insert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every insert request, give accepted users consecutive new ids
    in arrival order, stamp audit times, append them to a user table folder and
    quarantine the rest: ``request_id, id, name, age, sex``."""
    table_dir = fresh_folder(spark, "user-table")
    return run_user_insert(_requests(spark, tables_dir), _users(spark, tables_dir), table_dir)


def user_table_after_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table as lookups see it after one insert run, stored rows
    unchanged and new ones added: ``id, f_name, f_age, f_sex, f_create_time,
    f_modify_time``."""
    table_dir = fresh_folder(spark, "user-table")
    users = _users(spark, tables_dir)
    run_user_insert(_requests(spark, tables_dir), users, table_dir)
    return user_table(users, table_dir)


# -- the stored table --------------------------------------------------------


def project_user_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table under its public names: ``id, name, age, sex``."""
    return U.project_columns(_users(spark, tables_dir))


def check_user_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its rule violations: ``id, f_name, f_sex,
    violations``."""
    checked = U.check_constraints(_users(spark, tables_dir))
    return checked.select("id", "f_name", "f_sex", "violations")


def run_export_json(users: DataFrame, out: str) -> DataFrame:
    """Write the public form of every user as JSON lines under ``out`` (failing
    if it exists); returns ``id, value``."""
    public = U.project_columns(users)
    rows = public.select("id", flat_json("id", "name", "age", "sex").alias("value"))
    rows.select("value").write.mode("errorifexists").text(out)
    return rows


def export_user_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table as JSON lines: ``id, value``."""
    out = fresh_folder(spark, "users-json")
    return run_export_json(_users(spark, tables_dir), out)


USER_TEXT_COLUMNS = ("id", "f_name", "f_age", "f_sex", "f_create_time", "f_modify_time")


def user_text_line() -> F.Column:
    """A stored row as one TAB-separated line, timestamps as
    ``yyyy-MM-dd HH:mm:ss`` and NULL as ``null``."""
    cols = [
        F.date_format(c, "yyyy-MM-dd HH:mm:ss") if c in U.AUDIT_COLUMNS else F.col(c)
        for c in USER_TEXT_COLUMNS
    ]
    return tab_line(*cols)


def run_user_text_lines(users: DataFrame, out: str) -> DataFrame:
    """Write one TAB-separated line per stored row under ``out`` (failing if it
    exists); returns ``id, line``."""
    rows = users.select("id", user_text_line().alias("line"))
    write_lines(rows, out, ["line"])
    return rows


def user_rows_as_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table as TAB-separated text lines: ``id, line``."""
    out = fresh_folder(spark, "users-text")
    return run_user_text_lines(_users(spark, tables_dir), out)


def repeated_user_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored users with the same name, age and sex:
    ``f_name, f_age, f_sex, copies, first_id, last_id, first_created,
    last_created``."""
    groups = _users(spark, tables_dir).groupBy("f_name", "f_age", "f_sex").agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("f_create_time").alias("first_created"),
        F.max("f_create_time").alias("last_created"),
    )
    return groups.filter(F.col("copies") > 1)


def users_created_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users created and modified per day, and users existing by then:
    ``day, created, modified, total_users``.  Rows are counted per day first;
    the running total runs over the small table of days."""
    users = _users(spark, tables_dir)
    created = users.select(F.to_date("f_create_time").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("m"))
    modified = users.filter(F.col("f_modify_time") > F.col("f_create_time")).select(
        F.to_date("f_modify_time").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("m")
    )
    per_day = created.unionByName(modified).groupBy("day").agg(
        F.sum("c").cast("bigint").alias("created"), F.sum("m").cast("bigint").alias("modified")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("total_users", F.sum("created").over(so_far).cast("bigint"))

