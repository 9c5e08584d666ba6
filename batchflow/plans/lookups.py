"""Jobs and reports joining keyed fact lines to a key-to-name lookup file
(the ``fact_lines`` and ``name_lines`` tables).

Two join flavours exist, with different line formats:

* the **lookup join** (text keys): names are ``KEY<TAB>NAME`` lines trimmed of
  control characters, the last line of a key wins, and facts keep their key
  text, so ``07`` does not match ``7``.  Unmatched facts are kept.
* the **integer-key join**: names and facts split on white space, keys are
  32-bit integers (``07`` matches ``7``), the smallest name of a key is used,
  and unmatched facts are dropped.  A key that is not an integer fails it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions.text import parse_int32, split_ws
from batchflow.operators import joins as J
from batchflow.operators import records as R
from batchflow.operators.ordering import top_k, with_global_position
from batchflow.operators.similarity import similar_texts
from batchflow.sources.lines import write_lines
from batchflow.sources.tables import fresh_folder, read_table, stored

NAME_LINES = "name_lines"
FACT_LINES = "fact_lines"


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NAME_LINES)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FACT_LINES)


# -- lookup join (text keys) ------------------------------------------------


def name_lookup(names: DataFrame) -> DataFrame:
    """``key, name, lines``: one row per key text among valid name lines, the
    name from the line with the largest (path, offset)."""
    valid = R.parse_name_records(names).filter("valid")
    return J.last_value_per_key(valid, "key", "name", ["path", "offset"])


def lookup_join(names: DataFrame, facts: DataFrame) -> DataFrame:
    """Valid facts joined left-outer to the name lookup on the exact key text:
    ``key, name, f1, f2``."""
    valid = R.parse_fact_records(facts).filter("valid").select("key", "f1", "f2")
    lookup = name_lookup(names).select("key", "name")
    return J.broadcast_lookup_join(valid, lookup, "key", bound=names).select("key", "name", "f1", "f2")


def name_counters(names: DataFrame) -> DataFrame:
    """``names_valid, names_rejected`` as ``counter, value`` rows."""
    parsed = R.parse_name_records(names)
    return R.record_counters(parsed, {"names_valid": F.col("valid"), "names_rejected": ~F.col("valid")})


def lookup_join_counters(names: DataFrame, facts: DataFrame) -> DataFrame:
    """``names_valid, names_rejected, facts_read, facts_rejected,
    rows_written`` as ``counter, value`` rows (exact aggregates)."""
    parsed_facts = R.parse_fact_records(facts)
    fact_counts = R.record_counters(
        parsed_facts,
        {
            "facts_read": F.lit(True),
            "facts_rejected": ~F.col("valid"),
            "rows_written": F.col("valid"),
        },
    )
    return name_counters(names).unionByName(fact_counts)


def run_lookup_join(names: DataFrame, facts: DataFrame, out: str) -> DataFrame:
    """Write ``key<TAB>name<TAB>f1<TAB>f2`` lines (``null`` for a missing name)
    under ``out`` and the counters under ``out-counters``; fails if ``out``
    exists.  Returns the joined rows.  They are computed once and stored; every
    valid fact gives one, so the rejected facts are those read without a row."""
    joined = stored(lookup_join(names, facts), "joined-facts")
    write_lines(joined, out, ["key", "name", "f1", "f2"])
    read, written = facts.count(), joined.count()
    fact_counts = [("facts_read", read), ("facts_rejected", read - written), ("rows_written", written)]
    counters = name_counters(names).unionByName(
        names.sparkSession.createDataFrame(fact_counts, "counter string, value bigint")
    )
    counters.coalesce(1).write.mode("errorifexists").json(out + "-counters")
    return joined


def map_side_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid fact joined to the name file on the exact key text,
    unmatched facts kept, written as text with counters:
    ``key, name, f1, f2``."""
    out = fresh_folder(spark, "lookup-join")
    return run_lookup_join(_names(spark, tables_dir), _facts(spark, tables_dir), out)


def map_side_join_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup join's five counters: ``counter, value``."""
    return lookup_join_counters(_names(spark, tables_dir), _facts(spark, tables_dir))


def facts_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact key text, its name (or NULL) and its valid fact lines:
    ``key, name, facts``.  Facts are counted per key before the join, so the
    join sees one row per key."""
    valid = R.parse_fact_records(_facts(spark, tables_dir)).filter("valid")
    per_key = valid.groupBy("key").agg(F.count("*").alias("facts"))
    names = _names(spark, tables_dir)
    lookup = name_lookup(names).select("key", "name")
    return J.broadcast_lookup_join(per_key, lookup, "key", bound=names).select("key", "name", "facts")


def unmatched_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact key texts with no valid name line: ``key, facts``."""
    valid = R.parse_fact_records(_facts(spark, tables_dir)).filter("valid")
    per_key = valid.groupBy("key").agg(F.count("*").alias("facts"))
    names = _names(spark, tables_dir)
    keys = R.parse_name_records(names).filter("valid").select("key").distinct()
    return per_key.join(J.checked_broadcast(keys, bound=names), "key", "left_anti")


def last_name_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-to-name lookup, last valid line winning: ``key, name, lines``."""
    return name_lookup(_names(spark, tables_dir))


def name_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with two or more different names: ``key, names, winner,
    smallest`` (winner as used by the lookup join, smallest by the
    integer-key join)."""
    valid = R.parse_name_records(_names(spark, tables_dir)).filter("valid")
    per_key = valid.groupBy("key").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.max_by("name", F.struct("path", "offset")).alias("winner"),
        F.min("name").alias("smallest"),
    )
    return per_key.filter(F.size("names") > 1)


def fact_key_skew(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with most valid facts and their share of all valid facts:
    ``rank, key, facts, share``.  Facts are counted per key with a partial
    aggregate; the total is one scalar aggregate."""
    valid = R.parse_fact_records(_facts(spark, tables_dir)).filter("valid")
    per_key = valid.groupBy("key").agg(F.count("*").alias("facts"))
    total = valid.count()
    ranked = top_k(per_key, k, [F.col("facts").desc(), F.col("key").asc()])
    share = F.col("facts") / F.lit(total).cast("double")
    return ranked.select("rank", "key", "facts", share.alias("share"))


def key_text_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact key texts matching no name key as text but one as an integer:
    ``key, int_key, facts``."""
    valid = R.parse_fact_records(_facts(spark, tables_dir)).filter("valid")
    per_key = valid.groupBy("key").agg(F.count("*").alias("facts"))
    names = _names(spark, tables_dir)
    name_keys = R.parse_name_records(names).filter("valid").select("key").distinct()
    missing = per_key.join(J.checked_broadcast(name_keys, bound=names), "key", "left_anti")
    name_ints = name_keys.select(parse_int32("key").alias("int_key")).dropna().distinct()
    with_int = missing.withColumn("int_key", parse_int32("key")).filter(F.col("int_key").isNotNull())
    return with_int.join(J.checked_broadcast(name_ints, bound=names), "int_key", "left_semi").select(
        "key", "int_key", "facts"
    )


def fact_rejects_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact file: lines read, lines without three fields, empty lines:
    ``path, lines, rejected, empty``."""
    parsed = R.parse_fact_records(_facts(spark, tables_dir))
    return parsed.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("value") == "").alias("empty"),
    )


def parse_fact_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact line split into fields: ``path, offset, value, nfields,
    valid, key, f1, f2``."""
    return R.parse_fact_records(_facts(spark, tables_dir)).select(
        "path", "offset", "value", "nfields", "valid", "key", "f1", "f2"
    )


def parse_name_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name line in the TAB format: ``path, offset, valid, key, name``."""
    return R.parse_name_records(_names(spark, tables_dir)).select(
        "path", "offset", "valid", "key", "name"
    )


# -- integer-key join --------------------------------------------------------


def int_key_names(names: DataFrame) -> DataFrame:
    """Non-empty name lines in the integer-key format; a first field that is not
    an integer fails the job.  ``key, valid, name`` plus the line columns."""
    return R.parse_integer_key_names(names, strict=True)


def int_key_facts(facts: DataFrame) -> DataFrame:
    """Fact lines in the integer-key format; a valid fact whose key is not an
    integer fails the job.  ``valid, key, line`` plus the line columns."""
    return R.parse_integer_key_facts(facts)


def int_key_join(names: DataFrame, facts: DataFrame) -> DataFrame:
    """Valid facts inner-joined on the integer key to the smallest valid name:
    ``key, line, name``, after ``path, offset`` when the facts carry them."""
    valid_names = int_key_names(names).filter("valid").select("key", "name")
    keep = ["key", "line"] + [c for c in ("path", "offset") if c in facts.columns]
    valid_facts = int_key_facts(facts).filter("valid").select(*keep)
    joined = J.merge_join(valid_facts, valid_names, "key", bound=names)
    return joined.select(*keep[2:], "key", "line", "name")


def int_key_join_counters(names: DataFrame, facts: DataFrame) -> DataFrame:
    """``names_read, facts_rejected, facts_valid, named_keys`` as ``counter,
    value`` rows."""
    parsed_names = int_key_names(names)
    parsed_facts = int_key_facts(facts)
    read = R.record_counters(parsed_names, {"names_read": F.lit(True)})
    # Referencing the key makes every valid fact's key check run, so a key that
    # is not an integer fails the counters as it fails the join.
    fact_counts = R.record_counters(
        parsed_facts,
        {
            "facts_rejected": ~F.col("valid"),
            "facts_valid": F.col("valid") & F.col("key").isNotNull(),
        },
    )
    named = (
        parsed_names.filter("valid")
        .select("key")
        .distinct()
        .agg(F.count("*").alias("value"))
        .select(F.lit("named_keys").alias("counter"), F.col("value").cast("bigint"))
    )
    return read.unionByName(fact_counts).unionByName(named)


def run_int_key_join(names: DataFrame, facts: DataFrame, out: str) -> DataFrame:
    """Write ``line<TAB>name`` ordered by key over range-ordered files, and the
    counters under ``out-counters``; fails if ``out`` exists.  Returns
    ``key, line, name``.  The range layout also splits on the line and the
    line's position, so a key holding many facts, even many copies of one
    line, spreads over several tasks.  The joined rows are computed once and
    stored."""
    joined = stored(int_key_join(names, facts), "named-facts")
    order = [F.col("key"), F.col("line")]
    if "path" in facts.columns:
        order.append(F.xxhash64("path", "offset"))
    ordered = joined.repartitionByRange(*order).sortWithinPartitions(*order)
    write_lines(ordered, out, ["line", "name"])
    int_key_join_counters(names, facts).coalesce(1).write.mode("errorifexists").json(out + "-counters")
    return joined.select("key", "line", "name")


def reduce_side_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid facts inner-joined to names on integer keys, written as
    ``line<TAB>name`` ordered by key: ``key, line, name``."""
    out = fresh_folder(spark, "int-key-join")
    return run_int_key_join(_names(spark, tables_dir), _facts(spark, tables_dir), out)


def reduce_side_join_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer-key join's four counters: ``counter, value``."""
    return int_key_join_counters(_names(spark, tables_dir), _facts(spark, tables_dir))


def named_facts_per_int_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per integer key, its name and its matched facts: ``key, name, facts``.
    Facts are counted per key before joining."""
    valid_facts = int_key_facts(_facts(spark, tables_dir)).filter("valid")
    per_key = valid_facts.groupBy("key").agg(F.count("*").alias("facts"))
    names = _names(spark, tables_dir)
    valid_names = int_key_names(names).filter("valid").select("key", "name")
    return J.merge_join(per_key, valid_names, "key", bound=names).select("key", "name", "facts")


def run_subject_ranking(names: DataFrame, facts: DataFrame, counters_out: str) -> DataFrame:
    """Mean score of every named key in every subject and its place there:
    ``subject, key, name, facts, avg_score, place``.  Equal means share a place
    and the next places are skipped.

    The second field of a fact is its subject, the third its score.  Named facts
    whose score is not a 32-bit integer are left out; ``facts_ranked`` and
    ``facts_without_score`` are written to ``counters_out``.

    Facts are summed per subject and key before the join.  Places come from
    positions in one global order, so a subject with very many keys is spread
    over several tasks."""
    fields = split_ws("value")
    scored = int_key_facts(facts).filter("valid").select(
        "key", F.get(fields, 1).alias("subject"), parse_int32(F.get(fields, 2)).alias("score")
    )
    sums = scored.groupBy("subject", "key").agg(
        F.count("score").alias("facts"), F.sum("score").alias("total"), F.count("*").alias("named")
    )
    valid_names = int_key_names(names).filter("valid").select("key", "name")
    named = stored(J.merge_join(sums, valid_names, "key", bound=names), "scores")
    counters = named.agg(
        F.coalesce(F.sum("facts"), F.lit(0)).alias("facts_ranked"),
        F.coalesce(F.sum(F.col("named") - F.col("facts")), F.lit(0)).alias("facts_without_score"),
    )
    counters.write.mode("errorifexists").json(counters_out)
    means = named.filter("facts > 0").withColumn("avg_score", F.col("total") / F.col("facts"))
    placed = with_global_position(means, [F.col("subject"), F.col("avg_score").desc()])
    ties = placed.groupBy("subject", "avg_score").agg(F.min("pos").alias("at"))
    first = ties.groupBy("subject").agg(F.min("at").alias("first"))
    places = ties.join(first, "subject").select("subject", "avg_score", (F.col("at") - F.col("first") + 1).alias("place"))
    return placed.join(places, ["subject", "avg_score"]).select(
        "subject", "key", "name", "facts", "avg_score", "place"
    )


def subject_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named keys ranked by mean score in every subject:
    ``subject, key, name, facts, avg_score, place``."""
    counters = fresh_folder(spark, "subject-ranking-counters")
    return run_subject_ranking(_names(spark, tables_dir), _facts(spark, tables_dir), counters)


def parse_integer_key_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty name lines in the integer-key format, without failing:
    ``path, offset, key, valid, name``."""
    return R.parse_integer_key_names(_names(spark, tables_dir)).select(
        "path", "offset", "key", "valid", "name"
    )


def tagged_union_names_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name lines (tag 0) and valid fact lines (tag 1) keyed by integer key,
    co-located by key with names first: ``key, tag, value``."""
    names = int_key_names(_names(spark, tables_dir)).select("key", "value")
    facts = int_key_facts(_facts(spark, tables_dir)).filter("valid").select("key", "value")
    return R.tagged_union([names, facts], "key").select("key", "tag", "value")



# -- agreement of the two joins ----------------------------------------------

JOIN_OUTCOMES = ("both", "text key only", "integer key only", "neither")


def join_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid fact lines (three white-space fields) by which join finds a name
    for them: ``outcome, facts`` with outcome ``both``, ``text key only``,
    ``integer key only`` or ``neither``.

    The text-key side matches the key text against valid ``KEY<TAB>NAME``
    lines; the integer-key side reads the key as a 32-bit integer (NULL when it
    is not one, instead of failing) and matches it against the keys of valid
    integer-key name lines.  Facts are counted per key text first, so both
    lookups see one row per distinct key.
    """
    names = _names(spark, tables_dir)
    facts = R.parse_fact_records(_facts(spark, tables_dir)).filter("valid")
    per_key = facts.groupBy("key").agg(F.count("*").alias("facts"))
    text_keys = (
        R.parse_name_records(names).filter("valid").select("key").distinct()
        .withColumn("text_match", F.lit(True))
    )
    int_keys = (
        R.parse_integer_key_names(names).filter("valid").select(F.col("key").alias("int_key")).distinct()
        .withColumn("int_match", F.lit(True))
    )
    marked = (
        per_key.join(J.checked_broadcast(text_keys, bound=names), "key", "left")
        .withColumn("int_key", parse_int32("key"))
        .join(J.checked_broadcast(int_keys, bound=names), "int_key", "left")
    )
    text_match = F.coalesce(F.col("text_match"), F.lit(False))
    int_match = F.coalesce(F.col("int_match"), F.lit(False))
    outcome = (
        F.when(text_match & int_match, F.lit("both"))
        .when(text_match, F.lit("text key only"))
        .when(int_match, F.lit("integer key only"))
        .otherwise(F.lit("neither"))
    )
    return marked.groupBy(outcome.alias("outcome")).agg(F.sum("facts").cast("bigint").alias("facts"))


# -- line shape reports ------------------------------------------------------


def name_line_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name lines by shape in the ``KEY<TAB>NAME`` format, to see why lines
    are rejected: ``shape, lines`` with shape ``valid`` (two fields),
    ``empty`` (nothing left after trimming), ``one field`` (no TAB inside) or
    ``extra fields`` (three or more)."""
    parsed = R.parse_records(_names(spark, tables_dir), ["key", "name"], "tab", trim=True)
    trimmed_empty = F.col("key").isNull() & (F.length(F.regexp_replace("value", "[\\x00-\\x20]", "")) == 0)
    shape = (
        F.when(F.col("valid"), F.lit("valid"))
        .when(trimmed_empty, F.lit("empty"))
        .when(F.col("nfields") == 1, F.lit("one field"))
        .otherwise(F.lit("extra fields"))
    )
    return parsed.groupBy(shape.alias("shape")).agg(F.count("*").alias("lines"))


def fact_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many fact lines split into each number of white-space fields:
    ``nfields, lines`` (valid facts have three)."""
    parsed = R.parse_fact_records(_facts(spark, tables_dir))
    return parsed.groupBy("nfields").agg(F.count("*").alias("lines"))


def similar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ by one or two characters, the rarer one being the likelier
    mistake: ``name_a, name_b, distance, lines_a, lines_b``."""
    parsed = R.parse_name_records(_names(spark, tables_dir)).filter("valid")
    names = stored(parsed.groupBy("name").agg(F.count("*").alias("lines")), "names")
    found = similar_texts(names.select(F.col("name").alias("text")))
    for side in ("a", "b"):
        counts = names.select(F.col("name").alias(f"text_{side}"), F.col("lines").alias(f"lines_{side}"))
        found = found.join(counts, f"text_{side}")
    return found.select(
        F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "distance", "lines_a", "lines_b"
    )
