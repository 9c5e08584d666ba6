"""Run a text job from files to files.

    python -m batchflow word-count IN OUT
    python -m batchflow sort IN OUT
    python -m batchflow partition IN OUT
    python -m batchflow secondary-sort IN OUT
    python -m batchflow top-ten IN OUT
    python -m batchflow lookup-join NAMES FACTS OUT
    python -m batchflow int-key-join NAMES FACTS OUT

IN, NAMES and FACTS are text files, folders or globs; OUT must not exist.
Counters, where a job has them, are written as JSON lines to OUT-counters.
"""

from __future__ import annotations

import argparse

from batchflow.plans import documents, lookups, numbers, pairs
from batchflow.operators.records import parse_int_lines, parse_integer_pairs
from batchflow.session import build_session
from batchflow.sources.lines import read_line_table

ONE_INPUT = ("word-count", "sort", "partition", "secondary-sort", "top-ten")
TWO_INPUTS = ("lookup-join", "int-key-join")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="batchflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=ONE_INPUT + TWO_INPUTS)
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    expected = 2 if args.job in ONE_INPUT else 3
    if len(args.paths) != expected:
        parser.error(f"{args.job} takes {expected} paths")
    spark = build_session(args.master, args.shuffle_partitions)
    if args.job in TWO_INPUTS:
        names, facts = (read_line_table(spark, p) for p in args.paths[:2])
        out = args.paths[2]
        run = lookups.run_lookup_join if args.job == "lookup-join" else lookups.run_int_key_join
        run(names, facts, out)
        return
    lines, out = read_line_table(spark, args.paths[0]), args.paths[1]
    if args.job == "word-count":
        documents.run_word_count(lines, out, out + "-counters")
    elif args.job in ("sort", "partition"):
        scheme = "hash" if args.job == "sort" else "modulo"
        numbers.run_routed_sort(parse_int_lines(lines), out, scheme)
    elif args.job == "secondary-sort":
        pairs.run_secondary_sort(parse_integer_pairs(lines), out)
    else:
        numbers.run_top_ten(lines, out)


if __name__ == "__main__":
    main()
