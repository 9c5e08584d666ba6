"""Small builders for test inputs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession


def lines_df(spark: SparkSession, values: list[str], path: str = "in/part.txt") -> DataFrame:
    """A line table ``path, offset, value`` for one file holding ``values``
    (offsets as a line reader with LF endings would give them)."""
    rows, offset = [], 0
    for v in values:
        rows.append((path, offset, v))
        offset += len(v.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path string, offset bigint, value string")


def text_files_in_order(folder: str) -> list[list[str]]:
    """Lines of every data file under ``folder`` (hidden files skipped), files
    in name order."""
    files = sorted(
        p
        for p in glob.glob(os.path.join(folder, "**", "*"), recursive=True)
        if os.path.isfile(p) and not os.path.basename(p).startswith((".", "_"))
    )
    out = []
    for p in files:
        with open(p, encoding="utf-8", newline="") as fh:
            text = fh.read()
        out.append(text.split("\n")[:-1] if text else [])
    return out


def most_rows(plan, step: str = "") -> int:
    """The most rows that any step of a finished plan, or any whose name begins with
    ``step``, has put out."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan(), step)
    if kind.endswith("QueryStageExec"):
        return most_rows(plan.plan(), step)
    rows, below = plan.metrics().get("numOutputRows"), plan.children()
    own = rows.get().value() if rows.isDefined() and kind.startswith(step) else 0
    return max([own, *(most_rows(below.apply(i), step) for i in range(below.size()))])
