"""Parquet table access and the shared work folder.

Tables live as ``<tables_dir>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan.

Jobs that write text outputs, checkpoints or stream state use one shared
folder: the cluster's ``spark.checkpoint.dir``.  It is read from the session;
only a local session without one gets a private folder, so that tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Uses the session's checkpoint directory (``spark.checkpoint.dir`` or one set
    with ``setCheckpointDir``).  When none is set and the session runs in local
    mode, a fresh private folder is created and registered as the checkpoint
    directory.  On a cluster without one this raises, because a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder for one run."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, for results
    that several steps use."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows appended under ``folder`` so far.  The schema is fixed, so a folder
    that is missing or holds no row yet reads as an empty table."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
