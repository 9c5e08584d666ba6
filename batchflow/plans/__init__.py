"""Named jobs and reports.  Each is a function of ``(spark, tables_dir)`` that
reads the tables it needs from ``tables_dir`` and returns a DataFrame; jobs
that write text outputs write them into a fresh folder under the session's
shared folder (see :func:`batchflow.sources.tables.shared_folder`)."""
