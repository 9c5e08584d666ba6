"""batchflow: batch text and table jobs as Spark DataFrame pipelines.

Subpackages:

* ``functions``: column expressions (line splitting, trimming, strict integer
  parsing, JSON rendering);
* ``sources``: parquet tables, text line sources and sinks, JDBC tables;
* ``operators``: DataFrame-to-DataFrame operators (parsing, counting, joins,
  sorting and routing, top-k, user-table validation);
* ``plans``: the named jobs and reports, each a function of
  ``(spark, tables_dir)``;
* ``streaming``: the continuous forms of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
