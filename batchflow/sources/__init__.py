"""Sources and sinks: parquet tables, text lines, JDBC tables."""
