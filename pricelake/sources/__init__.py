"""Sources and sinks: stored tables, landed raw files, cleaned Parquet, published copies."""
