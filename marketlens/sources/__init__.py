"""Table sources and sinks: the Parquet marketplace tables, uploaded CSV files and snapshots."""
