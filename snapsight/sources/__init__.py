"""Data sources and sinks: Parquet season tables, CSV deliveries and persisted results."""
