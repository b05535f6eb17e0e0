"""Data sources and sinks: Parquet tables, CSV files and persisted upsert tables."""
