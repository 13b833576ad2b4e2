"""Declared schemas, typed readers, the Parquet warehouse and the shared scratch directory."""
