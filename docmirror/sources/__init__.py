"""Readers of the source and control tables (Parquet folders or JDBC)."""
