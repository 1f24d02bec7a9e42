"""Data sources and sinks: CSV folders, Parquet tables, databases and scratch storage."""
