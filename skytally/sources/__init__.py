"""Readers and writers: Parquet tables, raw CSV exports, route and position files."""
