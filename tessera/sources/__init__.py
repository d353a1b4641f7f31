"""Readers and writers: Parquet tables, CSV files, raw log text."""
