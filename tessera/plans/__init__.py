"""Queries over a folder of Parquet tables, one function of (spark, tables_dir) each."""
