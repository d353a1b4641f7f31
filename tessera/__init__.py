"""Spark jobs for app-event logs, word streams, least-squares regression and ALS recommenders.

Subpackages: ``functions`` (column expressions), ``operators``
(DataFrame-to-DataFrame jobs), ``sources`` (readers and writers),
``streaming`` (Structured Streaming jobs and sinks) and ``plans`` (queries
over a folder of tables, with expected answers as DuckDB SQL).
"""
