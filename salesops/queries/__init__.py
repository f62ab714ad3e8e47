"""Extracts, reports, jobs and streams exposed as functions of a SparkSession and a data directory.

Queries use the default parameters in `defaults`. Jobs and streams are fully executed, but write to
a new state directory in the session's scratch space, so the source data is not modified.

A function `name` has a matching `NAME_SQL` constant if its result can be expressed in SQL. This
reference SQL is written for DuckDB, independently of the Spark plan, and the tests compare the two.
"""
