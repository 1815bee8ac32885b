"""Jobs organized by business domain.

In each package, the job modules take their sources, targets and settings as arguments. ``queries`` binds them to a
dataset directory as functions of ``(spark, data_dir)``, and ``sql`` provides equivalent DuckDB queries for tests.
"""
