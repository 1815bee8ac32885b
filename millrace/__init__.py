"""Millrace: batch and streaming ingestion, data marts and data quality checks on PySpark.

``functions``   column expressions
``operators``   domain-agnostic DataFrame transformations
``sources``     readers and writers for directories, topics, tables and databases
``streaming``   streaming query execution, event-time handling, ingestion and joins
``plans``       domain-specific jobs and queries, built on the packages above
``llm``         optional: text corpus preprocessing for language model training
"""

__version__ = "0.1.0"
