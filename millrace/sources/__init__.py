"""Data sources and sinks: file directories, topics, stored tables and databases."""
