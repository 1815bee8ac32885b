"""Data quality: individual checks on warehouse tables, and the quality gate for the sales mart."""
