"""Clinical records: ingest hospital diagnosis files and filter them to cancer cases."""
