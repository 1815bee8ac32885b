"""Source profiling before ingestion: schema discovery, high-water marks and URL parsing."""
