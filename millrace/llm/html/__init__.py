"""Main content extraction from web pages. ``extraction`` contains the Spark jobs; the other modules support it."""
