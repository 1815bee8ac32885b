"""Product feed: load product versions from CSV into a database, then publish changes to a topic and archive them."""
