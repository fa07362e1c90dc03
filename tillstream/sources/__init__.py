"""Data sources and sinks: file systems, topics, databases and the catalog."""
