"""Data sources and sinks: topics, file systems, tables and the catalog."""
