"""Data sources and sinks: declared schemas, tables, topics and CSV extracts."""
