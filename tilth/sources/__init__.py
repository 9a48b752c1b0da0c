"""Data sources and sinks: datasets, topics, tables, document stores and files."""
