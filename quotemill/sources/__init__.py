"""Data sources and sinks: the quote service, topics, tables and databases."""
