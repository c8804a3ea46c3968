"""Data sources and sinks: input tables, landed documents, scratch storage and the warehouse."""
