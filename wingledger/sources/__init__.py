"""Data sources and sinks: feed layouts, file readers, tables and scratch space."""
