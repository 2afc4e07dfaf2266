"""Transformations that take and return DataFrames without writing to any table."""
