"""Idempotent batch jobs that compose operators and write to a ``Warehouse``."""
