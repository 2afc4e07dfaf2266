"""Structured Streaming jobs that load files as they arrive.

Each job takes streaming DataFrames and returns the started query. By default it processes all available data
and stops; with ``trigger_interval`` it keeps running. Checkpoints are stored in the warehouse, so repeating the
call resumes the query. No job uses a watermark, so late records are never dropped.
"""
