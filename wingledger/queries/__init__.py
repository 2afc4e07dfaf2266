"""Predefined queries that run the operators and jobs against a data directory.

Each query takes ``(spark, data_dir)``, plus a ``policy`` if it applies business rules, and returns a DataFrame.
Queries that write tables use a fresh scratch warehouse and return rows read back from it. Each module's companion
``<module>_sql`` is an independent reference implementation in DuckDB SQL; the tests compare their results.
"""
