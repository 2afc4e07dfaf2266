"""PySpark pipelines for an airline loyalty programme's member and redemption data."""

from wingledger.policy import Policy

__all__ = ["Policy"]
