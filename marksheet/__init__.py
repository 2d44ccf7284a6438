"""Spark jobs that turn exam result spreadsheets into clean, audited relational tables."""

__version__ = "0.1.0"
