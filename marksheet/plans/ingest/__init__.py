"""Ingest workbooks and sheets into a single cleaned staging table."""
