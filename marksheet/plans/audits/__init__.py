"""Detect, and where possible repair, data quality issues in sheets and stored tables."""
