"""Schemas for the wide result sheet and the five tables built from it."""
