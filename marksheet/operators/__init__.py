"""Generic DataFrame operators with no exam-specific logic."""
