"""Export the five tables to, and import them from, relational databases."""
