"""Output sinks: Parquet stores, SQL scripts and relational databases."""
