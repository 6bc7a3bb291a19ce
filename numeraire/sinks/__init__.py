"""Output sinks: layered Parquet tables, keyed tables, and relational databases."""
