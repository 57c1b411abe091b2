"""Data sinks: CSV reports, snapshots and relational databases."""
