"""Relational database sources and sinks with parallel reads and atomic writes."""
