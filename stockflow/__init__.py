"""Spark pipelines for order and inventory data: ingestion, validation, loading, stock ledger and reporting."""

__version__ = "0.1.0"
