"""Duplicate detection for the product catalogue."""
