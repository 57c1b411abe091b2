"""Warehouse table storage, load modes and maintenance."""
