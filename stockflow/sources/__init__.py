"""Readers for order files, feeds and source databases."""
