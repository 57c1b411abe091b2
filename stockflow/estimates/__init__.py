"""Approximate queries with known error bounds: sketches, samples and Bloom filters."""
