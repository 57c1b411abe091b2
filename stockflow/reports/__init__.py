"""The standard stock and order reports, and their exports."""
