"""Pre-load validation, audits of stored tables, and cross-table reconciliation."""
