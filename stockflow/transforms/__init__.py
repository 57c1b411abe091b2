"""Source-to-warehouse transformations for master data, orders, the ledger and reseller stock."""
