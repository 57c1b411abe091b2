"""Inventory analytics over the stock ledger: balances, shortages, ageing and replenishment.

Every movement contributes its signed quantity, regardless of movement type.
"""
