"""Loyalty points: the ledger, balances and module unlocks."""
