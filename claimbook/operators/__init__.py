"""Relational operators that build the ledger models."""
