"""Reports and checks composed from the ledger models."""
