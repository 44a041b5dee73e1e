"""Streaming versions of the receipt-side models."""
