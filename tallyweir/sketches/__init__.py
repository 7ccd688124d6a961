"""Approximate analytics using sketches whose size does not grow with the ledger."""
