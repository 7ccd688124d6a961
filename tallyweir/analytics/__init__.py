"""Descriptive analytics for ledger activity, addresses, contracts and miners."""
