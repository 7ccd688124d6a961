"""Spark analytics for CSV exports of an account-based blockchain ledger."""

from tallyweir.sources.ledger import Ledger

__all__ = ["Ledger"]
__version__ = "0.1.0"
