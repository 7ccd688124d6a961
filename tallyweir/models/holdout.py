"""Deterministic split into training and holdout sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(hex_id_col: str) -> Column:
    """Flag a fixed 25% of hashes or addresses as holdout, based on the last hex digit."""
    return F.substring(hex_id_col, -1, 1).isin("0", "1", "2", "3")
