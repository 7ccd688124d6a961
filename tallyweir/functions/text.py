"""String functions for raw lines and text fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnOrName, as_column


def split_fields(line: ColumnOrName) -> Column:
    """Split on every comma, treating quotes as literals and keeping trailing empty fields."""
    return F.split(line, ",", -1)


def split_field(line: ColumnOrName, index: int) -> Column:
    """Return the field at a zero-based index, or null if the line has too few fields."""
    return F.get(F.split(line, ",", index + 2), index)


def hex_length(text: ColumnOrName) -> Column:
    """Return a hex field's length minus two for the ``0x`` prefix, even if it is absent."""
    return F.length(text) - 2


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that aggregates ignore them."""
    text = as_column(text)
    return F.when(text != "", text)


def plain_address(address: ColumnOrName) -> Column:
    """Normalize an address by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(address), string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, for comparing long strings without shuffling them."""
    return F.unhex(F.sha2(text, 256))
