"""Strict parsers for typed fields. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.amounts import AMOUNT
from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.functions.dates import DAY_SECONDS

# An optional sign and ASCII digits, allowing single underscores between digits and surrounding
# ASCII whitespace. Possessive quantifiers prevent a regex stack overflow on long strings.
_INTEGER = r"\A\s*+[+-]?[0-9]++(?:_[0-9]++)*+\s*+\z"
# Fast path: nearly all integer fields contain only digits.
_DIGITS = r"\A[0-9]+\z"
# Up to 32 hex digits, excluding leading zeros.
_HEX = r"\A0*([0-9a-fA-F]{1,32})\z"
_UTC_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] UTC\z"
)

# The first second of the year 1900 and the last of the year 9999.
MIN_EPOCH = -2_208_988_800
MAX_EPOCH = 253_402_300_799


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a base-10 integer that fits ``data_type``.

    A plain cast is too lenient: casting to decimal turns ``1.5`` into 2 and ``1e3`` into 1000.
    """
    text = as_column(text)
    digits_only = F.when(text.rlike(_DIGITS), text)
    normalized = F.replace(F.when(text.rlike(_INTEGER), text), F.lit("_"))
    return F.coalesce(digits_only, normalized).try_cast(data_type)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an integer of up to 38 digits."""
    return parse_integer(text, AMOUNT)


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse epoch seconds within the years 1900 to 9999."""
    seconds = parse_integer(text)
    return F.when(seconds.between(MIN_EPOCH, MAX_EPOCH), seconds)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` (ASCII case-insensitive), rejecting surrounding whitespace."""
    text = as_column(text)
    return F.when(text.rlike(r"(?i)\Atrue\z"), True).when(
        text.rlike(r"(?i)\Afalse\z"), False
    )


def parse_hex(digits: ColumnOrName) -> Column:
    """Parse case-insensitive hex with no ``0x`` prefix into an amount of up to 38 digits."""
    extracted = F.regexp_extract(digits, _HEX, 1)
    padded = F.lpad(F.when(extracted != "", extracted), 32, "0")
    # conv is limited to 64 bits, so convert the high and low halves separately.
    high, low = (
        F.conv(F.substring(padded, start, 16), 16, 10).cast(AMOUNT) for start in (1, 17)
    )
    in_range = F.lower(padded) < f"{10**38:032x}"
    return F.when(in_range, high * F.lit(str(2**64)).cast(AMOUNT) + low)


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a timestamp like ``2018-01-31 23:59:59 UTC`` into epoch seconds."""
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint")
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    epoch_seconds = days * DAY_SECONDS + hours * 3600 + minutes * 60 + seconds
    return F.when(as_column(text).rlike(_UTC_TIME), epoch_seconds)
