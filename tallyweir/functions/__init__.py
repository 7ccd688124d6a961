"""Column expressions for ledger fields, using only built-in Spark functions (no Python UDFs)."""

from tallyweir.functions.amounts import (
    AMOUNT,
    COIN,
    exact_sum,
    or_zero,
    sum_if,
    true_divide,
)
from tallyweir.functions.dates import (
    DAY_SECONDS,
    format_month,
    format_month_short,
    month_label,
    month_label_short,
    month_start,
    months_apart,
    utc_day,
)
from tallyweir.functions.parsing import (
    parse_amount,
    parse_epoch,
    parse_flag,
    parse_hex,
    parse_integer,
    parse_utc_time,
)
from tallyweir.functions.text import (
    fingerprint,
    hex_length,
    non_empty,
    plain_address,
    split_field,
    split_fields,
)

__all__ = [
    "AMOUNT",
    "COIN",
    "DAY_SECONDS",
    "exact_sum",
    "fingerprint",
    "format_month",
    "format_month_short",
    "hex_length",
    "month_label",
    "month_label_short",
    "month_start",
    "months_apart",
    "non_empty",
    "or_zero",
    "parse_amount",
    "parse_epoch",
    "parse_flag",
    "parse_hex",
    "parse_integer",
    "parse_utc_time",
    "plain_address",
    "split_field",
    "split_fields",
    "sum_if",
    "true_divide",
    "utc_day",
]
