"""Schemas of the four exports and the validation rules that jobs apply to their lines."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from tallyweir.functions import (
    AMOUNT,
    parse_amount,
    parse_epoch,
    parse_flag,
    parse_integer,
)


@dataclass(frozen=True)
class FieldType:
    sql_type: str
    parse: Callable[[Column], Column]


TEXT = FieldType("string", lambda text: text)
LONG = FieldType("bigint", parse_integer)
DECIMAL = FieldType(AMOUNT, parse_amount)
EPOCH = FieldType("bigint", parse_epoch)
FLAG = FieldType("boolean", parse_flag)


@dataclass(frozen=True, eq=False)
class Layout:
    """Definition of an export: its name, raw line table and ordered fields."""

    name: str
    line_table: str
    fields: Mapping[str, FieldType]

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {field_type.sql_type}" for name, field_type in self.fields.items()
        )

    def position(self, field: str) -> int:
        return list(self.fields).index(field)


TRANSACTIONS = Layout(
    "transactions",
    "transaction_lines",
    {
        "hash": TEXT,
        "nonce": LONG,
        "block_hash": TEXT,
        "block_number": LONG,
        "transaction_index": LONG,
        "from_address": TEXT,
        "to_address": TEXT,
        "value": DECIMAL,
        "gas": LONG,
        "gas_price": LONG,
        "input": TEXT,
        "block_timestamp": EPOCH,
        "max_fee_per_gas": LONG,
        "max_priority_fee_per_gas": LONG,
        "transaction_type": LONG,
    },
)

CONTRACTS = Layout(
    "contracts",
    "contract_lines",
    {
        "address": TEXT,
        "bytecode": TEXT,
        "function_sighashes": TEXT,
        "is_token": FLAG,
        "is_collectible": FLAG,
        "block_number": LONG,
    },
)

BLOCKS = Layout(
    "blocks",
    "block_lines",
    {
        "number": LONG,
        "hash": TEXT,
        "parent_hash": TEXT,
        "nonce": TEXT,
        "sha3_uncles": TEXT,
        "logs_bloom": TEXT,
        "transaction_root": TEXT,
        "state_root": TEXT,
        "receipts_root": TEXT,
        "miner": TEXT,
        "difficulty": DECIMAL,
        "total_difficulty": DECIMAL,
        "size": LONG,
        "extra_data": TEXT,
        "gas_limit": LONG,
        "gas_used": LONG,
        "timestamp": EPOCH,
        "transaction_count": LONG,
        "base_fee_per_gas": LONG,
    },
)

SCAMS = Layout(
    "scams",
    "scam_lines",
    {
        "scam_id": LONG,
        "name": TEXT,
        "url": TEXT,
        "coin": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "address": TEXT,
        "status": TEXT,
    },
)

LAYOUTS = (TRANSACTIONS, CONTRACTS, BLOCKS, SCAMS)

# Fixed-length hex fields whose share of the block size is measured by the overhead reports.
BLOCK_HEX_FIELDS = (
    "sha3_uncles",
    "logs_bloom",
    "transaction_root",
    "state_root",
    "receipts_root",
)


@dataclass(frozen=True)
class ValidationRule:
    """A line is valid if it has the layout's field count and ``integer_fields`` parse as integers."""

    name: str
    layout: Layout
    integer_fields: tuple[str, ...] = ()


TRANSACTION_RULE = ValidationRule(
    "transactions", TRANSACTIONS, ("value", "block_timestamp")
)
SCAM_TRANSACTION_RULE = ValidationRule(
    "scam_transactions", TRANSACTIONS, ("value", "block_timestamp", "gas")
)
CONTRACT_RULE = ValidationRule("contracts", CONTRACTS)
BLOCK_RULE = ValidationRule("blocks", BLOCKS)
SIZED_BLOCK_RULE = ValidationRule("sized_blocks", BLOCKS, ("size",))
SCAM_RULE = ValidationRule("scams", SCAMS, ("scam_id",))

RULES = (
    TRANSACTION_RULE,
    SCAM_TRANSACTION_RULE,
    CONTRACT_RULE,
    BLOCK_RULE,
    SIZED_BLOCK_RULE,
    SCAM_RULE,
)


def rules_for(layout: Layout) -> list[ValidationRule]:
    return [rule for rule in RULES if rule.layout is layout]


def required_integer_fields(layout: Layout) -> list[str]:
    """Return the export's fields that any rule requires to be integers, in validation order."""
    return list(
        dict.fromkeys(
            name for rule in rules_for(layout) for name in rule.integer_fields
        )
    )
