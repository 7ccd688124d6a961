"""Access to a ledger's typed records, independent of how its raw lines are stored."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import month_start
from tallyweir.operators.ordering import get_latest_records
from tallyweir.sources import layouts
from tallyweir.sources.layouts import Layout, ValidationRule
from tallyweir.sources.lines import read_line_table, scan_dataset, stream_inbox
from tallyweir.sources.records import parse_records


@dataclass(frozen=True)
class Ledger:
    """Provides lazy DataFrames of valid records. Duplicates are retained unless otherwise noted.

    ``lines`` returns an export's raw lines. Text exports have only ``line``; operations that depend
    on delivery order also need the ``line_id`` and ``delivered_at`` columns of line tables.
    """

    lines: Callable[[Layout], DataFrame]

    @classmethod
    def from_exports(cls, spark: SparkSession, root: str) -> Self:
        return cls(partial(scan_dataset, spark, root))

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> Self:
        return cls(partial(read_line_table, spark, root))

    @classmethod
    def from_inbox(cls, spark: SparkSession, root: str) -> Self:
        return cls(partial(stream_inbox, spark, root))

    def delivered_before(self, cutoff: datetime) -> Self:
        """Return a ledger of lines delivered before ``cutoff``. Naive datetimes are treated as UTC."""
        cutoff_col = F.lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC))
        return type(self)(
            lambda layout: self.lines(layout).filter(F.col("delivered_at") < cutoff_col)
        )

    def records(self, rule: ValidationRule, *extra_integer_fields: str) -> DataFrame:
        """Parse the lines that pass ``rule`` and also have integers in ``extra_integer_fields``."""
        integer_fields = (*rule.integer_fields, *extra_integer_fields)
        return parse_records(self.lines(rule.layout), rule.layout, integer_fields)

    def transactions(self, *extra_integer_fields: str) -> DataFrame:
        """Return transactions with an integer value and timestamp, adding ``month_start``."""
        records = self.records(layouts.TRANSACTION_RULE, *extra_integer_fields)
        return records.withColumn("month_start", month_start("block_timestamp"))

    def scam_transactions(self) -> DataFrame:
        """Return transactions eligible for scam totals, which also require an integer ``gas``."""
        return self.transactions(*layouts.SCAM_TRANSACTION_RULE.integer_fields)

    def priced_transactions(self) -> DataFrame:
        """Return transactions with a valid ``gas`` and ``gas_price``."""
        return self.transactions("gas", "gas_price")

    def numbered_transactions(self) -> DataFrame:
        """Return all transactions with a valid nonce, even if the value or timestamp is malformed."""
        return self.records(
            ValidationRule("numbered_transactions", layouts.TRANSACTIONS, ("nonce",))
        )

    def transfers(self) -> DataFrame:
        """Return transactions with a positive value between two different non-empty addresses."""
        return self.transactions().filter(
            "value > 0 AND from_address != '' AND to_address != '' AND from_address != to_address"
        )

    def distinct_transfers(self) -> DataFrame:
        """Deduplicate transfers, keeping the latest delivered record for each non-empty hash."""
        return get_latest_records(self.transfers().filter("hash != ''"), "hash")

    def contracts(self) -> DataFrame:
        """Return contract listings. Only the field count is validated, so header rows are included."""
        return self.records(layouts.CONTRACT_RULE)

    def blocks(self, *extra_integer_fields: str) -> DataFrame:
        """Return blocks, including non-canonical ones. Header rows pass unless a field is validated.

        ``states_base_fee`` distinguishes an unparseable base fee (the last field) from an empty one.
        """
        records = self.records(layouts.BLOCK_RULE, *extra_integer_fields)
        return records.withColumn("states_base_fee", ~F.col("line").endswith(","))

    def sized_blocks(self, *extra_integer_fields: str) -> DataFrame:
        """Return blocks with a valid size."""
        return self.records(layouts.SIZED_BLOCK_RULE, *extra_integer_fields)

    def distinct_blocks(self, *extra_integer_fields: str) -> DataFrame:
        """Deduplicate blocks, keeping the latest delivered record for each non-empty hash."""
        return get_latest_records(
            self.blocks(*extra_integer_fields).filter("hash != ''"), "hash"
        )

    def reports(self) -> DataFrame:
        """Return scam reports with an integer ID. Each report links one address to one scam."""
        return self.records(layouts.SCAM_RULE)
