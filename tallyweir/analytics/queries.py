"""Query entry points for descriptive analytics over raw line tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.analytics import (
    activity,
    addresses,
    contracts,
    deployers,
    holdings,
    miners,
    tokens,
)
from tallyweir.loading.typed_tables import open_ledger


def first_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return the first 100 transactions by timestamp."""
    return activity.first_transactions(open_ledger(spark, root).transactions())


def monthly_ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return gap-filled monthly counts, total and mean value, active addresses and growth."""
    return activity.monthly_ledger_summary(open_ledger(spark, root).transactions())


def monthly_gas_price(spark: SparkSession, root: str) -> DataFrame:
    """Compute the mean and median gas price and the mean gas per month."""
    return activity.monthly_gas_price(open_ledger(spark, root).priced_transactions())


def rolling_active_senders(spark: SparkSession, root: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active sender counts for every day."""
    return activity.rolling_active_senders(open_ledger(spark, root).transactions())


def sender_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Compute monthly sender retention, with cohorts defined by first active month."""
    return activity.sender_cohort_retention(open_ledger(spark, root).transactions())


def daily_activity_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Return days with over twice the baseline transaction count, with their top recipient."""
    return activity.daily_activity_spikes(open_ledger(spark, root).transactions())


def recipient_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank all recipients by total value received."""
    return addresses.recipient_ranking(open_ledger(spark, root).transactions())


def recipient_kind_totals(spark: SparkSession, root: str) -> DataFrame:
    """Compute yearly totals by recipient kind (creation, scam, contract, other), with subtotals."""
    ledger = open_ledger(spark, root)
    return addresses.recipient_kind_totals(
        ledger.transactions(), ledger.contracts(), ledger.reports()
    )


def address_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Compute daily inflow, outflow and running balance per address."""
    return addresses.address_daily_balance(
        open_ledger(spark, root).distinct_transfers()
    )


def join_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Join transactions to contract listings on the recipient address."""
    ledger = open_ledger(spark, root)
    return contracts.join_contracts(ledger.transactions(), ledger.contracts())


def monthly_top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Return the top 10 contracts per month with their rank in the previous month."""
    ledger = open_ledger(spark, root)
    return contracts.monthly_top_contracts(ledger.transactions(), ledger.contracts())


def top_contract_gas_trend(spark: SparkSession, root: str) -> DataFrame:
    """Compare the monthly mean gas offered to the top 10 contracts with the all-contract mean."""
    ledger = open_ledger(spark, root)
    return contracts.top_contract_gas_trend(ledger.transactions(), ledger.contracts())


def contract_method_usage(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate calls per contract method and flag whether the contract declares it."""
    ledger = open_ledger(spark, root)
    return contracts.contract_method_usage(ledger.transactions(), ledger.contracts())


def bytecode_clones(spark: SparkSession, root: str) -> DataFrame:
    """Group contracts with identical bytecode and total the transactions each group received."""
    ledger = open_ledger(spark, root)
    return contracts.bytecode_clones(ledger.transactions(), ledger.contracts())


def contracts_used_together(spark: SparkSession, root: str) -> DataFrame:
    """Return contract pairs that share at least three senders."""
    ledger = open_ledger(spark, root)
    return contracts.contracts_used_together(ledger.transactions(), ledger.contracts())


def miner_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank all miners by total block size, with individual and cumulative shares."""
    return miners.miner_ranking(open_ledger(spark, root).sized_blocks())


def monthly_miner_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Return each month's top miner, its share and the minimum miner count for a majority."""
    blocks = open_ledger(spark, root).sized_blocks("timestamp")
    return miners.monthly_miner_concentration(blocks)


def monthly_hex_savings(spark: SparkSession, root: str) -> DataFrame:
    """Compute the monthly bytes saved by dropping each of the five hex block fields."""
    return miners.monthly_hex_savings(
        open_ledger(spark, root).sized_blocks("timestamp")
    )


def miner_transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate transaction count, value and offered fees per miner."""
    ledger = open_ledger(spark, root)
    return miners.miner_transaction_totals(
        ledger.priced_transactions(), ledger.distinct_blocks("size")
    )


def monthly_fee_split(spark: SparkSession, root: str) -> DataFrame:
    """Split monthly offered fees into base fees and miner tips."""
    ledger = open_ledger(spark, root)
    return miners.monthly_fee_split(
        ledger.priced_transactions(), ledger.distinct_blocks()
    )


def token_balances(spark: SparkSession, root: str) -> DataFrame:
    """Compute each holder's net balance per token from decoded calldata."""
    ledger = open_ledger(spark, root)
    return tokens.token_balances(ledger.transactions(), ledger.contracts())


def contract_deployers(spark: SparkSession, root: str) -> DataFrame:
    """Return each contract's deployer and the total value received by that deployer's contracts."""
    ledger = open_ledger(spark, root)
    return deployers.contract_deployers(ledger.transactions(), ledger.contracts())


def monthly_holding_time(spark: SparkSession, root: str) -> DataFrame:
    """Compute the mean FIFO holding time of the value spent in each month."""
    return holdings.monthly_holding_time(open_ledger(spark, root).distinct_transfers())


def monthly_wealth_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Compute month-end wealth concentration, including dormant addresses."""
    return holdings.monthly_wealth_concentration(
        open_ledger(spark, root).distinct_transfers()
    )
