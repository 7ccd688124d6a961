"""Ledger activity metrics over time. Transactions are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import (
    exact_sum,
    months_apart,
    non_empty,
    sum_if,
    true_divide,
    utc_day,
)
from tallyweir.operators.ordering import first_n
from tallyweir.operators.running import add_running_aggregates, group_sum, running_sum
from tallyweir.operators.series import (
    date_window,
    zero_fill_gaps,
    unbounded_date_window,
)


def first_transactions(transactions: DataFrame, n: int = 100) -> DataFrame:
    """Return the earliest ``n`` transactions as a preview of an unordered export."""
    preview = transactions.select(
        "line_id", "hash", "to_address", "value", "block_timestamp"
    )
    return first_n(preview, ["block_timestamp", "line_id"], n, number_as="row_no")


def monthly_ledger_summary(transactions: DataFrame) -> DataFrame:
    """Return gap-filled monthly counts, total and mean value, active addresses and growth."""
    monthly_totals = transactions.groupBy("month_start").agg(
        F.count("*").alias("tx_count"),
        F.sum("value").alias("total_value"),
        F.count_distinct(non_empty("from_address")).alias("sender_count"),
        F.count_distinct(non_empty("to_address")).alias("recipient_count"),
    )
    previous_count = F.lag("tx_count").over(date_window("month_start"))
    return zero_fill_gaps(monthly_totals, "month_start", "month").select(
        "month_start",
        "tx_count",
        "total_value",
        true_divide("total_value", "tx_count").alias("avg_value"),
        "sender_count",
        "recipient_count",
        true_divide(F.col("tx_count") - previous_count, previous_count).alias(
            "count_growth"
        ),
    )


def monthly_gas_price(priced_transactions: DataFrame) -> DataFrame:
    """Compute the mean gas and the mean and exact lower median gas price per month.

    The median is derived from cumulative counts over distinct prices, which avoids loading a whole
    month into one task.
    """
    price_histogram = priced_transactions.groupBy("month_start", "gas_price").agg(
        F.count("*").alias("at_price"),
        exact_sum("gas_price").alias("price_sum"),
        exact_sum("gas").alias("gas_sum"),
    )
    cumulative_counts = add_running_aggregates(
        price_histogram,
        ["month_start"],
        ["gas_price"],
        up_to_price=running_sum("at_price"),
        tx_count=group_sum("at_price"),
    )
    at_or_above_median = F.col("up_to_price") * 2 >= F.col("tx_count")
    return cumulative_counts.groupBy("month_start", "tx_count").agg(
        true_divide(F.sum("price_sum"), "tx_count").alias("avg_gas_price"),
        F.min(F.when(at_or_above_median, F.col("gas_price"))).alias("median_gas_price"),
        true_divide(F.sum("gas_sum"), "tx_count").alias("avg_gas"),
    )


def rolling_active_senders(
    transactions: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Compute the exact distinct sender count over each trailing window, for every day.

    Each sender is attributed to its most recent active day. Sender-days are pre-aggregated by how
    long they remain the most recent, so only the counts, not individual senders, are exploded
    across the following days.
    """
    sender_days = (
        transactions.filter("from_address != ''")
        .select("from_address", utc_day("block_timestamp").alias("active_day"))
        .distinct()
    )
    # Window partitions are bounded: each sender has at most one row per day.
    next_day = F.lead("active_day").over(
        Window.partitionBy("from_address").orderBy("active_day")
    )
    span_days = F.least(F.datediff(next_day, "active_day"), F.lit(max(window_days)))
    span_counts = (
        sender_days.withColumn("lasts", span_days)
        .groupBy("active_day", "lasts")
        .count()
    )

    age = F.col("age")
    daily_counts = (
        span_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
        )
        .groupBy(F.date_add("active_day", age).alias("utc_day"))
        .agg(
            sum_if(age == 0, "count").alias("active"),
            *(sum_if(age < n, "count").alias(f"senders_{n}d") for n in window_days),
        )
    )
    last_day = F.max(F.when(F.col("active") > 0, F.col("utc_day"))).over(
        unbounded_date_window("utc_day")
    )
    observed_days = daily_counts.withColumn("last_day", last_day).filter(
        "utc_day <= last_day"
    )
    return zero_fill_gaps(observed_days.drop("active", "last_day"), "utc_day", "day")


def sender_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly sender retention, with cohorts defined by first active month."""
    sender_months = transactions.filter("from_address != ''").select(
        "from_address", "month_start"
    )
    # Both windows have at most one row per month in each partition.
    cohort_month = F.min("month_start").over(Window.partitionBy("from_address"))
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_month"))
    return (
        sender_months.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_apart("month_start", "cohort_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_senders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", true_divide("active_senders", "cohort_size"))
    )


def daily_activity_spikes(
    transactions: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Return days exceeding ``factor`` times the trailing mean count, with their top recipient."""
    day = utc_day("block_timestamp").alias("utc_day")
    top_recipient = F.min_by("to_address", F.struct(-F.col("count"), "to_address"))
    daily_counts = (
        transactions.groupBy(day, "to_address")
        .count()
        .groupBy("utc_day")
        .agg(
            F.sum("count").alias("tx_count"),
            top_recipient.alias("top_recipient"),
            F.max("count").alias("top_recipient_count"),
        )
    )
    trailing_sum = F.sum("tx_count").over(
        date_window("utc_day").rangeBetween(-baseline_days, -1)
    )
    history_days = F.datediff("utc_day", F.min("utc_day").over(date_window("utc_day")))
    return (
        daily_counts.withColumns(
            {"recent": F.coalesce(trailing_sum, F.lit(0)), "days_known": history_days}
        )
        .filter(F.col("days_known") >= baseline_days)
        .filter(F.col("tx_count") * baseline_days > F.col("recent") * factor)
        .select(
            "utc_day",
            "tx_count",
            (F.col("recent") / baseline_days).alias("baseline"),
            "top_recipient",
            "top_recipient_count",
        )
    )
