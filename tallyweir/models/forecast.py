"""One-day-ahead forecasts of the daily transaction count."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import utc_day
from tallyweir.operators.aggregates import count_by_key
from tallyweir.operators.series import (
    date_window,
    zero_fill_gaps,
    unbounded_date_window,
)
from tallyweir.storage.scratch import save

_BASE_DAYS = 28
_OTHER_WINDOW_DAYS = (1, 7, 91)


def daily_tx_forecast(transactions: DataFrame, test_days: int = 365) -> DataFrame:
    """Train on all but the last ``test_days`` and forecast each test day from the preceding days.

    A linear regression predicts each day's deviation from the trailing four-week mean, using the
    weekday and shorter and longer moving averages. It has no intercept, so it extrapolates to
    volumes far above the training range. Returns no rows if the series is shorter than twice
    ``test_days``.
    """

    def trailing_mean(days: int) -> Column:
        return F.avg("tx_count").over(date_window("utc_day").rowsBetween(-days, -1))

    baseline = trailing_mean(_BASE_DAYS)
    trends = [trailing_mean(days) - baseline for days in _OTHER_WINDOW_DAYS]
    weekdays = [
        baseline * (F.weekday("utc_day") == day).cast("int") for day in range(7)
    ]
    days_to_end = F.datediff(
        F.max("utc_day").over(unbounded_date_window("utc_day")), "utc_day"
    )

    counts = count_by_key(
        transactions, utc_day("block_timestamp").alias("utc_day"), "tx_count"
    )
    series = save(
        zero_fill_gaps(counts, "utc_day", "day").withColumns(
            {
                "base": baseline,
                "inputs": F.array(*trends, *weekdays),
                "is_test": days_to_end < test_days,
            }
        )
    )
    if series.count < 2 * test_days:
        return series.rows.selectExpr("utc_day", "tx_count", "base AS forecast").filter(
            "false"
        )

    examples = series.rows.filter("base IS NOT NULL").withColumns(
        {
            "features": array_to_vector(F.col("inputs")),
            "label": F.col("tx_count") - F.col("base"),
        }
    )
    model = LinearRegression(fitIntercept=False).fit(examples.filter("NOT is_test"))
    return model.transform(examples.filter("is_test")).selectExpr(
        "utc_day", "tx_count", "greatest(base + prediction, 0) AS forecast"
    )
