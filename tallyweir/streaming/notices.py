"""Notify each payer of a scam address once, whether the payment or the report arrives first."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.joins import sift, skew_join
from tallyweir.operators.ordering import get_earliest_records
from tallyweir.sources.layouts import SCAMS, TRANSACTIONS
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import materialize, scratch_scope
from tallyweir.storage.tables import AppendTable
from tallyweir.streaming.job import StreamJob


class VictimNoticesStream(StreamJob):
    """Joins each payer's first transfer to an address with that address's first report.

    Any address may be reported later, so every first transfer is retained indefinitely in a table.
    A notice is written in the batch where its second record arrives, and is never updated.
    """

    feeds = (TRANSACTIONS, SCAMS)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        base_schema = "address string, line_id bigint, delivered_at timestamp"
        self.payments = AppendTable(
            spark,
            join_path(path, "payments"),
            f"{base_schema}, payer string, value decimal(38,0)",
        )
        self.reports = AppendTable(
            spark,
            join_path(path, "reports"),
            f"{base_schema}, scam_id bigint, category string",
        )
        self.notices = AppendTable(
            spark,
            join_path(path, "notices"),
            """payer string, address string, tx_line_id bigint, value decimal(38,0), scam_id bigint,
            category string, noticed_at timestamp, is_retroactive boolean""",
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        payments_df = ledger.transfers().selectExpr(
            "to_address AS address",
            "line_id",
            "delivered_at",
            "from_address AS payer",
            "value",
        )
        reports_df = (
            ledger.reports().filter("address != ''").select(*self.reports.columns)
        )
        return payments_df.unionByName(reports_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            records_df = materialize(batch_df)
            existing_payments_df = self.payments.read(batch_id)
            existing_reports_df = self.reports.read(batch_id)
            new_payments_df = _get_earliest_new_records(
                records_df.filter("payer IS NOT NULL"),
                existing_payments_df,
                "address",
                "payer",
            )
            new_reports_df = _get_earliest_new_records(
                records_df.filter("payer IS NULL"), existing_reports_df, "address"
            )

            candidate_reports_df = sift(
                existing_reports_df, new_payments_df, ["address"]
            ).union(new_reports_df)
            candidate_payments_df = sift(
                existing_payments_df, new_reports_df, ["address"]
            )
            notices_df = _build_notices(new_payments_df, candidate_reports_df).union(
                _build_notices(candidate_payments_df, new_reports_df)
            )
            self.notices.write(batch_id, notices_df)
            self.payments.write(batch_id, new_payments_df)
            self.reports.write(batch_id, new_reports_df)

    def read(self) -> DataFrame:
        return self.notices.read()


def _get_earliest_new_records(
    df: DataFrame, existing_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Return the earliest delivered record for each key not already in ``existing_df``."""
    existing_keys_df = sift(existing_df.select(*key_columns), df, key_columns)
    earliest_df = get_earliest_records(df.select(*existing_df.columns), *key_columns)
    return materialize(
        earliest_df.join(existing_keys_df, list(key_columns), "left_anti").select(
            *existing_df.columns
        )
    )


def _build_notices(payments_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    report_details_df = reports_df.selectExpr(
        "address", "scam_id", "category", "delivered_at AS reported_at"
    )
    return skew_join(payments_df, report_details_df, "address").selectExpr(
        "*",
        "line_id AS tx_line_id",
        "greatest(delivered_at, reported_at) AS noticed_at",
        "reported_at > delivered_at AS is_retroactive",
    )
