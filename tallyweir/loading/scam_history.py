"""SCD Type 2 history of each scam listing's category and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.operators.running import (
    add_running_aggregates,
    group_sum,
    max_before,
    running_sum,
)
from tallyweir.storage.tables import CHANGE_COLUMN, INSERT, UPDATE, KeyedTable

_SCHEMA = """
    scam_id bigint, address string, version_no int, category string, status string,
    valid_from timestamp, valid_to timestamp
"""
_LISTING_KEY = ["scam_id", "address"]
# Sort a listing's current version first, followed by the new reports in delivery order.
_ORDER = ["is_new", "valid_from", "line_id"]


class ScamHistory:
    """Tracks each (``scam_id``, ``address``) listing, adding a version when a report changes it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, key=[*_LISTING_KEY, "version_no"])

    def apply(self, batch_no: int, reports: DataFrame) -> None:
        """Merge the next batch of reports into the history in delivery order."""
        if not self.table.needs(batch_no):
            return
        existing = self.table.lookup(reports, before=batch_no, on=_LISTING_KEY)
        current_versions = existing.filter("valid_to IS NULL").withColumn(
            "is_new", F.lit(False)
        )
        incoming = reports.selectExpr(
            *_LISTING_KEY,
            "category",
            "status",
            "delivered_at valid_from",
            "line_id",
            "true is_new",
        )
        timeline = incoming.unionByName(
            current_versions.drop("valid_to"), allowMissingColumns=True
        )
        self.table.merge(
            batch_no, _build_validity_intervals(_drop_unchanged_reports(timeline))
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _drop_unchanged_reports(timeline: DataFrame) -> DataFrame:
    """Drop reports with the same category and status as the listing's previous row."""
    entry = F.struct(*_ORDER, "category", "status")
    return (
        add_running_aggregates(timeline, _LISTING_KEY, _ORDER, before=max_before(entry))
        .filter(
            "before IS NULL OR before.category != category OR before.status != status"
        )
        .drop("before")
    )


def _build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Close each version at the next change, leaving each listing's latest version open-ended."""
    entry = F.struct(*_ORDER, "category", "status")
    version_increment = F.coalesce("version_no", F.lit(1))
    versioned = add_running_aggregates(
        changes,
        _LISTING_KEY,
        _ORDER,
        number=running_sum(version_increment),
        last_number=group_sum(version_increment),
        before=max_before(entry),
    )
    closed_versions = versioned.filter("before IS NOT NULL").selectExpr(
        *_LISTING_KEY,
        "number - 1 AS number",
        "before AS entry",
        "valid_from AS valid_to",
    )
    current_versions = versioned.filter("is_new AND number = last_number").select(
        *_LISTING_KEY, "number", entry.alias("entry")
    )
    return closed_versions.unionByName(
        current_versions, allowMissingColumns=True
    ).select(
        *_LISTING_KEY,
        F.col("number").cast("int").alias("version_no"),
        "entry.*",
        "valid_to",
        F.when(F.col("entry.is_new"), INSERT).otherwise(UPDATE).alias(CHANGE_COLUMN),
    )
