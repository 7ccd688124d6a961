"""Compare the current published results with those as of an earlier point in time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.loading.typed_tables import StoredLedger
from tallyweir.plans import jobs
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.json_results import publish_json, read_json

_SCHEMA = """
    result_name string, item string, presence string, earlier_amount decimal(38,0),
    later_amount decimal(38,0), amount_change decimal(38,0), earlier_avg double, later_avg double
"""


def publish_comparison(
    spark: SparkSession,
    warehouse: str,
    output_root: str,
    as_of: datetime,
    run_time: datetime | None = None,
) -> str:
    """Publish two runs from the typed tables and return the path of their comparison file.

    The earlier run uses data delivered before ``as_of``; the later run uses all data. Naive
    datetimes are treated as UTC. Call again with the same ``run_time`` to resume an interrupted
    job.
    """
    ledger = StoredLedger.from_warehouse(spark, warehouse)
    later_folder = jobs.run_folder_path(output_root, run_time or datetime.now(UTC))
    earlier_folder = f"{later_folder}-as-of-{jobs.format_path_timestamp(as_of)}"
    jobs.publish_results(spark, ledger.delivered_before(as_of), earlier_folder)
    jobs.publish_results(spark, ledger, later_folder)

    file_name = f"changes-since-{jobs.format_path_timestamp(as_of)}.json"
    if not HadoopFileSystem(spark, later_folder).exists(
        join_path(later_folder, file_name)
    ):
        changes = compare_runs(
            jobs.read_items(spark, earlier_folder), jobs.read_items(spark, later_folder)
        )
        publish_json(changes.orderBy("result_name", "item"), later_folder, file_name)
    return join_path(later_folder, file_name)


def compare_runs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare two runs with a full outer join. Items outside a run's top ten count as absent."""

    def alias_measures(items: DataFrame, side: str) -> DataFrame:
        exprs = (
            f"amount AS {side}_amount",
            f"avg_value AS {side}_avg",
            f"true AS in_{side}",
        )
        return items.selectExpr("result_name", "item", *exprs)

    presence = F.when(F.isnull("in_later"), "earlier_only").when(
        F.isnull("in_earlier"), "later_only"
    )
    joined = alias_measures(earlier, "earlier").join(
        alias_measures(later, "later"), ["result_name", "item"], "full"
    )
    return joined.select(
        "result_name",
        "item",
        presence.otherwise("both").alias("presence"),
        "earlier_amount",
        "later_amount",
        (F.col("later_amount") - F.col("earlier_amount")).alias("amount_change"),
        "earlier_avg",
        "later_avg",
    )


def read_comparison(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, _SCHEMA)
