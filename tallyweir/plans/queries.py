"""Queries that run the publishing jobs and compute their results from a directory of line tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweir.loading.typed_tables import load_table
from tallyweir.plans import comparison, jobs, results
from tallyweir.session import run_concurrently
from tallyweir.sources.layouts import LAYOUTS
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.lines import write_exports
from tallyweir.storage.scratch import scratch_folder, temporary_folder


def _publish(spark: SparkSession, root: str, *job_names: str) -> str:
    """Run jobs on text exports of the line tables and return the output directory."""
    layouts = {
        layout
        for result in jobs.get_results_for_jobs(job_names).values()
        for layout in result.reads
    }
    with temporary_folder(spark) as export_dir:
        write_exports(spark, root, export_dir, layouts)
        return jobs.publish_run(
            spark, export_dir, scratch_folder(spark), jobs=job_names
        )


def _run_job(spark: SparkSession, root: str, job_name: str) -> DataFrame:
    return jobs.read_result(spark, _publish(spark, root, job_name), job_name)


def _compute_category_series(
    spark: SparkSession, root: str, category: str
) -> DataFrame:
    ledger = Ledger.from_tables(spark, root)
    report_totals = results.sum_value_by_scam_report(
        ledger.scam_transactions(), ledger.reports(), "month_start"
    )
    return results.monthly_category_value(report_totals, category)


def monthly_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """Publish the number of transactions per month."""
    return _run_job(spark, root, "monthly_tx_count")


def monthly_avg_value(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mean transaction value per month."""
    return _run_job(spark, root, "monthly_avg_value")


def top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the top ten contracts by value received."""
    return _run_job(spark, root, "top_contracts")


def top_miners(spark: SparkSession, root: str) -> DataFrame:
    """Publish the top ten miners by total block size."""
    return _run_job(spark, root, "top_miners")


def block_hex_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Publish the total character count of each of the five block hex fields."""
    return _run_job(spark, root, "block_hex_overhead")


def top_scam_categories(spark: SparkSession, root: str) -> DataFrame:
    """Publish the top ten scam categories by value received."""
    return _run_job(spark, root, "top_scam_categories")


def scam_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the top ten scams by value and the monthly totals of the three main categories."""
    window = Window.partitionBy("result_name").orderBy(
        "month", F.desc("total_value"), "scam_id"
    )
    output_dir = _publish(spark, root, "scam_report")
    result_names = jobs.get_results_for_jobs(["scam_report"])
    result_dfs = {
        name: jobs.read_result(spark, output_dir, name) for name in result_names
    }
    return jobs.union_results(result_dfs).select(
        "result_name",
        F.row_number().over(window).alias("row_no"),
        "scam_id",
        "month",
        "total_value",
    )


def publish_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish all ten results in one run and return their rows in a single DataFrame."""
    return jobs.read_items(spark, _publish(spark, root, *jobs.JOBS))


def top_scams(spark: SparkSession, root: str) -> DataFrame:
    """Return the top ten scams by value received."""
    ledger = Ledger.from_tables(spark, root)
    return results.top_scams(
        results.sum_value_by_scam_report(ledger.scam_transactions(), ledger.reports())
    )


def monthly_scamming_value(spark: SparkSession, root: str) -> DataFrame:
    """Return the monthly value received by the Scamming category."""
    return _compute_category_series(spark, root, "Scamming")


def monthly_phishing_value(spark: SparkSession, root: str) -> DataFrame:
    """Return the monthly value received by the Phishing category."""
    return _compute_category_series(spark, root, "Phishing")


def monthly_fake_ico_value(spark: SparkSession, root: str) -> DataFrame:
    """Return the monthly value received by the Fake ICO category."""
    return _compute_category_series(spark, root, "Fake ICO")


def compare_published_runs(spark: SparkSession, root: str) -> DataFrame:
    """Publish the results as of the start of 2021 and as of now, and return the differences."""
    ledger = Ledger.from_tables(spark, root)
    cutoff = datetime(2021, 1, 1, tzinfo=UTC)
    with temporary_folder(spark) as warehouse:
        run_concurrently(
            spark, lambda layout: load_table(ledger, warehouse, layout.name), LAYOUTS
        )
        path = comparison.publish_comparison(
            spark, warehouse, scratch_folder(spark), cutoff
        )
    return comparison.read_comparison(spark, path)
