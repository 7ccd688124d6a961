"""Helpers for comparing results and inspecting plans."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from tallyweir import catalog
from tallyweir.storage.files import HadoopFileSystem

# Disable automatic broadcast joins and partition coalescing so small inputs get large-scale plans.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def new_session(spark, settings=None):
    session = spark.newSession()
    for key, value in (settings or {}).items():
        session.conf.set(key, value)
    return session


def submit_concurrently(func, items):
    """Run ``func(item)`` for each item in a thread pool and return the futures keyed by item.

    Small Spark jobs spend most of their time waiting, so they benefit from running concurrently.
    """
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def run_sql(root, sql):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(root).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def records(root, query):
    """Run a query against the typed record CTEs in DuckDB and return the rows as tuples."""
    return arrow_to_tuples(run_sql(root, catalog.with_record_ctes(query)))


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""

    def get_dtypes(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    def sort_key(row):
        return repr([str(value) for value in row if not isinstance(value, float)])

    assert get_dtypes(actual) == get_dtypes(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows = sorted(arrow_to_tuples(actual.cast(expected.schema)), key=sort_key)
    for actual_row, expected_row in zip(
        actual_rows, sorted(arrow_to_tuples(expected), key=sort_key), strict=True
    ):
        approx_values = (
            pytest.approx(v, rel=1e-14, abs=0) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def track_shuffled_rows(spark):
    """Track shuffle rows written per stage in a ``with`` block. The list is populated on exit."""
    return stage_figures(spark, lambda stage: stage.shuffleWriteRecords())


def track_rows_read(spark):
    """Track input rows per stage in a ``with`` block. The list is populated on exit."""
    return stage_figures(spark, lambda stage: stage.inputRecords())


def track_shuffle_and_output_bytes(spark):
    """Track shuffle plus output bytes per stage in a ``with`` block. The list is populated on exit."""
    return stage_figures(
        spark, lambda stage: stage.shuffleWriteBytes() + stage.outputBytes()
    )


@contextmanager
def stage_figures(spark, figure):
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Once a session has run many stages, skipped ones are quickly evicted from the status store.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics.append(figure(jvm_sc.statusStore().lastStageAttempt(stage_id)))


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_at_commit(number, after=False):
    """Simulate a crash at the n-th table commit in the ``with`` block.

    The crash occurs just before the commit marker is written, or just after if ``after`` is true.
    """
    original_touch = HadoopFileSystem.touch
    commits = []

    def touch_or_crash(fs, path):
        commits.append(path)
        if len(commits) != number or after:
            original_touch(fs, path)
        if len(commits) == number:
            raise SimulatedCrash(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "touch", touch_or_crash)
        with pytest.raises(Exception, match="_commits"):
            yield
