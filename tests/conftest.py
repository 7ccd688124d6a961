import os
from collections import defaultdict
from functools import partialmethod

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallyweir import catalog
from tests import ledgers
from tests.support import LARGE_SCALE_SETTINGS, new_session, submit_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone far from UTC, so that any dependence on it shows."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_at_scale(spark):
    return new_session(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root(tmp_path_factory):
    return ledgers.write_tables(
        tmp_path_factory.mktemp("odd"), **ledgers.make_edge_case_ledger()
    )


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory):
    return ledgers.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_runs(request, spark, odd_root):
    """The selected queries on the odd ledger, planned at scale, as futures by ``name``.

    Each gives the DataFrames that the query saved and returned, and its rows.
    """
    users = [item for item in request.session.items if "odd_runs" in item.fixturenames]
    queries = catalog.queries()
    saved = defaultdict(list)

    def record(writer, write, *args, **options):
        # Streams write from threads and sessions of their own, which inherit the settings.
        saved[writer._df.sparkSession.conf.get("test.query")].append(writer._df)
        write(writer, *args, **options)

    def run(name):
        settings = {"spark.sql.maxMetadataStringLength": "1000", "test.query": name}
        result = queries[name](
            new_session(spark, LARGE_SCALE_SETTINGS | settings), odd_root
        )
        return [*saved[name], result], result.select("*").toArrow()

    with pytest.MonkeyPatch.context() as patch:
        for write in (DataFrameWriter.parquet, DataFrameWriter.insertInto):
            patch.setattr(DataFrameWriter, write.__name__, partialmethod(record, write))
        return submit_concurrently(
            run, sorted({item.callspec.params["name"] for item in users})
        )
