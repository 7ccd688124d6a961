"""Read and write results as JSON Lines with named fields and full integer precision."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.object_store import configure_object_store


def write_json(df: DataFrame, uri: str) -> None:
    """Write a DataFrame of any size to a new directory, one file per partition."""
    configure_object_store(df.sparkSession, uri)
    df.write.json(uri, ignoreNullFields=False)


def read_json(spark: SparkSession, uri: str, schema: StructType | str) -> DataFrame:
    """Read a JSON result, failing on malformed records instead of returning nulls."""
    configure_object_store(spark, uri)
    return spark.read.schema(schema).json(uri, mode="FAILFAST")


def publish_json(report: DataFrame, folder: str, file_name: str) -> None:
    """Write a small report as a single file, preserving row order.

    The file is written to a staging directory and then renamed. It appears atomically even in an
    object store, so a file at the final path is always complete.
    """
    fs = HadoopFileSystem(report.sparkSession, folder)
    staging_dir = join_path(folder, f"_staging-{uuid.uuid4().hex}")
    indexed_df = report.withColumn("_place", F.monotonically_increasing_id())
    coalesced_df = indexed_df.coalesce(1).sortWithinPartitions("_place").drop("_place")
    try:
        coalesced_df.write.option("maxRecordsPerFile", 0).json(
            staging_dir, compression="none"
        )
        (part_file,) = (
            name for name in fs.names(staging_dir) if name.startswith("part-")
        )
        fs.move(join_path(staging_dir, part_file), join_path(folder, file_name))
    finally:
        fs.remove(staging_dir)
