"""Storage formats for raw lines, and conversions between them.

* An *export* is ``<root>/<name>.csv``: a text file, or a directory of text files.
* A *line table* is ``<root>/<line_table>.parquet``. It adds each line's ID and delivery timestamp.
* An *inbox* is ``<root>/<line_table>/``: a landing directory for incoming line table files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.session import run_concurrently
from tallyweir.sources.layouts import LAYOUTS, Layout
from tallyweir.storage.files import join_path
from tallyweir.storage.object_store import configure_object_store

LINE_TABLE_SCHEMA = "line_id bigint, delivered_at timestamp, line string"
BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33
_IDS_PER_DELIVERY = 2**41


def export_path(root: str, layout: Layout) -> str:
    return join_path(root, f"{layout.name}.csv")


def line_table_path(root: str, layout: Layout) -> str:
    return join_path(root, f"{layout.line_table}.parquet")


def inbox_path(root: str, layout: Layout) -> str:
    return join_path(root, layout.line_table)


def scan_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read text as one ``line`` per row, with no header, quote or escape handling."""
    configure_object_store(spark, uri)
    return spark.read.text(uri, recursiveFileLookup=True).toDF("line")


def scan_dataset(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Read one export from a dataset root, given as a path or URI."""
    return scan_lines(spark, export_path(root, layout))


def read_line_table(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    configure_object_store(spark, root)
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(line_table_path(root, layout))


def stream_inbox(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Read an inbox as a stream. Each micro-batch reads all files added since the previous one."""
    configure_object_store(spark, root)
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(inbox_path(root, layout))


def write_lines(lines: DataFrame, uri: str) -> None:
    """Write non-null lines to a new directory so that they round-trip through ``scan_lines``."""
    line = F.col("line")
    # Readers strip a file's leading BOM, so a first line that starts with one needs an extra BOM.
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    needs_bom = is_first_line & line.startswith(BYTE_ORDER_MARK)
    text = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    lines.filter(line.isNotNull()).select(text).write.text(uri)


def write_exports(
    spark: SparkSession,
    tables_root: str,
    exports_root: str,
    layouts: Iterable[Layout] = LAYOUTS,
) -> None:
    """Write line tables as text exports."""
    configure_object_store(spark, exports_root)

    def write_export(layout: Layout) -> None:
        write_lines(
            read_line_table(spark, tables_root, layout),
            export_path(exports_root, layout),
        )

    run_concurrently(spark, write_export, layouts)


def read_export_with_line_ids(
    spark: SparkSession, root: str, layout: Layout, delivery_no: int
) -> DataFrame:
    """Read a text export into the line table schema.

    ``delivered_at`` is the source file's modification time. Each ``delivery_no`` has its own ID
    range, so IDs stay unique when deliveries are combined in one inbox or table.
    """
    if not 0 <= delivery_no < 2**63 // _IDS_PER_DELIVERY:
        raise ValueError(
            f"The delivery number must be from 0 to {2**63 // _IDS_PER_DELIVERY - 1}"
        )
    lines = scan_dataset(spark, root, layout).select(
        F.col("_metadata.file_modification_time").alias("delivered_at"), "line"
    )
    # Interleave IDs across partitions to keep them small without counting the lines first.
    row_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    interleaved_id = row_index * lines.rdd.getNumPartitions() + F.spark_partition_id()
    serial = F.col("serial")
    overflow_error = F.raise_error("Too many lines for one delivery")
    line_id = F.when(
        serial < _IDS_PER_DELIVERY, serial + delivery_no * _IDS_PER_DELIVERY
    )
    return lines.withColumn("serial", interleaved_id).select(
        line_id.otherwise(overflow_error).alias("line_id"), "delivered_at", "line"
    )


def ingest_exports(
    spark: SparkSession,
    exports_root: str,
    tables_root: str,
    delivery_no: int,
    layouts: Iterable[Layout] = LAYOUTS,
) -> None:
    """Ingest text exports into new line tables, with IDs from ``read_export_with_line_ids``."""
    configure_object_store(spark, tables_root)

    def ingest_export(layout: Layout) -> None:
        lines = read_export_with_line_ids(spark, exports_root, layout, delivery_no)
        lines.write.parquet(line_table_path(tables_root, layout))

    run_concurrently(spark, ingest_export, layouts)
