"""Ingest successive deliveries of text exports into a warehouse, each exactly once."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.loading.typed_tables import append_table, open_table
from tallyweir.operators.joins import measured_join
from tallyweir.session import run_concurrently, temporary_settings
from tallyweir.sources.layouts import LAYOUTS, Layout
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.lines import (
    LINE_TABLE_SCHEMA,
    export_path,
    read_export_with_line_ids,
)
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.scratch import save
from tallyweir.storage.tables import AppendTable

# Estimated size of one (ID, flag) row in a join's hash table.
_BYTES_PER_ID = 32


def open_lines_table(
    spark: SparkSession, warehouse: str, layout: Layout
) -> AppendTable:
    """Open the table that holds an export's raw lines from all deliveries."""
    path = join_path(warehouse, "lines", layout.name)
    return AppendTable(spark, path, f"{LINE_TABLE_SCHEMA}, delivery_no int")


def land_delivery(
    spark: SparkSession, folder: str, warehouse: str, delivery_no: int | None = None
) -> None:
    """Store a delivery's raw lines with new IDs and append the valid ones to the typed tables.

    Deliveries must arrive in ascending ``delivery_no`` order. The number defaults to the trailing
    digits of the folder name, and a delivery may omit some exports. Retries are idempotent and
    complete any interrupted work, because records are parsed from stored lines whose IDs are final.
    """
    batch_no = _parse_delivery_number(folder) if delivery_no is None else delivery_no
    fs = HadoopFileSystem(spark, folder)
    delivered_layouts = [
        layout for layout in LAYOUTS if fs.exists(export_path(folder, layout))
    ]
    if not delivered_layouts:
        raise FileNotFoundError(f"{folder} holds no export")

    def land_export(layout: Layout) -> None:
        lines_table = open_lines_table(spark, warehouse, layout)
        _sync_typed_table(lines_table, warehouse, layout)
        if lines_table.needs(batch_no):
            if not open_table(spark, warehouse, layout.name).needs(batch_no):
                raise ValueError(
                    f"A full load of {layout.name} has taken the number {batch_no}"
                )
            lines = read_export_with_line_ids(spark, folder, layout, batch_no)
            lines_table.write(
                batch_no, lines.withColumn("delivery_no", F.lit(batch_no))
            )
            _sync_typed_table(lines_table, warehouse, layout)

    # Every line is stored twice and is mostly hex, which zstd compresses by half, unlike Snappy.
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        run_concurrently(spark, land_export, delivered_layouts)


def _sync_typed_table(lines_table: AppendTable, warehouse: str, layout: Layout) -> None:
    """Append the latest stored delivery to the typed table, unless it is already loaded."""
    if (batch_no := lines_table.next_batch_no() - 1) >= 0:
        latest_lines = lines_table.read_newest().filter(
            F.col("delivery_no") == batch_no
        )
        append_table(Ledger(lambda _: latest_lines), warehouse, layout.name, batch_no)


def _parse_delivery_number(folder: str) -> int:
    if match := re.search(r"([0-9]+)/?\Z", folder):
        return int(match[1])
    raise ValueError(
        f"{folder} does not end in a number, so the delivery needs to be given one"
    )


def landed_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all ingested lines, with ``is_typed`` set if the line's ID is in its typed table."""

    def read_landed_export(layout: Layout) -> DataFrame:
        lines = open_lines_table(spark, warehouse, layout).read()
        typed = open_table(spark, warehouse, layout.name).read()
        # Anti-join on IDs first, so the line text is not shuffled as long as few lines are untyped.
        untyped = save(lines.select("line_id").join(typed, "line_id", "left_anti"))
        flags = untyped.rows.withColumn("untyped", F.lit(True))
        size_bytes = untyped.count * _BYTES_PER_ID
        return measured_join(lines, flags, "line_id", size_bytes, how="left").select(
            F.lit(layout.name).alias("export_name"),
            *lines.columns,
            F.isnull("untyped").alias("is_typed"),
        )

    return reduce(DataFrame.union, map(read_landed_export, LAYOUTS))
