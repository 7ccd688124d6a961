"""Split a backlog into batches in delivery order.

The backlog is scanned once regardless of the number of batches. Batches are only readable until
iteration ends.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import utc_day
from tallyweir.sources.layouts import Layout
from tallyweir.sources.lines import BYTE_ORDER_MARK, export_path, write_lines
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.scratch import save, temporary_folder


def delivery_period(records: DataFrame, periods: int) -> Column:
    """Bucket the range of ``delivered_at`` into equal-width periods, numbered from 0."""
    epoch_seconds = F.unix_seconds("delivered_at")
    min_seconds, max_seconds = records.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return F.lit(0)
    return (
        F.width_bucket(
            epoch_seconds, F.lit(min_seconds), F.lit(max_seconds + 1), periods
        )
        - 1
    )


def even_deliveries(
    records: DataFrame, periods: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(period, records)`` for each ``delivery_period``, oldest first."""
    return _deliveries(records, delivery_period(records, periods))


def yearly_deliveries(records: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(year, records)`` for each UTC year of ``delivered_at``, oldest first."""
    return _deliveries(records, F.year(_delivery_day()))


def write_yearly_exports(lines: DataFrame, root: str, layout: Layout) -> None:
    """Write a line table as one text export per UTC delivery year, under ``root/<year>``.

    ``root`` must be in the scratch space. Lines are written directly to text files.
    """
    fs = HadoopFileSystem(lines.sparkSession, root)
    has_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    with temporary_folder(lines.sparkSession) as staging:
        with_year = lines.filter(~has_bom).select(
            "line", F.year(_delivery_day()).alias("year")
        )
        with_year.write.mode("append").partitionBy("year").text(staging)
        for name in fs.names(staging):
            if name.startswith("year="):
                fs.make_folder(
                    delivery_dir := join_path(root, name.removeprefix("year="))
                )
                fs.move(join_path(staging, name), export_path(delivery_dir, layout))
    # Write lines with a leading BOM separately: above, one that came first in a file would lose it.
    for year, bom_lines in yearly_deliveries(lines.filter(has_bom)):
        write_lines(
            bom_lines,
            join_path(export_path(join_path(root, str(year)), layout), "marked"),
        )


def delivery_quarter() -> Column:
    """Return the UTC quarter of ``delivered_at`` as an index that increases across years."""
    return F.year(_delivery_day()) * 4 + F.quarter(_delivery_day()) - 1


@contextmanager
def cut_backlog(
    records: DataFrame, number: Column
) -> Iterator[list[tuple[int, DataFrame]]]:
    """Partition records by ``number`` into ``(batch_no, records)`` pairs, in ascending order.

    The batches are only readable inside the ``with`` block.
    """
    numbered = records.withColumn("delivery", number)
    backlog = save(
        numbered, partition_by=["delivery"], numbers=F.collect_set("delivery")
    )
    try:
        yield [
            (
                batch_no,
                backlog.rows.filter(F.col("delivery") == batch_no).drop("delivery"),
            )
            for batch_no in sorted(backlog.figures["numbers"])
        ]
    finally:
        backlog.discard()


def _deliveries(records: DataFrame, number: Column) -> Iterator[tuple[int, DataFrame]]:
    with cut_backlog(records, number) as batches:
        yield from batches


def _delivery_day() -> Column:
    return utc_day(F.unix_seconds("delivered_at"))
