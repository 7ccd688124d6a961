"""Replay stored line tables through a streaming job to simulate incremental delivery."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyweir.loading.deliveries import delivery_period
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.lines import inbox_path
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.scratch import temporary_folder
from tallyweir.streaming.job import StreamJob


def replay(job: StreamJob, ledger: Ledger, deliveries: int = 3) -> DataFrame:
    """Run a new job over all lines in delivery order and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    feeds = {layout: ledger.lines(layout) for layout in job.feeds}
    period = delivery_period(reduce(DataFrame.union, feeds.values()), deliveries)
    with temporary_folder(job.spark) as temp_dir:
        fs = HadoopFileSystem(job.spark, temp_dir)
        staging_dir = join_path(temp_dir, "waiting")
        inbox_dir = join_path(temp_dir, "inbox")

        layouts_by_delivery = defaultdict(list)
        for layout, lines_df in feeds.items():
            observation = Observation()
            lines_df.withColumn("delivery", period).observe(
                observation, F.collect_set("delivery").alias("deliveries")
            ).write.partitionBy("delivery").parquet(inbox_path(staging_dir, layout))
            fs.make_folder(inbox_path(inbox_dir, layout))
            for delivery_id in observation.get["deliveries"]:
                layouts_by_delivery[delivery_id].append(layout)

        for delivery_id in sorted(layouts_by_delivery):
            for layout in layouts_by_delivery[delivery_id]:
                fs.move(
                    join_path(
                        inbox_path(staging_dir, layout), f"delivery={delivery_id}"
                    ),
                    join_path(inbox_path(inbox_dir, layout), f"delivery-{delivery_id}"),
                )
            job.catch_up(inbox_dir)
    return job.read()
