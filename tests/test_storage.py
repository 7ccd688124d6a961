import json
import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyweir.storage.files import HadoopFileSystem
from tallyweir.storage.json_results import publish_json, read_json, write_json
from tallyweir.storage.scratch import save, scratch_folder, scratch_scope
from tallyweir.storage.tables import AppendTable, KeyedTable, SnapshotTable
from tests.support import crash_at_commit, executed_plan, collect_tuples


def test_json_round_trip_preserves_precision_empty_strings_and_nulls(spark, tmp_path):
    rows = [("", Decimal(10**38 - 1)), (None, Decimal(-1)), ('"é\\', None)]
    schema = "text string, amount decimal(38,0)"
    write_json(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert set(collect_tuples(read_json(spark, str(tmp_path / "out"), schema))) == set(
        rows
    )


def test_publish_json_preserves_order_across_partitions(spark_at_scale, tmp_path):
    publish_json(
        spark_at_scale.range(500).orderBy(F.desc("id")), str(tmp_path), "r.json"
    )
    written_ids = [
        json.loads(line)["id"]
        for line in (tmp_path / "r.json").read_text().splitlines()
    ]
    assert written_ids == list(range(499, -1, -1))


def test_publish_json_never_overwrites_or_leaves_partial_files(spark, tmp_path):
    (tmp_path / "r.json").write_text("kept")
    with pytest.raises(FileExistsError):
        publish_json(spark.range(1), str(tmp_path), "r.json")
    with pytest.raises(Exception, match="broken"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 8, raise_error('broken'), id) AS id"
        )
        publish_json(failing_df, str(tmp_path), "s.json")
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("r.json", "kept")
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(table):
        return Path(urlparse(table.rows.inputFiles()[0]).path).parent

    outer_table_dir = get_table_dir(save(spark.range(1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        first = save(spark.range(5), total=F.sum("id"))
        assert (first.count, first.figures) == (5, {"total": 10})
        assert get_table_dir(first).parent == Path(urlparse(checkpoint_dir).path)
        second = first.advance(first.rows.filter("id > 2"))
        assert second.rows.count() == 2 and not get_table_dir(first).exists()
    assert outer_table_dir.exists() and not get_table_dir(second).exists()


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_batch_writes_are_idempotent_and_ordered(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().dtypes == [("id", "bigint")] and table.read().count() == 0
    table.write(1, spark.range(2))
    with crash_at_commit(1):
        table.write(3, spark.range(2, 4))
    assert table.read().count() == 2
    for batch_no in (3, 3, 1):
        table.write(batch_no, spark.range(2, 4))
    assert sorted(collect_tuples(table.read())) == [(0,), (1,), (2,), (3,)]
    assert table.read(before=3).count() == 2
    assert len(table.unused_folders()) == 1
    with pytest.raises(ValueError, match="cannot take 2"):
        table.write(2, spark.range(1))


def test_folder_count_and_listings_stay_bounded_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(
        spark, str(tmp_path), "id bigint", cluster_by="id", compact_after=3
    )
    batch_numbers = range(9_500, 10_480, 70)
    for batch_no in batch_numbers:
        if batch_no == batch_numbers[2]:
            with crash_at_commit(2):
                table.write(batch_no, spark.range(batch_no, batch_no + 1))
        table.write(batch_no, spark.range(batch_no, batch_no + 1))

    listings, list_names = [], HadoopFileSystem.names
    monkeypatch.setattr(
        HadoopFileSystem,
        "names",
        lambda *args: listings.append(list_names(*args)) or listings[-1],
    )
    df = table.read()
    assert (
        sum(name.startswith("batch_") for listing in listings for name in listing) < 10
    )
    assert len({Path(file).parent for file in df.inputFiles()}) == 3
    assert sorted(collect_tuples(df)) == [(batch_no,) for batch_no in batch_numbers]
    assert table.read(before=batch_numbers[8]).count() == 8


def test_snapshot_table_replaces_all_rows_and_prunes_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "part bigint, id bigint", ["part"])
    for num_rows in (9, 6, 4):
        table.write(
            table.next_batch_no(),
            spark.range(num_rows).selectExpr("id", "id % 2 AS part"),
        )
    partition_df = table.read().filter("part = 1")
    assert sorted(collect_tuples(partition_df)) == [(1, 1), (1, 3)]
    assert "PartitionFilters: [isnotnull(part" in executed_plan(partition_df)
    assert ["batch_00000000" in folder for folder in table.unused_folders()] == [True]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], compact_after=2)
    rng = random.Random(0)
    expected = {}
    for batch_no in range(8):
        expected_before, changes = dict(expected), []
        for key in rng.sample(["", "a", "A", "b", "c", "d"], rng.randrange(6)):
            change_type = (
                rng.choice(["update", "delete"]) if key in expected else "insert"
            )
            changes.append((key, batch_no, change_type))
            expected[key] = batch_no
            if change_type == "delete":
                del expected[key]
        table.merge(
            batch_no, spark.createDataFrame(changes, "k string, v int, change string")
        )
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
        assert sorted(collect_tuples(table.read(before=batch_no))) == sorted(
            expected_before.items()
        )
        matched_df = table.lookup(
            spark.sql("SELECT explode(array('', 'a', 'b', 'x')) AS k")
        )
        assert dict(collect_tuples(matched_df)) == {
            key: expected[key] for key in ("", "a", "b") if key in expected
        }
    assert table.unused_folders()


def test_keyed_table_supports_partial_key_lookup(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "a bigint, b bigint", ["a", "b"])
    table.merge(
        0, spark.range(9).selectExpr("id DIV 3 AS a", "id AS b", "'insert' AS change")
    )
    keys_df = spark.createDataFrame([(1,), (1,), (7,)], "a bigint")
    assert sorted(collect_tuples(table.lookup(keys_df, on=["a"]))) == [
        (1, 3),
        (1, 4),
        (1, 5),
    ]
