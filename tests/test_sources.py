import gzip

import pytest

from tallyweir import Ledger
from tallyweir.sources import lines
from tallyweir.sources.layouts import BLOCKS, LAYOUTS, SCAMS, TRANSACTIONS
from tallyweir.storage.object_store import configure_object_store, s3a_settings
from tests import ledgers
from tests.support import new_session, collect_tuples

# These are dummy credentials for testing.
OBJECT_STORE_ENV = {
    "S3_ENDPOINT_URL": "store.example",
    "BUCKET_PORT": "9000",
    "AWS_ACCESS_KEY_ID": "key",
    "AWS_SECRET_ACCESS_KEY": "secret",
}


def test_layout_field_counts():
    assert [layout.width for layout in LAYOUTS] == [15, 6, 19, 8]


def test_lines_round_trip_unchanged(spark, tmp_path):
    raw_lines = [
        "\ufefffirst",
        "",
        ' "a,b" ',
        "\ufefflater",
        "x\vy\u2028z\x85",
        "\\N",
        "",
        "é",
    ]
    df = spark.createDataFrame(
        [(None,), *((line,) for line in raw_lines)], "line string"
    )
    lines.write_lines(df.coalesce(1), str(tmp_path / "out"))
    assert collect_tuples(lines.scan_lines(spark, str(tmp_path / "out"))) == [
        (line,) for line in raw_lines
    ]


def test_scan_dataset_reads_file_or_folder_from_uri(spark, tmp_path):
    (tmp_path / "scams.csv").write_bytes(b"a\r\nb")
    (tmp_path / "blocks.csv").mkdir()
    (tmp_path / "blocks.csv" / "1.csv").write_text("c\n")
    (tmp_path / "blocks.csv" / "2.csv.gz").write_bytes(gzip.compress(b"d\n"))
    root = tmp_path.as_uri() + "/"
    assert collect_tuples(lines.scan_dataset(spark, root, SCAMS)) == [("a",), ("b",)]
    assert sorted(collect_tuples(lines.scan_dataset(spark, root, BLOCKS))) == [
        ("c",),
        ("d",),
    ]


def test_scan_dataset_reads_date_partitioned_export(spark, tmp_path):
    for day in ("2018-01-01", "2018-01-02"):
        folder = tmp_path / "blocks.csv" / f"day={day}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text("x\n")
    assert collect_tuples(lines.scan_dataset(spark, str(tmp_path), BLOCKS)) == [
        ("x",),
        ("x",),
    ]


def test_ingestion_assigns_unique_line_ids_and_delivery_time(spark, tmp_path):
    duplicate_line = ledgers.transaction()
    exports = ledgers.write_exports(
        tmp_path / "in", transactions=[duplicate_line, duplicate_line, ""]
    )
    lines.ingest_exports(spark, exports, str(tmp_path / "tables"), delivery_no=0)
    ledger = Ledger.from_tables(spark, str(tmp_path / "tables"))
    ids, timestamps, raw_lines = zip(
        *collect_tuples(ledger.lines(TRANSACTIONS)), strict=True
    )
    assert (
        len(set(ids)) == 3
        and all(timestamps)
        and sorted(raw_lines) == ["", duplicate_line, duplicate_line]
    )
    assert (ledger.transfers().count(), ledger.distinct_transfers().count()) == (2, 1)
    assert ledger.reports().count() == 0

    lines.ingest_exports(spark, exports, str(tmp_path / "later"), delivery_no=1)
    next_delivery_df = Ledger.from_tables(spark, str(tmp_path / "later")).lines(
        TRANSACTIONS
    )
    assert len({*ids, *(row.line_id for row in next_delivery_df.collect())}) == 6


def test_object_store_settings():
    assert s3a_settings({}) == {}
    assert s3a_settings(OBJECT_STORE_ENV) == {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "true",
        "fs.s3a.access.key": "key",
        "fs.s3a.secret.key": "secret",
    }
    http_settings = s3a_settings({"S3_ENDPOINT_URL": "http://store.example/"})
    assert http_settings["fs.s3a.endpoint"] == "http://store.example"
    assert http_settings["fs.s3a.connection.ssl.enabled"] == "false"
    with pytest.raises(ValueError, match="both"):
        s3a_settings({"AWS_ACCESS_KEY_ID": "key"})


def test_env_vars_apply_only_to_object_store_roots(spark, monkeypatch):
    for name, value in OBJECT_STORE_ENV.items():
        monkeypatch.setenv(name, value)
    session = new_session(spark)
    configure_object_store(session, "/data/ledger")
    assert session.conf.get("fs.s3a.endpoint", None) is None
    configure_object_store(session, "s3a://bucket/ledger")
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get("fs.s3a.endpoint") == "store.example:9000"
