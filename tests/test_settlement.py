"""Check that ledger settlement shuffles or writes each long hash only a few times."""

from tallyweir.loading.queries import settled_ledger
from tests.ledgers import block, make_long_hashes, transaction, write_tables
from tests.support import track_shuffle_and_output_bytes, collect_tuples


def test_chain_traversal_avoids_reshuffling_hashes(spark_at_scale, tmp_path):
    hashes = make_long_hashes(100)
    blocks = [
        block(number=n, hash=hashes[n], parent_hash=hashes[n - 1]) for n in range(100)
    ]
    root = write_tables(
        tmp_path, blocks=blocks, transactions=[transaction(block_hash=hashes[0])]
    )
    with track_shuffle_and_output_bytes(spark_at_scale) as byte_counts:
        settled_df = settled_ledger(spark_at_scale, root)
    assert collect_tuples(settled_df.select("status", "confirmations")) == [
        ("confirmed", 100)
    ]
    assert sum(byte_counts) < 20 * sum(map(len, hashes))


def test_only_duplicate_transactions_are_shuffled_by_hash(spark_at_scale, tmp_path):
    hashes = make_long_hashes(1000)
    lines = [transaction(hash=tx_hash, block_hash="A", value=1) for tx_hash in hashes]
    lines += [
        transaction(hash=tx_hash, block_hash="A", value=2) for tx_hash in hashes[:10]
    ]
    lines += [
        transaction(hash=tx_hash, block_hash="B", value=3) for tx_hash in hashes[:20]
    ]
    blocks = [block(number=1, hash=block_hash) for block_hash in "AB"]
    root = write_tables(tmp_path, transactions=lines, blocks=blocks)
    with track_shuffle_and_output_bytes(spark_at_scale) as byte_counts:
        settled_df = settled_ledger(spark_at_scale, root)
    expected = [(tx_hash, 2 if n < 10 else 1) for n, tx_hash in enumerate(hashes)]
    assert sorted(collect_tuples(settled_df.select("hash", "value"))) == sorted(
        expected
    )
    assert sum(byte_counts) < 3.2 * sum(map(len, hashes))
