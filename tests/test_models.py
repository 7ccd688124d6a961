"""Test model quality on held-out data and check for data leakage."""

import math
import random

import numpy as np
import pytest

from tallyweir import Ledger
from tallyweir.models import queries, scam_classifier
from tests.ledgers import (
    COIN,
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    report,
    transaction,
    write_tables,
)
from tests.support import records, collect_tuples


@pytest.fixture(params=["sample_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_classifier_ranks_held_out_scams_high_without_label_leakage(
    spark, sample_root, tmp_path
):
    ledger = Ledger.from_tables(spark, sample_root)
    result = queries.scam_address_classifier(spark, sample_root).toPandas()
    held_out = result[result.held_out]
    scam_scores, other_scores = (
        held_out.score[held_out.is_reported == label].to_numpy() for label in (1, 0)
    )
    assert min(len(scam_scores), len(other_scores)) >= 10
    assert np.mean(np.sign(scam_scores[:, None] - other_scores) + 1) / 2 > 0.9

    training_reports = ledger.reports().where(
        "right(address, 1) NOT IN ('0', '1', '2', '3')"
    )
    model_path = str(tmp_path / "model")
    scam_classifier.classify_recipients(
        ledger.transfers(), training_reports, model_path
    )
    rescored_df = scam_classifier.score(
        scam_classifier.recipient_features(ledger.transfers()), model_path
    )
    expected = dict(zip(result.address, result.score, strict=True))
    assert dict(
        collect_tuples(rescored_df.select("address", "score"))
    ) == pytest.approx(expected)


def test_classifier_scores_every_recipient(spark, odd_root):
    result = collect_tuples(queries.scam_address_classifier(spark, odd_root))
    expected = records(
        odd_root,
        """SELECT DISTINCT to_address, to_address IN (SELECT address FROM reports),
                  right(to_address, 1) IN ('0', '1', '2', '3')
           FROM transfers""",
    )
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in result)


@pytest.mark.parametrize(
    ("recipient", "reported", "score"), [("b", "x", 0), ("b", "b", 1), ("b0", "b0", 0)]
)
def test_classifier_handles_single_class_or_empty_training_set(
    spark, tmp_path, recipient, reported, score
):
    lines = [transaction("a", recipient)]
    root = write_tables(tmp_path, transactions=lines, scams=[report(1, reported)])
    (row,) = queries.scam_address_classifier(spark, root).collect()
    assert row.score == score


def test_segments_are_compact_and_totals_are_exact(spark, root):
    result = sorted(collect_tuples(queries.address_segments(spark, root)))
    expected_totals = records(
        root,
        """SELECT address, count(sent), count(got), coalesce(sum(sent), 0), coalesce(sum(got), 0)
           FROM (SELECT from_address AS address, value AS sent, NULL AS got FROM transfers
                 UNION ALL SELECT to_address, NULL, value FROM transfers)
           GROUP BY address""",
    )
    assert [row[:5] for row in result] == sorted(expected_totals)

    points = np.log1p(
        np.array([row[1:5] for row in result], float) / [1, 1, COIN, COIN]
    )
    segments, assignments = np.unique([row[5] for row in result], return_inverse=True)
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(segments))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(assignments)), assignments]
    assert list(segments) == list(range(8))
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_handles_fewer_points_than_segments(spark, tmp_path):
    root = write_tables(
        tmp_path, transactions=[transaction("a", "b"), transaction("c", "d")]
    )
    segments = dict(
        collect_tuples(
            queries.address_segments(spark, root).select("address", "segment")
        )
    )
    assert segments["a"] == segments["c"] != segments["b"] == segments["d"]


def test_gas_price_model_beats_constant_baseline(spark, sample_root):
    ((baseline,),) = records(
        sample_root,
        """SELECT avg(ln(gas_price)) FROM priced_transactions
           WHERE gas_price > 0 AND right(hash, 1) NOT IN ('0', '1', '2', '3')""",
    )
    result = queries.gas_price_model(spark, sample_root).toPandas()
    actual_log_prices = np.log(result.gas_price)
    mae = (actual_log_prices - np.log(result.expected_gas_price)).abs().mean()
    assert mae < 0.5 * (actual_log_prices - baseline).abs().mean()


def test_gas_price_is_predicted_for_every_held_out_transaction(spark, root):
    held_out = records(
        root,
        """SELECT line_id, gas_price FROM priced_transactions
           WHERE gas_price > 0 AND right(hash, 1) IN ('0', '1', '2', '3')""",
    )
    result = collect_tuples(queries.gas_price_model(spark, root))
    assert sorted(row[:2] for row in result) == sorted(held_out)
    assert all(0 < row[2] < math.inf for row in result)


def test_held_out_gas_prices_are_excluded_from_training(spark, tmp_path):
    held_out = [
        transaction(hash="0", gas_price=10**9),
        transaction(hash="3", gas_price=5, time=0),
    ]
    held_out_root = write_tables(tmp_path / "alone", transactions=held_out)
    assert queries.gas_price_model(spark, held_out_root).count() == 0
    training_tx = transaction(hash="", gas_price=7)
    combined_root = write_tables(
        tmp_path / "both", transactions=[*held_out, training_tx]
    )
    assert [
        row[2] for row in collect_tuples(queries.gas_price_model(spark, combined_root))
    ] == pytest.approx([7, 7])


def run_forecast(spark, folder, daily_counts):
    lines = [
        transaction(time=NEW_YEAR_2018 + day * SECONDS_PER_DAY)
        for day in range(len(daily_counts))
    ]
    repeated_lines = [
        line
        for line, count in zip(lines, daily_counts, strict=True)
        for _ in range(count)
    ]
    root = write_tables(folder, transactions=[*repeated_lines, None, "damaged"])
    return [
        row[1:]
        for row in sorted(collect_tuples(queries.daily_tx_forecast(spark, root)))
    ]


def test_forecast_beats_previous_day_baseline(spark, sample_root):
    result = queries.daily_tx_forecast(spark, sample_root).orderBy("utc_day").toPandas()
    assert len(result) == 365 and (result.forecast >= 0).all()
    mse = ((result.forecast - result.tx_count) ** 2).mean()
    assert mse < 0.8 * (result.tx_count.diff() ** 2).mean()


def test_forecast_learns_weekly_seasonality_without_lookahead(spark, tmp_path):
    daily_counts = [(9, 7, 8, 8, 12, 0, 3)[day % 7] for day in range(730)]
    steady_rows = run_forecast(spark, tmp_path / "steady", daily_counts)
    assert [count for count, _ in steady_rows] == daily_counts[-365:]
    assert [forecast for _, forecast in steady_rows] == pytest.approx(
        daily_counts[-365:], abs=0.5
    )

    level_shift_rows = run_forecast(
        spark, tmp_path / "surprise", daily_counts[:600] + [50] * 130
    )
    unaffected_days = 600 - 365 + 1
    expected = [forecast for _, forecast in steady_rows[:unaffected_days]]
    assert [
        forecast for _, forecast in level_shift_rows[:unaffected_days]
    ] == pytest.approx(expected)


def test_forecast_handles_constant_short_and_sparse_series(spark, tmp_path):
    assert run_forecast(spark, tmp_path / "flat", [2] * 730) == [(2, 2)] * 365
    assert run_forecast(spark, tmp_path / "short", [2] * 729) == []
    sparse_rows = run_forecast(spark, tmp_path / "sparse", [1] + [0] * 800 + [1])
    assert [forecast for _, forecast in sparse_rows] == [0] * 365


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(0)

    def usual(sender, **overrides):
        scale = 10 ** (sender % 4)
        defaults = {
            "recipient": f"shop{sender + rng.randrange(2)}",
            "value": int(scale * COIN * rng.uniform(0.8, 1.2)),
            "gas_price": int(scale * 1e9 * rng.uniform(0.9, 1.1)),
        }
        return transaction(f"s{sender}", **defaults | overrides)

    lines = [usual(sender) for sender in range(8) for _ in range(60)]
    # Each injected anomaly would be normal for a different sender.
    lines += [
        usual(0, hash="amount", value=1000 * COIN),
        usual(4, hash="fee", gas_price=10**12),
        usual(2, hash="recipient", recipient="shop7"),
        transaction("newcomer", "shop0", 10**30, hash="first"),
    ]
    result = queries.transaction_anomalies(
        spark, write_tables(tmp_path, transactions=lines * 2)
    )
    ranked = result.orderBy(result.score.desc()).collect()
    assert len(ranked) == len(lines)
    assert {(row.hash, row.main_reason) for row in ranked[:3]} == {
        (reason, reason) for reason in ("amount", "fee", "recipient")
    }
    assert (ranked[-1].hash, ranked[-1].score, ranked[-1].history_count) == (
        "first",
        0,
        0,
    )


def test_every_distinct_transaction_has_finite_anomaly_score(spark, root):
    expected_hashes = records(
        root,
        "SELECT DISTINCT hash FROM transactions WHERE '' NOT IN (hash, from_address)",
    )
    result = queries.transaction_anomalies(spark, root).collect()
    assert sorted((row.hash,) for row in result) == sorted(expected_hashes)
    assert all(0 <= row.score < math.inf for row in result)
