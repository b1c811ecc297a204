"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from riskloom.plans import (
    acquisition,
    exploration,
    features,
    preprocessing,
    service_health,
)
from riskloom.profiles import CHAIN
from riskloom.sources.tables import SCHEMAS
from tests.helpers import add_rows

TWO_FEATURES = CHAIN.narrowed(("f1", "f2"))


def january_timestamp(day, hour=12):
    return datetime(2024, 1, day, hour, tzinfo=UTC)


def add(data_dir, table_name, columns, rows, schema=None):
    add_rows(
        data_dir,
        table_name,
        (dict(zip(columns.split(), row)) for row in rows),
        schema or SCHEMAS[table_name],
    )


def collect_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()))


@pytest.fixture
def ledger(tmp_path):
    transfers = [
        (tx_id, step, tx_id / 2, 0.0)
        for tx_id, step in enumerate([1, 2, 34, 34, 35, 3, 4])
    ]
    schema = "tx_id long, time_step int, f1 double, f2 double"
    add(tmp_path, "chain_features", "tx_id time_step f1 f2", transfers, schema)
    classes = [*enumerate(["1", "2", "2", "2", "1", "unknown"]), (99, "1")]
    add(
        tmp_path,
        "chain_classes",
        "tx_id tx_class",
        classes,
        "tx_id long, tx_class string",
    )
    return str(tmp_path)


def test_merchant_risk_rates_use_only_prior_days(spark, tmp_path):
    payments = [
        (7, january_timestamp(1), 1),
        (7, january_timestamp(1, 23), 0),
        (7, january_timestamp(1), None),
        (7, january_timestamp(2, 0), 1),
        (7, january_timestamp(5), 0),
        (None, january_timestamp(1), 1),
    ]
    add(tmp_path, "card_txns", "merchant_id txn_ts y_true", payments)
    assert collect_tuples(features.merchant_risk_rates(spark, str(tmp_path))) == [
        (7, date(2024, 1, 1), 3, 0, 0, None),
        (7, date(2024, 1, 2), 1, 2, 1, 1 / 2),
        (7, date(2024, 1, 5), 1, 3, 2, 2 / 3),
    ]


def test_step_split_weights_balance_training_classes(spark, ledger):
    actual = collect_tuples(
        preprocessing.step_split_weights(spark, ledger), "tx_id", "split", "row_weight"
    )
    assert actual == [
        (0, "train", 3),
        (1, "train", 1),
        (2, "train", 1),
        (3, "train", 1),
        (4, "test", None),
    ]


def test_acquires_only_labelled_transfers(spark, ledger, tmp_path):
    acquisition.acquire_chain_transfers(
        spark, ledger, str(tmp_path / "out"), TWO_FEATURES
    )
    raw_df = spark.read.csv(str(tmp_path / "out/raw"), header=True, inferSchema=True)
    assert collect_tuples(raw_df, "tx_id", "f1", "y_true") == [
        (0, 0, 1),
        (1, 0.5, 0),
        (2, 1, 0),
        (3, 1.5, 0),
        (4, 2, 1),
    ]
    report_df = spark.read.json(str(tmp_path / "out/acquisition_report"))
    assert collect_tuples(report_df, "n_rows", "positive_rate", "enough_rows") == [
        (5, 0.4, False)
    ]


def test_joins_headerless_files_to_labels_and_quarantines_malformed_rows(
    spark, tmp_path
):
    for name, text in {
        "features/a.csv": "1,1,0.5,1\n002,1,2,3\n\n3,1,oops,\n4,2,1\n",
        "features/b.csv": "1,9,9,9\n5,3,1,1\n6,3,1,1\n7,3,1,1\n",
        "classes/c.csv": "txId,class\n1,1\n2, 2\n2,2\n3,1\n5,unknown\n6,1\n6,2\nx,1\n",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    report_df = acquisition.acquire_chain_files(
        spark, "no tables", str(tmp_path / "out"), TWO_FEATURES, str(tmp_path)
    )
    assert collect_tuples(report_df) == [
        ("a.csv", 4, 2, 2, 2, 1),
        ("b.csv", 4, 0, 0, 0, 0),
    ]
    assert collect_tuples(
        spark.read.csv(str(tmp_path / "out/raw"), header=True, inferSchema=True)
    ) == [
        (1, 1, 0.5, 1, 1),
        (2, 1, 2, 3, 0),
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "line_no", "reasons"
    ) == [
        (4, ["f1:bad_cell", "f2:bad_cell"]),
        (5, ["line:wrong_width"]),
    ]


def test_delayed_label_metrics_use_first_prediction_and_latest_label(spark, tmp_path):
    predictions = [
        ("a", january_timestamp(1), 0.9, True),
        ("a", january_timestamp(2), 0.1, False),
        ("b", january_timestamp(2), 0.8, True),
        ("c", january_timestamp(3), 0.2, False),
    ]
    add(
        tmp_path,
        "audit_log",
        "request_id logged_at fraud_probability is_fraud",
        [*predictions, ("d", january_timestamp(3), 0.3, False)],
    )
    labels = [
        (1, "a", january_timestamp(9), 1),
        (2, "b", january_timestamp(9), 1),
        (3, "b", january_timestamp(10), 0),
        (4, "c", january_timestamp(20), 1),
    ]
    add(tmp_path, "label_events", "event_id request_id labelled_at y_true", labels)
    (metrics,) = service_health.delayed_label_metrics(spark, str(tmp_path)).collect()
    assert (
        metrics.week_start,
        metrics.n_predictions,
        metrics.n_labelled,
        metrics.support_fraud,
    ) == (date(2024, 1, 1), 4, 3, 2)
    assert (
        metrics.precision_fraud,
        metrics.recall_fraud,
        metrics.roc_auc,
        metrics.recall_alert,
    ) == (0.5, 0.5, 0.5, True)
    assert metrics.avg_precision == pytest.approx((1 + 2 / 3) / 2)


def test_bins_amounts_up_to_99th_percentile(spark, tmp_path):
    amounts = [(0.5, 0)] * 97 + [(1.0, 0), (58.5, 1), (59.0, 1), (1000.0, 1)]
    add(tmp_path, "card_txns", "amount y_true", amounts)
    non_empty_bins_df = exploration.amount_histogram_by_class(
        spark, str(tmp_path)
    ).filter("n_rows > 0")
    bins = collect_tuples(non_empty_bins_df, "y_true", "bin_low", "n_rows", "density")
    assert bins == [(0, 0, 97, 97 / 98), (0, 1, 1, 1 / 98), (1, 58, 2, 1)]
