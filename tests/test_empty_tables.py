"""Test that jobs reporting on a fixed set of columns, features or splits still do so for empty input."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from riskloom.plans import (
    evaluation,
    exploration,
    monitoring,
    preprocessing,
    training,
    validation,
)
from riskloom.profiles import CREDIT
from tests.helpers import add_file, collect_rows


@pytest.fixture(scope="module")
def empty_data(tiny_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (
        "card_txns",
        "card_csv_lines",
        "credit_accounts",
        "chain_features",
        "chain_classes",
    ):
        add_file(
            data_dir, name, pq.read_schema(f"{tiny_data}/{name}.parquet").empty_table()
        )
    add_file(
        data_dir, "model_bundles", pq.read_table(f"{tiny_data}/model_bundles.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("run", "count_column", "n_rows"),
    [
        (validation.column_check_counts, "n_numbers", 24),
        (exploration.explore_cards, "n_values", 2),
        (preprocessing.fit_robust_scaler, "n_values", 165),
        (preprocessing.temporal_split_summary, "n_rows", 3),
        (preprocessing.preprocess_cards, "txn_id", 0),
        (partial(training.score_registered_profiles, profile=CREDIT), "row_id", 0),
        (training.train_from_card_files, "line_no", 0),
        (evaluation.evaluate_holdout, "support_fraud", 1),
        (monitoring.weekly_drift_decisions, "n_current", 0),
    ],
)
def test_counts_are_zero(spark, empty_data, run, count_column, n_rows):
    assert [row[count_column] for row in collect_rows(run(spark, empty_data))] == [
        0
    ] * n_rows
