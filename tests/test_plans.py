"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from riskloom.plans import evaluation, thresholding


@pytest.mark.parametrize(
    "run",
    [
        thresholding.choose_threshold,
        evaluation.confusion_matrix,
        evaluation.metrics_by_step,
    ],
)
def test_raw_scores_are_aggregated_before_any_exchange(spark, tiny_data, capsys, run):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run(spark, tiny_data).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "score#" in columns
    ]
