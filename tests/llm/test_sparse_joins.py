import pytest

from riskloom.llm import sparse_joins
from riskloom.llm.sparse_joins import sparse_left_join, bloom_prefilter
from riskloom.operators import joins
from tests.llm.corpora import in_order, collect_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "FILTER_SLOTS", 64)
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(20_000), spark.range(0, 20_000, 100), "id"
        ).collect()
    }
    assert set(range(0, 20_000, 100)) <= candidate_ids and len(candidate_ids) < 400


@pytest.mark.parametrize("n_slots", [1, 64], ids=["full filter", "sparse filter"])
def test_left_join_returns_each_row_once_above_broadcast_limit(
    spark, many_tasks, monkeypatch, n_slots
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sparse_joins, "FILTER_SLOTS", n_slots)
    left_df = spark.range(2000).selectExpr("nullif(id % 1000, 7) AS key")
    right_df = spark.range(0, 1000, 5).selectExpr("id AS key", "-id AS value")
    expected = [
        (None if key == 7 else key, None if key % 5 else -key) for key in range(1000)
    ]
    assert collect_tuples(sparse_left_join(left_df, right_df, "key"), "*") == in_order(
        expected * 2
    )
