import json
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators.requests import validate_requests, get_rejected_requests
from riskloom.plans import evaluation, serving
from riskloom.profiles import CARD
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming.ingestion import serve_requests_stream
from tests import brute_force
from tests.helpers import (
    INF,
    NAN,
    add_file,
    add_rows,
    assert_same_rows,
    delete_last_commit,
    collect_rows,
    read_table_rows,
)

# A synthetic transaction.
VALID_TRANSACTION = {name: float(i) for i, name in enumerate(CARD.source_features)}


def make_request(delivery_id, body, endpoint="/predict", request_id=None):
    raw_body = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "delivery_id": delivery_id,
        "request_id": request_id or f"r{delivery_id}",
        "endpoint": endpoint,
        "body": raw_body,
    }


def expected_rejections(requests):
    validation_results = [
        (request, *brute_force.judge_request(request)) for request in requests
    ]
    return [
        {
            "delivery_id": request["delivery_id"],
            "request_id": request["request_id"],
            "reason": reason,
            "n_bad_items": sum(map(bool, bad_fields_per_item)),
            "bad_fields": sorted(
                {name for names in bad_fields_per_item for name in names}
            ),
        }
        for request, reason, bad_fields_per_item, _ in validation_results
        if reason
    ]


def read_champion_record(data_dir):
    return next(
        row
        for row in read_table_rows(data_dir, "model_bundles")
        if row["bundle_name"] == "champion"
    )


def test_request_validation_matches_json_parser_on_edge_cases(spark):
    # Synthetic request bodies, most of them deliberately malformed.
    valid_json = json.dumps(VALID_TRANSACTION)
    amounts = [
        None,
        True,
        NAN,
        -INF,
        "1.5",
        " 2e3 ",
        "high",
        "",
        "NaN",
        [1],
        {"a": 1},
        -1,
        -0.0,
        10**30,
        5e-324,
    ]
    transactions = [VALID_TRANSACTION | {"Amount": amount} for amount in amounts] + [
        VALID_TRANSACTION | {"memo": 'a "{quoted}" [text]', "amount": -1}
    ]
    raw_bodies = [
        None,
        "",
        " ",
        "[]",
        "null",
        "7",
        '"x"',
        "{}",
        f"[{valid_json}]",
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f"{valid_json}]}}",
    ]
    raw_bodies += [
        valid_json + valid_json,
        valid_json[:-1],
        valid_json.replace('"', "'"),
        json.dumps(VALID_TRANSACTION, indent=2),
        valid_json.replace("1.0", "1e999"),
    ]
    batches = [
        [],
        [VALID_TRANSACTION] * 1000,
        [VALID_TRANSACTION] * 1001,
        [VALID_TRANSACTION, 5, None, [VALID_TRANSACTION], valid_json],
        VALID_TRANSACTION,
        f"[{valid_json}]",
        None,
        transactions,
    ]
    rng = random.Random(5)
    batch_json = json.dumps({"transactions": [VALID_TRANSACTION, VALID_TRANSACTION]})
    offsets = [rng.randrange(len(batch_json)) for _ in range(300)]
    fuzzed_bodies = [
        batch_json[:offset]
        + rng.choice(['"', ",", "}", "]", "{", "[", "x", ""])
        + batch_json[offset + 1 :]
        for offset in offsets
    ]
    cases = [(body, "/predict") for body in transactions + raw_bodies] + [
        (VALID_TRANSACTION, "/Predict")
    ]
    cases += [
        (body, "/predict/batch")
        for body in [
            *({"transactions": x} for x in batches),
            VALID_TRANSACTION,
            *raw_bodies,
            *fuzzed_bodies,
        ]
    ]
    requests = [
        make_request(delivery_id, *case) for delivery_id, case in enumerate(cases)
    ]
    validated_df = validate_requests(
        create_local_dataframe(spark, requests, SCHEMAS["score_requests"]), CARD
    )
    assert_same_rows(get_rejected_requests(validated_df), expected_rejections(requests))


def test_rejected_requests(spark, small_data):
    expected = expected_rejections(read_table_rows(small_data, "score_requests"))
    assert_same_rows(serving.rejected_requests(spark, small_data), expected)


def test_serve_requests_returns_predictions_and_writes_audit_log(
    spark, tiny_data, tmp_path
):
    predictions = collect_rows(serving.serve_requests(spark, tiny_data, str(tmp_path)))
    requests = read_table_rows(tiny_data, "score_requests")
    champion = read_champion_record(tiny_data)
    expected = {}
    for request in requests:
        reason, _, items = brute_force.judge_request(request)
        for item_no, values in enumerate([] if reason else items):
            suffix = f":{item_no}" if request["endpoint"] == "/predict/batch" else ""
            expected[request["delivery_id"], item_no] = request[
                "request_id"
            ] + suffix, tuple(values)
    assert len(predictions) == len(expected)
    for prediction in predictions:
        audit_id, values = expected[prediction["delivery_id"], prediction["item_no"]]
        assert prediction["audit_id"] == audit_id
        assert prediction["fraud_probability"] == pytest.approx(
            brute_force.bundle_probability(champion, values)
        )
        assert prediction["is_fraud"] == (
            prediction["fraud_probability"] >= champion["threshold"]
        )
    assert len({prediction["input_hash"] for prediction in predictions}) == len(
        {values for _, values in expected.values()}
    )
    audit_df = spark.read.json(str(tmp_path / "audit_log"))
    assert set(audit_df.columns) == set(
        pq.read_schema(f"{tiny_data}/audit_log.parquet").names
    )
    assert audit_df.filter("latency_ms > 0").count() == len(predictions)
    assert pq.read_table(tmp_path / "rejected").num_rows == len(
        expected_rejections(requests)
    )


def test_stream_keeps_first_accepted_delivery_across_restarts(
    spark, tiny_data, tmp_path
):
    shutil.copy(f"{tiny_data}/model_bundles.parquet", tmp_path)
    malformed = ("{", "/predict")
    single_item = (VALID_TRANSACTION, "/predict")
    two_items = {
        "transactions": [VALID_TRANSACTION, VALID_TRANSACTION]
    }, "/predict/batch"
    initial_requests = [
        make_request(1, *malformed, "a"),
        make_request(2, *single_item, "b"),
        make_request(9, *two_items, "c"),
    ]
    later_requests = [
        make_request(3, *single_item, "a"),
        make_request(4, *two_items, "b"),
        make_request(5, *single_item, "c"),
    ]
    output_dir = tmp_path / "out"
    add_rows(tmp_path, "score_requests", initial_requests, SCHEMAS["score_requests"])
    serve_requests_stream(spark, str(tmp_path), str(output_dir))
    delete_last_commit(output_dir)
    add_rows(tmp_path, "score_requests", later_requests, SCHEMAS["score_requests"])
    predictions = serve_requests_stream(spark, str(tmp_path), str(output_dir)).collect()
    assert sorted(tuple(row)[:3] for row in predictions) == [
        ("a", 0, 3),
        ("b", 0, 2),
        ("c", 0, 5),
    ]
    probability = brute_force.bundle_probability(
        read_champion_record(tiny_data), VALID_TRANSACTION.values()
    )
    assert [row.fraud_probability for row in predictions] == pytest.approx(
        [probability] * 3
    )
    assert pq.read_table(output_dir / "dead_letters")["delivery_id"].to_pylist() == [1]


def test_scoring_requires_complete_model_bundle_and_all_features(
    spark, tiny_data, tmp_path
):
    bundles = pq.read_table(f"{tiny_data}/model_bundles.parquet")
    add_file(tmp_path / "none", "model_bundles", bundles.slice(0, 0))
    with pytest.raises(LookupError, match="champion"):
        serving.serve_requests(spark, str(tmp_path / "none"))
    with pytest.raises(LookupError, match="challenger"):
        evaluation.evaluate_holdout(spark, str(tmp_path / "none"))
    null_scale_bundles = bundles.drop("time_scale").append_column(
        "time_scale", pa.nulls(len(bundles), pa.float64())
    )
    add_file(tmp_path / "unscaled", "model_bundles", null_scale_bundles)
    with pytest.raises(LookupError, match="time_scale"):
        serving.score_card_table(spark, str(tmp_path / "unscaled"))
    add_file(tmp_path, "model_bundles", bundles)
    add_file(
        tmp_path,
        "card_txns",
        pq.read_table(f"{tiny_data}/card_txns.parquet").drop(["v3", "v9"]),
    )
    with pytest.raises(KeyError, match="v3.*v9"):
        serving.score_card_table(spark, str(tmp_path))
