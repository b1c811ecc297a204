"""Validate scoring requests against the request schema and extract their transactions."""

from pyspark.sql import DataFrame

from riskloom.functions.frames import add_non_inlined_column, extend
from riskloom.functions.hashing import payload_hash
from riskloom.functions.numbers import parse_doubles
from riskloom.functions.text import string_array_literal
from riskloom.operators.validation import cell_errors_expr
from riskloom.profiles import Profile

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
MAX_BATCH_SIZE = 1000

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
)

# When parsed as text, a string containing JSON is indistinguishable from a nested value, so prefix such strings.
_GUARDED_BODY = r"""regexp_replace(body, r'"(?=[{\[]|\\u00[57][bB])', '"_')"""

# ``from_json`` ignores trailing content after the first value. To detect it, append a sentinel to the body,
# which the parser reaches only if the body is exactly one object.
_END_MARKER = "{end"
_ENVELOPE = f"""from_json(
    concat('{{"bodies":[', {_GUARDED_BODY}, ',{{"transactions":"{_END_MARKER}"}}]}}'),
    'bodies array<struct<transactions: string>>, corrupt string',
    {_STRICT_JSON_OPTIONS}
)"""
_WELL_FORMED = f"""envelope.corrupt IS NULL AND size(envelope.bodies) = 2 AND get(envelope.bodies, 0) IS NOT NULL
    AND get(envelope.bodies, 1).transactions = '{_END_MARKER}'"""


def validate_requests(requests_df: DataFrame, profile: Profile) -> DataFrame:
    """Validate each delivery as a whole and replace its ``body`` with the result columns, without a shuffle.

    ``reason`` is null if it is accepted, otherwise ``unknown_endpoint``, ``malformed_body``, ``bad_batch`` or
    ``bad_transaction`` (with details in ``n_bad_items`` and ``bad_fields``). ``items`` holds the feature
    values of each transaction.
    """
    field_names = profile.source_columns[:-1]
    envelope_df = extend(
        add_non_inlined_column(requests_df, "envelope", _ENVELOPE),
        well_formed=f"coalesce({_WELL_FORMED}, false)",
        listed="get(envelope.bodies, 0).transactions",
    )
    batch_items_expr = f"""transform(
        from_json(if(startswith(listed, '['), listed, NULL), 'array<string>'),
        text -> if(startswith(text, '{{'), text, NULL)
    )"""
    raw_items_df = extend(
        envelope_df,
        texts=f"if(endpoint = '{BATCH_ENDPOINT}', {batch_items_expr}, array(body))",
    )
    prevalidated_df = extend(
        raw_items_df,
        reason=f"""CASE
            WHEN NOT coalesce(endpoint IN ('{SINGLE_ENDPOINT}', '{BATCH_ENDPOINT}'), false) THEN 'unknown_endpoint'
            WHEN NOT well_formed THEN 'malformed_body'
            WHEN NOT coalesce(size(texts) BETWEEN 1 AND {MAX_BATCH_SIZE}, false) THEN 'bad_batch'
        END""",
    )
    schema = ", ".join(f"`{name}` string" for name in field_names)
    structs_expr = f"transform(if(reason IS NULL, texts, array()), text -> from_json(text, '{schema}'))"
    values_expr = f"array({', '.join(f'item.`{name}`' for name in field_names)})"
    parsed_df = add_non_inlined_column(
        prevalidated_df,
        "items",
        f"transform({structs_expr}, item -> {parse_doubles(values_expr)})",
    )
    invalid_fields_expr = f"zip_with({string_array_literal(field_names)}, {cell_errors_expr(profile, 'item')}, (name, fault) -> nvl2(fault, name, NULL))"
    validated_df = extend(
        parsed_df,
        bad=f"filter(transform(items, item -> array_compact({invalid_fields_expr})), bad -> size(bad) > 0)",
    )
    return validated_df.selectExpr(
        *(name for name in requests_df.columns if name != "body"),
        "coalesce(reason, if(size(bad) > 0, 'bad_transaction', NULL)) AS reason",
        "size(bad) AS n_bad_items",
        "sort_array(array_distinct(flatten(bad))) AS bad_fields",
        "items",
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the rejected deliveries with their rejection reasons."""
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        "delivery_id", "request_id", "reason", "n_bad_items", "bad_fields"
    )


def transactions(validated_df: DataFrame, profile: Profile) -> DataFrame:
    """Explode the accepted deliveries into one canonical row per transaction.

    ``audit_id`` and ``input_hash`` identify a prediction and its input without exposing the feature values.
    """
    items_df = validated_df.filter("reason IS NULL").selectExpr(
        "delivery_id", "request_id", "endpoint", "posexplode(items) AS (item_no, item)"
    )
    return items_df.selectExpr(
        "delivery_id",
        "request_id",
        "item_no",
        f"if(endpoint = '{BATCH_ENDPOINT}', concat(request_id, ':', item_no), request_id) AS audit_id",
        f"{payload_hash('item')} AS input_hash",
        *(f"item[{i}] AS {name}" for i, name in enumerate(profile.features)),
    )
