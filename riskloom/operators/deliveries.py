"""Parsing and validation of delivered CSV files, using each file's own header.

Spark's CSV reader applies one column order to all files. These operators process the lines of all files at once
(``file_name``, ``line_no``, ``line``), so neither many files nor one very large file needs special handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import (
    finite_or_null,
    is_blank,
    parse_double,
    parse_doubles,
)
from riskloom.functions.text import (
    csv_fields,
    names_where,
    string,
    string_array_literal,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.validation import (
    cell_errors_expr,
    error_reasons_expr,
    finalize_report,
)
from riskloom.profiles import LABEL, Profile

CELL_FAULTS = (
    "null_value",
    "non_finite",
    "not_numeric",
    "negative_value",
    "bad_target",
)


def parse_file_headers(lines: DataFrame, profile: Profile) -> DataFrame:
    """Parse each file's ``header`` and compare it with the profile's columns, returning one row per file.

    ``positions`` holds the zero-based index of each declared column, or -1 if it is missing. Duplicate names
    resolve to the first occurrence.
    """
    files = lines.selectExpr("file_name", "string(NULL) AS line").distinct()
    first_lines = aggregate_by(
        files.union(lines.filter("line_no = 1").select("file_name", "line")),
        ["file_name"],
        line="max(line)",
    )
    headers = first_lines.selectExpr(
        "file_name", f"if({is_blank('line')}, array(), {csv_fields('line')}) AS header"
    )
    declared_columns = string_array_literal(profile.source_columns)
    return extend(
        headers,
        positions=f"transform({declared_columns}, name -> int(array_position(header, name)) - 1)",
        missing_columns=f"array_except({declared_columns}, header)",
        extra_columns=f"filter(header, name -> NOT array_contains({declared_columns}, name))",
        in_order=f"header = {declared_columns}",
        scorable=f"size(array_except({string_array_literal(profile.source_columns[:-1])}, header)) = 0",
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.filter(f"line_no != 1 AND NOT {is_blank('line')}")


def extract_declared_fields(
    lines: DataFrame, headers: DataFrame, profile: Profile
) -> DataFrame:
    """Parse each data line into ``cells`` in declared column order, with null for missing fields.

    ``canonical`` indicates whether the line's file has all declared columns.
    """
    layouts = headers.selectExpr(
        "file_name", "positions", "size(missing_columns) = 0 AS canonical"
    )
    parsed = extend(
        lookup_join(data_lines(lines), layouts, ["file_name"], spread_by="line_no"),
        fields=csv_fields("line"),
    )
    field_exprs = ", ".join(
        f"get(fields, positions[{i}])" for i in range(len(profile.columns))
    )
    return extend(parsed, cells=f"array({field_exprs})").drop("fields")


def acquisition_report(
    cells: DataFrame, headers: DataFrame, profile: Profile
) -> DataFrame:
    """Report each file's shape and positive rate, and whether it has all declared columns and enough rows."""
    file_stats = aggregate_by(
        extend(cells, label=parse_double(f"cells[{len(profile.features)}]")),
        ["file_name"],
        n_rows="count(*)",
        positive_rate=f"avg({finite_or_null('label')})",
    )
    return headers.join(file_stats, "file_name", "left").selectExpr(
        "file_name",
        "size(missing_columns) = 0 AS canonical",
        "coalesce(n_rows, 0) AS n_rows",
        f"if(size(missing_columns) = 0, {len(profile.columns)}, size(header)) AS n_columns",
        "positive_rate",
        f"coalesce(n_rows, 0) >= {profile.min_rows} AS passed",
    )


def validation_reports(
    cells: DataFrame, headers: DataFrame, profile: Profile
) -> DataFrame:
    """Report the error types found in each file's header and in the declared columns it contains."""
    parsed = extend(cells, numbers=parse_doubles("cells", overflow=True))
    validated = extend(
        parsed,
        faults=f"filter({cell_errors_expr(profile, 'numbers', 'cells')}, (f, i) -> positions[i] >= 0)",
    )
    file_stats = aggregate_by(
        validated,
        ["file_name"],
        n_rows="count(*)",
        n_positives=f"count_if(numbers[{len(profile.features)}] = 1)",
        **{
            error: f"any(array_contains(faults, {string(error)}))"
            for error in CELL_FAULTS
        },
    )
    errors = names_where(
        missing_column="size(missing_columns) > 0",
        extra_column="size(extra_columns) > 0",
        **{error: error for error in CELL_FAULTS},
    )
    per_file = headers.join(file_stats, "file_name", "left").fillna(
        0, ["n_rows", "n_positives"]
    )
    return finalize_report(extend(per_file, errors=errors), profile, ["file_name"])


def validate_lines(cells: DataFrame, profile: Profile) -> DataFrame:
    """Return each data line's parsed ``numbers`` and rejection ``reasons``. Only rejected lines keep their raw text."""
    reasons = error_reasons_expr(
        cell_errors_expr(profile, "numbers", "cells"), profile.source_columns
    )
    parsed = extend(cells, numbers=parse_doubles("cells", overflow=True))
    validated = extend(
        parsed, reasons=f"if(canonical, {reasons}, array('file:missing_column'))"
    )
    return validated.selectExpr(
        "file_name",
        "line_no",
        "numbers",
        "reasons",
        "if(size(reasons) > 0, line, NULL) AS line",
    )


def select_valid_rows(
    validated: DataFrame,
    profile: Profile,
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Return the lines that passed ``validate_lines``, in the canonical schema."""
    features = (f"numbers[{i}] AS {name}" for i, name in enumerate(profile.features))
    label = f"int(numbers[{len(profile.features)}]) AS {LABEL}"
    return validated.filter("size(reasons) = 0").selectExpr(*keep, *features, label)
