"""Profile-driven validation of cells, rows and tables. Each report runs all its checks in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import add_non_inlined_column, extend, aggregate_by
from riskloom.functions.numbers import (
    INFINITY,
    double,
    is_blank,
    is_finite,
    parse_double,
    parse_doubles,
    ratio_or_zero,
)
from riskloom.functions.text import names_where, string, string_array_literal
from riskloom.operators.quantiles import add_feature_names
from riskloom.profiles import LABEL, Profile

# A longer AND chain generates a method too large for the JVM to compile. Spark can split the code for ``greatest``.
MAX_CHAINED_CHECKS = 100


class ValidationError(ValueError):
    """Raised when a table fails its profile's validation checks."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``KeyError`` listing any required columns missing from the DataFrame."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise KeyError(f"missing columns: {missing}")


def select_features(df: DataFrame, profile: Profile, *passthrough: str) -> DataFrame:
    """Select the ``passthrough`` columns, followed by the features in canonical order."""
    require_columns(df, profile.features)
    return df.selectExpr(*passthrough, *profile.features)


def select_source_columns(df: DataFrame, profile: Profile) -> DataFrame:
    """Select the declared source columns in order. If any is missing, return ``df`` unchanged for validation."""
    has_all_columns = set(profile.source_columns) <= set(df.columns)
    return (
        df.selectExpr(*(f"`{name}`" for name in profile.source_columns))
        if has_all_columns
        else df
    )


def cast_to_canonical(
    source_df: DataFrame, profile: Profile, *passthrough: str
) -> DataFrame:
    """Cast the source columns to doubles with canonical names. Unparseable strings become null.

    The label stays a double so that a value such as 1.5 is not truncated before validation.
    """
    return cast_to_doubles(
        source_df, profile.source_columns, profile.columns, *passthrough
    )


def cast_features(df: DataFrame, profile: Profile, *passthrough: str) -> DataFrame:
    """Cast only the features, as in ``cast_to_canonical``, accepting either canonical or source column names."""
    dtypes = dict(df.dtypes)
    source_features = profile.source_columns[:-1]
    if all(dtypes.get(name) == "double" for name in profile.features):
        return df.selectExpr(*passthrough, *profile.features)
    return cast_to_doubles(
        df,
        source_features if set(source_features) <= set(dtypes) else profile.features,
        profile.features,
        *passthrough,
    )


def cast_to_doubles(
    df: DataFrame,
    columns: Sequence[str],
    output_names: Sequence[str],
    *passthrough: str,
) -> DataFrame:
    """Select the ``passthrough`` expressions, then ``columns`` cast to doubles and renamed to ``output_names``."""
    has_strings = "string" in map(dict(df.dtypes).get, columns)
    cells_expr = _cells(df, columns, "string" if has_strings else "double")
    parsed_df = add_non_inlined_column(
        df, "_values", parse_doubles(cells_expr) if has_strings else cells_expr
    )
    # Unpack with inline_outer: plain aliases would make Spark infer exponentially many constraints from a row check.
    fields = ", ".join(f"_values[{i}] AS {name}" for i, name in enumerate(output_names))
    return parsed_df.selectExpr(*passthrough, f"inline_outer(array(struct({fields})))")


def _cells(df: DataFrame, columns: Sequence[str], cell_type: str) -> str:
    require_columns(df, columns)
    return f"array({', '.join(f'{cell_type}(`{name}`)' for name in columns)})"


def all_finite(columns: Sequence[str]) -> str:
    """Return a SQL predicate checking that all ``columns`` are finite."""
    if len(columns) > MAX_CHAINED_CHECKS:
        return f"(greatest({', '.join(f'coalesce(abs({name}), {INFINITY})' for name in columns)}) < {INFINITY})"
    return " AND ".join(["true", *map(is_finite, columns)])


def is_scorable(profile: Profile) -> str:
    """Return a SQL predicate checking that a canonical row's features are finite and, where required, non-negative."""
    return " AND ".join(
        [
            all_finite(profile.features),
            *(f"{name} >= 0" for name in profile.non_negative),
        ]
    )


def is_valid(profile: Profile) -> str:
    """Return a SQL predicate checking that a canonical row is valid for training: scorable, with label 0 or 1."""
    return f"{is_scorable(profile)} AND {LABEL} IN (0, 1)"


def cell_errors_expr(
    profile: Profile, values_expr: str, raw_values_expr: str | None = None
) -> str:
    """Return a SQL expression mapping an array of doubles in canonical order to error codes (null if valid).

    Pass the original strings as ``raw_values_expr`` to distinguish unparseable values from blank ones.
    """
    null_error = (
        f"if({is_blank(f'get({raw_values_expr}, i)')}, 'null_value', 'not_numeric')"
        if raw_values_expr
        else "'null_value'"
    )
    non_negative = " OR ".join(
        [
            "false",
            *(f"i = {profile.features.index(name)}" for name in profile.non_negative),
        ]
    )
    return f"""transform({values_expr}, (value, i) -> CASE
        WHEN value IS NULL THEN {null_error}
        WHEN NOT {is_finite("value")} THEN 'non_finite'
        WHEN value < 0 AND ({non_negative}) THEN 'negative_value'
        WHEN i = {len(profile.features)} AND value NOT IN (0, 1) THEN 'bad_target'
    END)"""


def error_reasons_expr(errors_expr: str, columns: Sequence[str]) -> str:
    """Return a SQL expression formatting the result of ``cell_errors_expr`` as an array of ``column:error`` strings."""
    return f"array_compact(zip_with({string_array_literal(list(columns))}, {errors_expr}, (name, fault) -> concat(name, ':', fault)))"


def with_rejection_reasons(
    df: DataFrame, profile: Profile, check_label: bool = True
) -> DataFrame:
    """Add a ``rejected`` flag and a ``reasons`` array listing all validation errors for each canonical row."""
    columns = profile.columns if check_label else profile.features
    require_columns(df, columns)
    valid_expr = is_valid(profile) if check_label else is_scorable(profile)
    flagged_df = add_non_inlined_column(df, "rejected", f"({valid_expr}) IS NOT TRUE")
    reasons_expr = error_reasons_expr(
        cell_errors_expr(profile, f"array({', '.join(columns)})"), columns
    )
    return extend(flagged_df, reasons=f"if(rejected, {reasons_expr}, array())")


def build_validation_report(df: DataFrame, profile: Profile) -> DataFrame:
    """Validate a canonical table and return one row with ``passed``, row counts, positive rate and all ``errors``."""
    present = set(df.columns)
    label = LABEL if LABEL in present else "0"
    negative_checks = [
        f"{name} < 0 AND {is_finite(name)}"
        for name in profile.non_negative
        if name in present
    ]
    totals_df = aggregate_by(
        df,
        [],
        n_rows="count(*)",
        n_positives=f"count_if({label} = 1)",
        errors=names_where(
            missing_column=str(bool(set(profile.columns) - present)),
            extra_column=str(bool(present - {profile.id_column, *profile.columns})),
            bad_feature=f"any(({all_finite([name for name in profile.features if name in present])}) IS NOT TRUE)",
            negative_value=f"any({' OR '.join(['false', *negative_checks])})",
            bad_target=f"any({label} IS NULL OR {label} NOT IN (0, 1))",
            too_few_rows=f"count(*) < {profile.min_rows}",
        ),
    )
    return finalize_report(totals_df, profile)


def finalize_report(
    totals_df: DataFrame, profile: Profile, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the positive-rate check and ``passed`` flag to a summary of ``n_rows``, ``n_positives`` and ``errors``."""
    low, high = map(double, profile.positive_rate)
    rate_errors = names_where(
        implausible_positive_rate=f"positive_rate <= {low} OR positive_rate >= {high}"
    )
    with_rate_df = extend(
        totals_df, positive_rate=ratio_or_zero("n_positives", "n_rows")
    )
    report_df = extend(
        with_rate_df, errors=f"sort_array(concat(errors, {rate_errors}))"
    )
    return report_df.selectExpr(
        *group_cols,
        "size(errors) = 0 AS passed",
        "n_rows",
        "n_positives",
        "positive_rate",
        "errors",
    )


def count_cell_checks(raw_df: DataFrame, profile: Profile) -> DataFrame:
    """For each source column, count the strings that parse as finite numbers and those that fail each check."""
    cells_df = raw_df.selectExpr(
        f"posexplode({_cells(raw_df, profile.source_columns, 'string')}) AS (feature_no, cell)"
    )
    checks = {
        "n_numbers": is_finite("value"),
        "n_null": is_blank("cell"),
        "n_non_finite": f"NOT {is_finite('value')}",
        "n_not_numeric": f"value IS NULL AND NOT {is_blank('cell')}",
        "n_negative": f"{is_finite('value')} AND value < 0",
        "n_not_binary": f"{is_finite('value')} AND value NOT IN (0, 1)",
    }
    counts_df = aggregate_by(
        extend(cells_df, value=parse_double("cell")),
        ["feature_no"],
        **{name: f"count_if({check})" for name, check in checks.items()},
    )
    report_df = add_feature_names(
        counts_df, profile.source_columns, list(checks)
    ).withColumnRenamed("feature", "column_name")
    return extend(
        report_df,
        n_not_binary=f"if(column_name = {string(profile.source_target)}, n_not_binary, NULL)",
    )
