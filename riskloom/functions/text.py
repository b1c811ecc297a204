"""SQL expressions for string literals and CSV parsing."""

# Matches a quoted field (with quotes escaped by doubling) or an unquoted field, plus its trailing comma.
_CSV_FIELD_PATTERN = """r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'"""


def string(value: str) -> str:
    """Return an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_array_literal(values: tuple[str, ...] | list[str]) -> str:
    """Return a SQL ``ARRAY<STRING>`` literal."""
    return f"CAST(array({', '.join(map(string, values))}) AS ARRAY<STRING>)"


def csv_fields(line: str) -> str:
    """Parse a CSV line into an array of fields. Unlike ``from_csv``, this does not require a fixed column count."""
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(
        contains({line}, '"'),
        transform(regexp_extract_all(concat({line}, ','), {_CSV_FIELD_PATTERN}), field -> {unquoted}),
        split({line}, ',')
    )"""


def names_where(**conditions: str) -> str:
    """Return a sorted array of the names whose conditions are true."""
    elements = ", ".join(
        f"if({condition}, {string(name)}, NULL)"
        for name, condition in sorted(conditions.items())
    )
    return f"array_compact(CAST(array({elements}) AS ARRAY<STRING>))"
