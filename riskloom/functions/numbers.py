"""SQL expressions for finiteness checks, numeric string parsing and safe division."""

INFINITY = "double('inf')"

_DECIMAL_PATTERN = r"r'^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z'"
_INFINITY_PATTERN = r"r'(?i)^ *+[+-]?inf(inity)? *+\z'"
_NAN_PATTERN = r"r'(?i)^ *+[+-]?nan *+\z'"


def double(value: float | None) -> str:
    """Return a full-precision SQL double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or contains only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def parse_double(text: str, overflow: bool = False) -> str:
    """Parse a string as a finite ASCII decimal or a NaN or infinity literal; return null for anything else.

    This is stricter than a cast, which also accepts formats such as ``1d`` and ``0x1p3``. If ``overflow`` is set,
    a decimal that is too large for a double parses as a signed infinity.
    """
    parsed = f"try_cast({text} AS DOUBLE)"
    return f"""CASE
        WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN {parsed if overflow else finite_or_null(parsed)}
        WHEN {text} RLIKE {_INFINITY_PATTERN} THEN {parsed}
        WHEN {text} RLIKE {_NAN_PATTERN} THEN double('nan')
    END"""


def parse_doubles(texts: str, overflow: bool = False) -> str:
    """Apply ``parse_double`` to every element of an array."""
    return f"transform({texts}, cell -> {parse_double('cell', overflow)})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide two counts and round half up to two decimals, using integer arithmetic to avoid floating-point error."""
    return f"((200 * {numerator} + {denominator}) div (2 * {denominator})) / 100D"


def log_odds_bin(probability: str, bins_per_unit: int) -> str:
    """Map a probability to a non-decreasing log-odds bin index. Bins narrow near 0 and 1, where scores concentrate."""
    clipped = f"least(greatest({probability}, 1e-16D), 1 - 1e-16D)"
    return f"int(floor(ln({clipped} / (1 - {clipped})) * {bins_per_unit}))"


# Precision, recall and F1 of the positive class, computed from the tp, fp and fn columns.
DECISION_METRICS = {
    "precision_fraud": ratio_or_zero("tp", "tp + fp"),
    "recall_fraud": ratio_or_zero("tp", "tp + fn"),
    "f1_fraud": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
