"""Survival functions (upper-tail probabilities) used by the drift tests, accurate to about 1e-12."""


def kolmogorov_tail(x: str) -> str:
    """Return P(K > x). Below 0.2 the result is 1 to twelve digits; otherwise the alternating series converges fast."""
    series = f"aggregate(sequence(1, 40), 0D, (total, k) -> total - pow(-1, k) * exp(-2 * pow(k * ({x}), 2)))"
    return f"if(({x}) < 0.2D, 1D, 2 * {series})"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return P(X > statistic) for positive integer degrees of freedom, using the incomplete gamma series."""
    x, a = f"(({statistic}) / 2D)", f"(({dof}) / 2D)"
    log_gamma = f"""aggregate(
        sequence(bigint({dof}), 1L, -2L), if(({dof}) % 2 = 1, ln(pi()) / 2, 0D), (total, j) -> total + ln(j / 2)
    )"""
    lower_tail = f"""aggregate(
        sequence(1L, ceil(30 * sqrt({a})) + 200),
        named_struct('term', exp({a} * ln({x}) - {x} - {log_gamma}), 'total', 0D),
        (state, k) -> named_struct('term', state.term * {x} / ({a} + k), 'total', state.total + state.term),
        state -> state.total
    )"""
    return f"""CASE
        WHEN {x} <= 0 THEN 1D
        WHEN {x} > {a} + 10 * sqrt({a}) + 40 THEN 0D
        WHEN {x} > 0 THEN greatest(1 - {lower_tail}, 0D)
    END"""
