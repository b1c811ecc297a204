"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def period_number(epoch_micros: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing ``epoch_micros``; negative before the Unix epoch."""
    return f"(({epoch_micros} - pmod({epoch_micros}, {period_micros}L)) div {period_micros}L)"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({period_number(f'unix_micros({timestamp})', HOUR_MICROS)} * {HOUR_MICROS}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(f'unix_micros({timestamp})', DAY_MICROS)}))"


def utc_week(timestamp: str) -> str:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return f"date_sub({utc_date(timestamp)}, weekday({utc_date(timestamp)}))"


def utc_midnight(day: str) -> str:
    """Return a timestamp literal for midnight UTC on an ISO date."""
    return f"TIMESTAMP_LTZ '{date.fromisoformat(day)}T00:00:00Z'"
