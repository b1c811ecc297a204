"""Geospatial expressions for location structs with ``lat`` and ``lon`` fields in degrees."""

EARTH_RADIUS_KM = 6371


def is_valid_location(location: str) -> str:
    """Check that both coordinates are non-null and in range."""
    return f"coalesce(abs({location}.lat) <= 90 AND abs({location}.lon) <= 180, false)"


def great_circle_km(start: str, end: str) -> str:
    """Return the haversine distance in kilometres, or null if either location is null."""
    haversine = f"""pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + cos(radians({start}.lat)) * cos(radians({end}.lat)) * pow(sin(radians({end}.lon - {start}.lon) / 2), 2)"""
    distance = f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))"
    return f"if({start} IS NULL OR {end} IS NULL, NULL, {distance})"
