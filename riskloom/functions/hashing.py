"""Deterministic pseudo-random values and fingerprints derived from row contents, independent of row order."""

from collections.abc import Sequence


def shuffle_key(row_id: str, seed: int) -> str:
    """Hash an ID to a uniformly distributed bigint. Sorting by it gives a seeded random order."""
    return f"xxhash64({seed}L, {row_id})"


def hash_to_unit_interval(features: Sequence[str], seed: int) -> str:
    """Hash features to a uniform value in [0, 1). Rows with equal features get the same value.

    Spark's hash skips nulls, so null indicators are hashed too. Adding 0 normalizes -0.0 to 0.0.
    """
    hash_inputs = ", ".join(f"isnull({name}), {name} + 0D" for name in features)
    return f"(shiftrightunsigned(xxhash64({seed}L, {hash_inputs}), 11) / {2**53}D)"


def payload_hash(values: str) -> str:
    """Return the SHA-256 hash of an array of doubles. Hashes match exactly when the values are numerically equal."""
    return (
        f"sha2(array_join(transform({values}, value -> string(value + 0D)), ','), 256)"
    )
