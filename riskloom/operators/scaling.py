"""Robust scaling: (value - median) / interquartile range (IQR), which is insensitive to outliers.

MLlib's ``RobustScaler`` uses approximate, uninterpolated quartiles and zeroes out a feature whose IQR is zero.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend
from riskloom.functions.numbers import double
from riskloom.operators.quantiles import approximate_quantiles, exact_quantiles
from riskloom.sources.storage import Location

_QUARTILES = {"q25": 0.25, "center": 0.5, "q75": 0.75}
_SPREAD = "if(q75 = q25, 1D, q75 - q25)"


def fit_scaler_table(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, the exact median ``center`` and the IQR ``spread`` per feature. A zero IQR becomes 1."""
    return extend(
        exact_quantiles(train_df, features, **_QUARTILES), spread=_SPREAD
    ).drop("q25", "q75")


def estimate_scaler_table(
    train_df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``fit_scaler_table`` in a single scan, also returning the estimated quartiles ``q25`` and ``q75``."""
    return extend(
        approximate_quantiles(train_df, features, rank_error, **_QUARTILES),
        spread=_SPREAD,
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted robust scaler, shared by training and serving to prevent training-serving skew."""

    center: Mapping[str, float | None]
    spread: Mapping[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler using exact quantiles. Pass training rows only."""
        return (
            cls.from_table(fit_scaler_table(train_df, features))
            if features
            else cls({}, {})
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> "Scaler":
        """Build a scaler from a statistics table with one row per feature."""
        rows = sorted(stats_df.select("feature", "center", "spread").collect())
        return cls(
            {row.feature: row.center for row in rows},
            {row.feature: row.spread for row in rows},
        )

    @classmethod
    def load(cls, directory: Location) -> "Scaler":
        """Load a saved scaler."""
        return cls(**(directory / "scaler.json").read_document())

    def save(self, directory: Location) -> None:
        """Write ``scaler.json`` at full precision."""
        (directory / "scaler.json").write_document(asdict(self))

    def scaled(self, name: str) -> str:
        """Build SQL that scales a column. Unfitted columns pass through; columns fitted on no values become null."""
        if name not in self.center:
            return name
        return f"({name} - {double(self.center[name])}) / {double(self.spread[name])}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with each fitted column replaced by its scaled values."""
        return df.selectExpr(*(f"{self.scaled(name)} AS {name}" for name in df.columns))
