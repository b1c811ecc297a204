"""A deployable model: the scaler, trees, optional calibrator and threshold that belong together."""

import time
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend
from riskloom.functions.numbers import double
from riskloom.functions.text import string
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.calibration import calibrate
from riskloom.operators.scaling import Scaler
from riskloom.operators.validation import require_columns
from riskloom.sources.storage import Location


@dataclass(frozen=True)
class Bundle:
    """Everything needed to turn raw feature values into a decision. The calibrator is a table of isotonic levels."""

    trees: TreeEnsemble
    scaler: Scaler
    threshold: float
    calibrator: DataFrame | None = None
    version: str = "unknown"

    def for_scaled_rows(self) -> "Bundle":
        """The same model for rows that have been through its scaler already."""
        return replace(self, scaler=Scaler({}, {}))

    def model_input(self, rows: DataFrame) -> Column:
        """The scaled features of raw rows, taken by name. A ``KeyError`` lists any that are missing."""
        require_columns(rows, self.trees.features)
        return F.expr(
            f"CAST(array({', '.join(map(self.scaler.scaled, self.trees.features))}) AS ARRAY<DOUBLE>)"
        )

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability of each raw row."""
        trees = self.trees

        @F.arrow_udf("double")
        def model_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(trees.probabilities(vectors))

        # Marked so, the trees are not run a second time for a filter on the score.
        raw = model_probability.asNondeterministic()(self.model_input(rows))
        return self._calibrated(rows.withColumn(name, raw), name)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the answer that a caller gets, and ``latency_ms``, the row's share of its batch's scoring time."""
        trees = self.trees

        @F.arrow_udf("fraud_probability double, latency_ms double")
        def timed_probability(vectors: pa.Array) -> pa.Array:
            start = time.perf_counter()
            probabilities = trees.probabilities(vectors)
            latency = np.full(
                len(vectors),
                1000 * (time.perf_counter() - start) / max(len(vectors), 1),
            )
            return pa.StructArray.from_arrays(
                [probabilities, latency], ["fraud_probability", "latency_ms"]
            )

        answered = rows.withColumn("_answer", timed_probability(self.model_input(rows)))
        return extend(
            self._calibrated(
                extend(answered, fraud_probability="_answer.fraud_probability"),
                "fraud_probability",
            ),
            is_fraud=f"fraud_probability >= {double(self.threshold)}",
            threshold_used=double(self.threshold),
            model_version=string(self.version),
            latency_ms="_answer.latency_ms",
        ).drop("_answer")

    def _calibrated(self, scored: DataFrame, name: str) -> DataFrame:
        """Without a calibrator, or with one that has no levels, scores stay as they are."""
        if not self.calibrator:
            return scored
        calibrated = calibrate(scored, self.calibrator, score=name)
        return extend(calibrated, **{name: f"coalesce(calibrated, {name})"}).drop(
            "calibrated"
        )

    def save(self, folder: Location) -> None:
        """Write the parts. The threshold goes last, so a bundle that has one is complete."""
        (folder / "trees.json").write_document(self.trees.to_record())
        self.scaler.save(folder)
        if self.calibrator:
            (folder / "calibrator").write_table(self.calibrator)
        (folder / "calibrator.json").write_document(
            self.calibrator and {"method": "isotonic"}
        )
        (folder / "threshold.json").write_document({"threshold": self.threshold})

    @classmethod
    def load(cls, folder: Location, version: str = "unknown") -> "Bundle":
        """Read a saved bundle. A missing part raises ``FileNotFoundError``: unscaled scores would be wrong."""
        calibrator = (folder / "calibrator.json").read_document()
        return cls(
            trees=TreeEnsemble.from_record(**(folder / "trees.json").read_document()),
            scaler=Scaler.load(folder),
            threshold=(folder / "threshold.json").read_document()["threshold"],
            calibrator=calibrator and (folder / "calibrator").read_table(),
            version=version,
        )
