"""Resumable training pipeline for one profile, from raw data to an evaluated model."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend
from riskloom.models.boosting import FitSpec, fit_ensembles
from riskloom.models.bundle import Bundle
from riskloom.models.registry import Registry
from riskloom.models.shapley import contribution_summary, with_contributions
from riskloom.operators import curves
from riskloom.operators.balance import resolve_weight
from riskloom.operators.calibration import fit_isotonic_levels
from riskloom.operators.gates import (
    benchmark_failures,
    comparison_table,
    compare_challenger_to_champion,
)
from riskloom.operators.metrics import (
    confusion_cells,
    metric_suite,
    outcomes_at_threshold,
)
from riskloom.operators.scaling import Scaler
from riskloom.operators.thresholds import DEFAULT_THRESHOLD, choose_thresholds
from riskloom.operators.validation import is_valid, build_validation_report
from riskloom.plans.preprocessing import preprocess, read_splits
from riskloom.plans.validation import quarantine, validate_or_raise
from riskloom.profiles import Profile
from riskloom.session import run_concurrently
from riskloom.sources.datasets import Dataset
from riskloom.sources.runs import save_run
from riskloom.sources.storage import Location, materialize, materialize_as_parquet

STAGES = ("acquire", "validate", "preprocess", "train", "evaluate")

Result = dict[str, Any]

log = logging.getLogger(__name__)


class TrainingRun:
    """A resumable training run. Call the stages in order; ``acquire`` is optional. Each returns a result summary.

    A completed stage saves its result with a fingerprint of the input files and all settings up to that stage. If
    the fingerprint is unchanged, calling the stage again returns the saved result. Run metrics are logged to
    ``home``, alongside the target model registry; it defaults to the run's output directory.
    """

    def __init__(
        self,
        dataset: Dataset,
        profile: Profile,
        out: Location,
        home: Location | None = None,
    ) -> None:
        self.profile = profile
        self.out = out
        self.rows = dataset.rows
        self._parses_text = dataset.parses_text
        self._home = home or out
        self._fingerprint = dataset.fingerprint
        self._record: Result = {}

    def acquire(self) -> Result:
        """Snapshot the input as the canonical raw table, so that all later stages see the same rows."""
        raw_dir = self.out / "raw"
        result = self.stage(
            "acquire",
            self.profile.columns,
            lambda: {"n_raw": raw_dir.write_table(self.rows).count()},
        )
        self.rows, self._parses_text = raw_dir.read_table(self.rows.schema), False
        return result

    def validate(self) -> Result:
        """Quarantine invalid rows and run table-level checks on the rest.

        Text input is parsed once and reused by the next stage.
        """
        profile = self.profile

        def run_stage() -> Result:
            if self._parses_text:
                self.rows, self._parses_text = materialize_as_parquet(self.rows), False
            report_df = build_validation_report(
                self.rows.filter(is_valid(profile)), profile
            )
            report, _ = run_concurrently(
                self.out.spark,
                report_df.first,
                lambda: quarantine(self.rows, profile, self.out),
            )
            (self.out / "validation_report.json").write_document(report.asDict())
            return report.asDict()

        result = self.stage(
            "validate",
            [
                profile.columns,
                profile.non_negative,
                profile.min_rows,
                profile.positive_rate,
            ],
            run_stage,
        )
        if not result["passed"]:
            log.warning(
                "%s is outside its profile's bounds: %s",
                profile.name,
                ", ".join(result["errors"]),
            )
        return result

    def preprocess(self) -> Result:
        """Write the splits, the drift reference and the scaler."""

        def run_stage() -> Result:
            preprocess(self.rows, self.profile, self.out)
            return (self.out / "split_report.json").read_document()

        profile = self.profile
        return self.stage(
            "preprocess",
            [asdict(profile.split), profile.scaled, profile.time_column],
            run_stage,
        )

    def train(self) -> Result:
        """Fit on train, calibrate and choose the threshold on val, and save the model with its diagnostics."""
        profile = self.profile
        settings = [
            asdict(profile.boosting),
            asdict(profile.threshold),
            profile.calibration,
        ]
        self._record = self.stage("train", settings, self._train)
        return self._record

    def register_if_good_enough(self, registry: Registry) -> int | None:
        """Register the model in Staging and return its version, or None if validation F1 is below ``staging_f1``."""
        if self._record["val_metrics"]["f1_fraud"] < self.profile.staging_f1:
            return None
        return registry.register(
            self.profile.model_name, self._record["run_id"], self.bundle()
        )

    def evaluate(self) -> Result:
        """Evaluate the saved model on the test split and check its metrics against the benchmarks."""

        def run_stage() -> Result:
            bundle = self.bundle()
            scored_df = bundle.for_scaled_rows().score(
                self.splits().filter("split = 'test'")
            )
            metrics_df = metric_suite(curves.score_curve(scored_df), bundle.threshold)
            metrics = (
                extend(metrics_df, failures=benchmark_failures(self.profile.benchmarks))
                .first()
                .asDict()
            )
            (self.out / "holdout_metrics.json").write_document(metrics)
            save_run(self._home, {**self._record, "holdout_metrics": metrics})
            return {**metrics, "passed": not metrics["failures"]}

        return self.stage("evaluate", dict(self.profile.benchmarks), run_stage)

    def compare_with(self, champion: Bundle | None) -> float | None:
        """Write both models' test metrics at the challenger's threshold, and return the champion's F1, if any.

        The champion scores unscaled rows because it has its own scaler.
        """
        challenger = self.bundle()
        join_key = self.profile.id_column
        clean_df = (self.out / "clean_rows").read_table()
        scored_df = challenger.score(
            clean_df.join(self.splits().filter("split = 'test'"), join_key, "left_semi")
        )
        both_scores_df = (
            champion.score(scored_df, "champion_score")
            if champion
            else extend(scored_df, champion_score="double(NULL)")
        )
        metrics_df = materialize(
            compare_challenger_to_champion(both_scores_df, challenger.threshold)
        )
        (self.out / "comparison").write_csv(comparison_table(metrics_df))
        return champion and (metrics_df.select("champion.f1_fraud").first()[0] or 0.0)

    def fit(self, strict: bool = False) -> Result:
        """Validate, preprocess and train, and return the merged preprocessing and training results.

        If ``strict``, raise on any validation failure in the raw data.
        """
        if strict:
            validate_or_raise(
                self.rows, self.profile, self.out / "raw_validation_report"
            )
        self.validate()
        return {**self.preprocess(), **self.train()}

    def stage(
        self, name: str, settings: Any, run_stage: Callable[[], Result]
    ) -> Result:
        """Run a stage, or return its saved result if it already completed with the same inputs and settings."""
        self._fingerprint = hashlib.sha256(
            json.dumps([self._fingerprint, name, settings]).encode()
        ).hexdigest()
        marker = self.out / "stages" / f"{name}.json"
        saved_state = marker.find_document() or {}
        if saved_state.get("fingerprint") == self._fingerprint:
            log.info("stage %s is up to date", name)
            return saved_state["result"]
        if saved_state:
            # Invalidate the marker before overwriting the outputs, so an interrupted attempt does not look complete.
            marker.write_document({})
        result = run_stage()
        marker.write_document({"fingerprint": self._fingerprint, "result": result})
        return result

    def splits(self) -> DataFrame:
        """Read the scaled splits written by ``preprocess``."""
        return read_splits(
            self.out, self.profile, dict(self.rows.dtypes)[self.profile.id_column]
        )

    def bundle(self) -> Bundle:
        """Load the saved model bundle."""
        return Bundle.load(self.out / "model")

    def _train(self) -> Result:
        profile, splits_df = self.profile, self.splits()
        train_df = splits_df.filter("split = 'train'")
        val_df = splits_df.filter("split = 'val'")
        settings = resolve_weight(profile.boosting, train_df)
        (trees,) = fit_ensembles(
            train_df, profile.features, profile.id_column, [FitSpec(settings)]
        )
        bundle = Bundle(trees, Scaler.load(self.out), DEFAULT_THRESHOLD)
        if profile.calibration == "isotonic":
            levels_df = fit_isotonic_levels(
                curves.score_counts(bundle.for_scaled_rows().score(val_df))
            )
            bundle = replace(bundle, calibrator=materialize(levels_df))
        curve_df = materialize(
            curves.score_curve(bundle.for_scaled_rows().score(val_df))
        )
        bundle = replace(
            bundle,
            threshold=choose_thresholds(curve_df, profile.threshold).first().threshold,
        )
        bundle.save(self.out / "model")
        metrics, _ = run_concurrently(
            self.out.spark,
            metric_suite(curve_df, bundle.threshold).first,
            lambda: self._diagnose(bundle, val_df, curve_df),
        )
        record = {
            "run_id": int(self._fingerprint[:15], 16),
            "model_name": profile.model_name,
            "profile": profile.name,
            "finished_at": datetime.now(UTC).isoformat(),
            "parameters": {
                **asdict(settings),
                **asdict(profile.threshold),
                "calibration": profile.calibration,
            },
            "val_metrics": metrics.asDict(),
        }
        save_run(self._home, record)
        return record

    def _diagnose(self, bundle: Bundle, val: DataFrame, curve_df: DataFrame) -> None:
        spark = self.out.spark
        folder = self.out / "diagnostics"
        model = bundle.for_scaled_rows()
        run_concurrently(
            spark,
            lambda: (folder / "contributions").write_csv(
                contribution_summary(with_contributions(val, model), model)
            ),
            lambda: (folder / "pr_curve").write_table(curves.pr_points(curve_df)),
            lambda: (folder / "roc_curve").write_table(curves.roc_points(curve_df)),
            lambda: (folder / "confusion_matrix").write_csv(
                confusion_cells(outcomes_at_threshold(curve_df, bundle.threshold))
            ),
            lambda: (folder / "feature_importance").write_csv(
                bundle.trees.importances(spark)
            ),
        )
