"""Staging and promotion decisions for model versions, based on an append-only log of stage transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import double, finite_or_null
from riskloom.functions.text import string
from riskloom.operators.gates import beats_champion
from riskloom.profiles import Profile


def current_versions(events: DataFrame) -> DataFrame:
    """Return each version's latest event (by timestamp, then change ID), which holds its current stage and run."""
    latest_event_expr = (
        f"max_by(struct({', '.join(events.columns)}), struct(changed_at, change_id))"
    )
    return aggregate_by(
        events, ["model_name", "model_version"], event=latest_event_expr
    ).select("event.*")


def get_challenger_and_champion_versions(versions_df: DataFrame) -> DataFrame:
    """Return each model's highest Staging (``challenger``) and Production (``champion``) versions, with run IDs."""
    return aggregate_by(
        versions_df,
        ["model_name"],
        challenger="max(if(stage = 'Staging', struct(model_version, run_id), NULL))",
        champion="max(if(stage = 'Production', struct(model_version, run_id), NULL))",
    )


def release_plan(
    versions_df: DataFrame, promotions_df: DataFrame | None = None
) -> DataFrame:
    """Return each version's stage before and after promoting challengers to Production and archiving those replaced.

    ``promotions_df`` has ``model_name`` and ``challenger_version``. By default the latest Staging version is promoted.
    """
    if promotions_df is None:
        promotions_df = extend(
            get_challenger_and_champion_versions(versions_df),
            challenger_version="challenger.model_version",
        )
    return versions_df.join(
        promotions_df.select("model_name", "challenger_version"), "model_name", "left"
    ).selectExpr(
        "model_name",
        "model_version",
        "run_id",
        "stage AS stage_before",
        """CASE
            WHEN model_version = challenger_version THEN 'Production'
            WHEN stage = 'Production' AND challenger_version IS NOT NULL THEN 'Archived'
            ELSE stage
        END AS stage_after""",
    )


def stage_changes(plan_df: DataFrame) -> DataFrame:
    """Return the stage transitions needed to apply a ``release_plan``."""
    changed_df = plan_df.filter("stage_after != stage_before")
    return changed_df.selectExpr(
        "model_name", "model_version", "run_id", "stage_after AS stage"
    )


def promotion_decisions(
    versions_df: DataFrame, runs_df: DataFrame, margin: float
) -> DataFrame:
    """Decide per model whether the challenger's holdout F1 beats the champion's logged validation F1 by ``margin``.

    ``action`` is ``no_staging``, ``no_metrics``, ``promote`` or ``keep``. A champion without a logged F1 scores 0.
    """
    pairs_df = get_challenger_and_champion_versions(versions_df).selectExpr(
        "model_name",
        "challenger.model_version AS challenger_version",
        "champion.model_version AS champion_version",
        "challenger.run_id AS challenger_run",
        "champion.run_id AS champion_run",
    )
    holdout_f1 = finite_or_null("holdout_metrics.f1_fraud")
    val_f1 = finite_or_null("val_metrics.f1_fraud")
    challengers_df = runs_df.selectExpr(
        "run_id AS challenger_run", f"{holdout_f1} AS challenger_f1"
    )
    champions_df = runs_df.selectExpr(
        "run_id AS champion_run", f"{val_f1} AS champion_f1"
    )
    scored_df = pairs_df.join(challengers_df, "challenger_run", "left").join(
        champions_df, "champion_run", "left"
    )
    return extend(
        extend(
            scored_df,
            champion_f1="if(champion_version IS NULL, NULL, coalesce(champion_f1, 0D))",
        ),
        delta="challenger_f1 - champion_f1",
        action=f"""CASE
            WHEN challenger_version IS NULL THEN 'no_staging'
            WHEN challenger_f1 IS NULL THEN 'no_metrics'
            WHEN {beats_champion(margin)} THEN 'promote'
            ELSE 'keep'
        END""",
    ).drop("challenger_run", "champion_run")


def staging_decisions(
    runs_df: DataFrame, events: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Check each unregistered run against its profile's minimum validation F1, and assign a version if it passes."""
    min_f1_cases = " ".join(
        f"WHEN {string(profile.name)} THEN {double(profile.staging_f1)}"
        for profile in profiles
    )
    unregistered_df = extend(
        runs_df.join(events, "run_id", "left_anti"),
        f1_fraud=finite_or_null("val_metrics.f1_fraud"),
        f1_floor=f"CASE profile {min_f1_cases} ELSE {double(Profile.staging_f1)} END",
    )
    max_versions_df = aggregate_by(events, ["model_name"], highest="max(model_version)")
    decisions_df = extend(
        unregistered_df.join(max_versions_df, "model_name", "left"),
        staged="coalesce(f1_fraud >= f1_floor, false)",
    )
    row_number_expr = "row_number() OVER (PARTITION BY model_name, staged ORDER BY finished_at, run_id)"
    versioned_df = extend(
        decisions_df,
        new_version=f"if(staged, coalesce(highest, 0) + {row_number_expr}, NULL)",
    )
    return versioned_df.select(
        "run_id", "model_name", "f1_fraud", "f1_floor", "staged", "new_version"
    )
