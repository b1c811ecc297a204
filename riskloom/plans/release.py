"""Promote model versions through Staging and Production.

Each job operates on the registry in its output directory, after copying ``registry_events`` and the stored card
models into it. Jobs are idempotent: decisions use the history from before the job's own changes, so retrying an
interrupted job returns the same result without recording duplicate events.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import extend
from riskloom.jobs import job
from riskloom.models.registry import Registry
from riskloom.operators import releases
from riskloom.profiles import CARD, PROFILES, Profile
from riskloom.sources.datasets import load_bundles
from riskloom.sources.runs import read_runs
from riskloom.sources.storage import Location, resolve_output_dir, materialize
from riskloom.sources.tables import table_location


def open_registry(data_dir: str, out: Location) -> Registry:
    """Open the registry in ``out``, seeding it with the history and card models from ``data_dir`` if present."""
    registry = Registry.within(out)
    events = table_location(out.spark, data_dir, "registry_events")
    if events.exists():
        registry.copy_from(events)
        if table_location(out.spark, data_dir, "model_bundles").exists():
            for bundle in load_bundles(out.spark, data_dir).values():
                if bundle.version.isdecimal():
                    registry.adopt(CARD.model_name, bundle)
    return registry


@job()
def staging_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register finished runs that meet their profile's minimum validation F1 as new Staging versions."""
    registry = open_registry(data_dir, resolve_output_dir(spark, out_dir))
    runs = table_location(spark, data_dir, "model_runs")
    step = registry.step_name(f"stage-{runs.fingerprint()}")
    decisions = materialize(
        releases.staging_decisions(
            runs.read_table(), registry.history.read(before=step), PROFILES
        )
    )
    registry.record(
        step,
        extend(
            decisions.filter("staged"), model_version="new_version", stage="'Staging'"
        ),
    )
    return decisions


@job()
def promote_staging_to_production(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Promote each model's latest Staging version to Production and archive the versions it replaces."""
    registry = open_registry(data_dir, resolve_output_dir(spark, out_dir))
    step = registry.step_name("release")
    plan = materialize(
        releases.release_plan(
            releases.current_versions(registry.history.read(before=step))
        )
    )
    registry.record(step, releases.stage_changes(plan))
    return plan


@job()
def compare_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    margin: float = Profile.promotion_margin,
) -> DataFrame:
    """Promote each model's Staging challenger only if its holdout F1 exceeds the champion's F1 by the margin."""
    out = resolve_output_dir(spark, out_dir)
    registry = open_registry(data_dir, out)
    runs, fingerprint = read_runs(data_dir, out)
    step = registry.step_name(f"compare-{fingerprint}-{margin}")
    versions = releases.current_versions(registry.history.read(before=step))
    decisions = materialize(releases.promotion_decisions(versions, runs, margin))
    plan = releases.release_plan(versions, decisions.filter("action = 'promote'"))
    registry.record(step, releases.stage_changes(plan))
    return decisions
