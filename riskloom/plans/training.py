"""Model training jobs: standalone, end-to-end, CSV-based and drift-triggered training, release cycles and serving."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import extend, create_local_dataframe, union_all
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.text import string
from riskloom.jobs import job
from riskloom.models.bundle import Bundle
from riskloom.models.registry import Registry
from riskloom.operators import deliveries
from riskloom.operators.joins import lookup_join
from riskloom.operators.metrics import classify
from riskloom.plans.acquisition import acquire_card_files, read_card_csv_lines
from riskloom.plans.monitoring import monitor_drift
from riskloom.plans.preprocessing import clean_rows
from riskloom.plans.release import open_registry
from riskloom.plans.serving import RESPONSE_COLUMNS, score_requests, score_rows
from riskloom.plans.training_run import STAGES, Result, TrainingRun
from riskloom.profiles import (
    CARD,
    CARD_DELIVERY,
    CHAIN,
    CREDIT,
    LABEL,
    PROFILES,
    Profile,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_parts, get_output_positions
from riskloom.sources.datasets import Dataset, read_feature_rows, load_bundles
from riskloom.sources.runs import read_runs
from riskloom.sources.storage import Location, resolve_output_dir, materialize
from riskloom.sources.tables import read_table, table_location

CALIBRATED_COST = CARD.changed(calibration="isotonic", threshold={"strategy": "cost"})
FIRST_RELEASE = CARD.changed(threshold={"min_recall": 0.80})

# Placeholder run ID used to register an externally trained champion.
IMPORTED_RUN_ID = 0

_GATED_METRICS_SCHEMA = (
    "roc_auc double, avg_precision double, recall_fraud double, precision_fraud double"
)


def _create_run_from_tables(
    spark: SparkSession, data_dir: str, profile: Profile, out: Location
) -> TrainingRun:
    return TrainingRun(Dataset.from_tables(spark, data_dir, profile), profile, out)


@job()
def train_card_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
    strict: bool = False,
) -> DataFrame:
    """Fit the class-weighted fraud model, tune its threshold, and stage it if it meets the minimum validation F1.

    Returns the saved model's score for every row.
    """
    run = _create_run_from_tables(
        spark, data_dir, profile, resolve_output_dir(spark, out_dir)
    )
    run.fit(strict)
    bundle = run.bundle()
    is_staged = run.register_if_good_enough(Registry.within(run.out)) is not None
    scored = (
        bundle.for_scaled_rows()
        .score(run.splits())
        .select(profile.id_column, LABEL, "split", "score")
    )
    return extend(classify(scored, bundle.threshold), staged=str(is_staged))


@job()
def train_calibrated_cost_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CALIBRATED_COST,
) -> DataFrame:
    """Train with isotonic calibration and select the minimum-cost threshold on the calibrated scores."""
    run = _create_run_from_tables(
        spark, data_dir, profile, resolve_output_dir(spark, out_dir)
    )
    run.fit()
    model = run.bundle().for_scaled_rows()
    scored = model.score(
        replace(model, calibrator=None).score(run.splits(), "raw_score")
    )
    return classify(
        scored.select(profile.id_column, LABEL, "split", "raw_score", "score"),
        model.threshold,
    )


@job(fails_when="NOT validated OR NOT passed")
def full_training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD_DELIVERY,
    stage: str = STAGES[-1],
    raw_csv: str | None = None,
) -> DataFrame:
    """Ingest, validate, preprocess, train and evaluate in one resumable job, stopping after ``stage``.

    Stages that are up to date in ``out_dir`` are skipped, and a validation failure stops the run. A model that meets
    the minimum validation F1 is registered in Staging, continuing the version numbers of the ``data_dir`` registry.
    """
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}, not {stage!r}")
    dataset = (
        Dataset.from_csv(spark, raw_csv, profile)
        if raw_csv
        else Dataset.from_tables(spark, data_dir, profile)
    )
    run = TrainingRun(dataset, profile, resolve_output_dir(spark, out_dir))

    def validate() -> Result:
        report = run.validate()
        return {"n_valid": report["n_rows"], "validated": report["passed"]}

    def train() -> Result:
        threshold = run.train()["val_metrics"]["threshold"]
        run.register_if_good_enough(open_registry(data_dir, run.out))
        return {"threshold": threshold}

    summary = {}
    for stage_name, run_stage in zip(
        STAGES, (run.acquire, validate, run.preprocess, train, run.evaluate)
    ):
        summary |= run_stage()
        if stage_name == stage or summary.get("validated") is False:
            break
    schema = f"""n_raw bigint, n_valid bigint, validated boolean, n_train bigint, n_val bigint, n_test bigint,
        threshold double, {_GATED_METRICS_SCHEMA}, passed boolean"""
    return create_local_dataframe(spark, [summary], schema)


@job(fails_when="NOT passed")
def train_all_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile | None = None,
) -> DataFrame:
    """Train a model and apply the quality gate for every profile, or only ``profile``, each in its own directory."""
    out = resolve_output_dir(spark, out_dir)

    def train(run_profile: Profile) -> Result:
        run = _create_run_from_tables(
            spark, data_dir, run_profile, out / run_profile.name
        )
        run_record = run.fit()
        test_scores = (
            run.bundle().for_scaled_rows().score(run.splits().filter("split = 'test'"))
        )
        write_predictions = partial(
            (run.out / "test_predictions").write_table,
            test_scores.select(run_profile.id_column, LABEL, "score"),
        )
        metrics, _ = run_concurrently(spark, run.evaluate, write_predictions)
        n_rows = run_record["n_train"] + run_record["n_val"] + run_record["n_test"]
        return {
            **run_record["parameters"],
            **metrics,
            "profile": run_profile.name,
            "n_rows": n_rows,
        }

    results = run_concurrently(
        spark, *(partial(train, p) for p in ([profile] if profile else PROFILES))
    )
    schema = f"""profile string, n_rows bigint, positive_weight double,
        threshold double, {_GATED_METRICS_SCHEMA}, passed boolean"""
    return create_local_dataframe(spark, results, schema)


@job(fails_when="action = 'gate_failed'")
def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
) -> DataFrame:
    """On feature drift, train a challenger and promote it if it beats the champion's F1 by the promotion margin.

    The champion is the Production version in the ``out_dir`` registry, falling back to the saved card champion.
    Reruns on the same data are idempotent: completed stages are skipped, so nothing is trained or promoted again.
    """
    out = resolve_output_dir(spark, out_dir)
    drift = monitor_drift(spark, data_dir, out.path, profile).first()
    summary = {
        "drift_share": drift.drift_share,
        "retrained": drift.decision == "retrain",
        "action": "no_action",
    }
    if summary["retrained"]:
        run = TrainingRun(
            Dataset.from_tables(spark, data_dir, profile),
            profile,
            out / "challenger",
            home=out,
        )
        run_id = run.fit()["run_id"]
        metrics = run.evaluate()
        registry = Registry.within(out)
        version = run.stage(
            "champion", [], partial(_get_production_version, registry, profile)
        )["champion_version"]
        if version is not None:
            champion = registry.load_version(profile.model_name, version)
        else:
            champion = (
                load_bundles(spark, data_dir).get("champion")
                if profile.name == CARD.name
                else None
            )
        release = partial(_release_if_better, run, run_id, metrics, champion, registry)
        summary |= metrics | run.stage(
            "release",
            [champion and champion.version, profile.promotion_margin],
            release,
        )
    schema = f"""drift_share double, retrained boolean, {_GATED_METRICS_SCHEMA},
        challenger_f1 double, champion_f1 double, action string"""
    return create_local_dataframe(spark, [summary], schema)


def _get_production_version(registry: Registry, profile: Profile) -> Result:
    return {
        "champion_version": registry.latest_version(profile.model_name, "Production")
    }


def _release_if_better(
    run: TrainingRun,
    run_id: int,
    metrics: Result,
    champion: Bundle | None,
    registry: Registry,
) -> Result:
    profile = run.profile
    f1_scores = {
        "challenger_f1": metrics["f1_fraud"],
        "champion_f1": run.compare_with(champion),
    }
    if not metrics["passed"]:
        return {**f1_scores, "action": "gate_failed"}
    if (
        champion
        and f1_scores["challenger_f1"] - f1_scores["champion_f1"]
        < profile.promotion_margin
    ):
        return {**f1_scores, "action": "keep"}
    if champion and registry.latest_version(profile.model_name, "Production") is None:
        registry.register(profile.model_name, IMPORTED_RUN_ID, champion, "Production")
    registry.promote(
        profile.model_name, registry.register(profile.model_name, run_id, run.bundle())
    )
    return {**f1_scores, "action": "promote"}


@job()
def train_register_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = FIRST_RELEASE,
) -> DataFrame:
    """Train, register and promote an initial card model, then score pending requests with it."""
    run = _create_run_from_tables(
        spark, data_dir, profile, resolve_output_dir(spark, out_dir)
    )
    registry = Registry.within(run.out)
    registry.promote(
        profile.model_name,
        registry.register(profile.model_name, run.fit()["run_id"], run.bundle()),
    )
    requests = read_table(spark, data_dir, "score_requests")
    responses = score_requests(
        requests,
        registry.load(profile.model_name, "Production"),
        profile,
        run.out / "serving",
    )
    return responses.select(
        "delivery_id",
        "item_no",
        "fraud_probability",
        "is_fraud",
        "threshold_used",
        "model_version",
    )


@job(fails_when="action IN ('benchmark_failed', 'regression')")
def release_cycles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
) -> DataFrame:
    """Run a release cycle (train, stage, gate, promote) for the old and then the current period, in one registry.

    Each challenger is compared with the Production version at the start of its cycle. It is promoted if it passes
    the benchmarks, at least matches the champion's F1 on the challenger's test split, and beats the champion's logged
    validation F1 by the promotion margin. Registration and promotion are idempotent across restarts.
    """
    out = resolve_output_dir(spark, out_dir)
    registry = open_registry(data_dir, out)
    runs = [
        TrainingRun(
            Dataset.from_tables(spark, data_dir, profile, period),
            profile,
            out / f"cycle_{cycle_no}",
            home=out,
        )
        for cycle_no, period in enumerate(("old", "current"), 1)
    ]

    def train(run: TrainingRun) -> Result:
        run_record = run.fit()
        n_rows = run_record["n_train"] + run_record["n_val"] + run_record["n_test"]
        return {
            **run.evaluate(),
            "n_rows": n_rows,
            "val_f1": run_record["val_metrics"]["f1_fraud"],
        }

    # Training does not depend on the registry, so only the release steps need to run sequentially.
    cycles = run_concurrently(spark, *(partial(train, run) for run in runs))
    for cycle_no, (run, cycle) in enumerate(zip(runs, cycles), 1):
        cycle["cycle_no"] = cycle_no
        cycle |= run.stage(
            "champion",
            [],
            partial(_compare_with_champion, run, registry, data_dir, out),
        )
        settings = [profile.staging_f1, profile.promotion_margin]
        cycle |= run.stage(
            "release", settings, partial(_finalize_cycle, run, registry, cycle)
        )
    schema = f"""cycle_no int, n_rows bigint, threshold double, val_f1 double, {_GATED_METRICS_SCHEMA}, f1_fraud double,
        new_version int, champion_version int, champion_val_f1 double, champion_f1 double, action string"""
    return create_local_dataframe(spark, cycles, schema)


def _compare_with_champion(
    run: TrainingRun, registry: Registry, data_dir: str, home: Location
) -> Result:
    model_name = run.profile.model_name
    version = registry.latest_version(model_name, "Production")
    champion = None
    val_f1 = None
    if version is not None:
        champion_run = read_runs(data_dir, home)[0].filter(
            f"run_id = {registry.run_of(model_name, version)}L"
        )
        val_f1 = champion_run.selectExpr(
            f"coalesce(max({finite_or_null('val_metrics.f1_fraud')}), 0D)"
        ).first()[0]
        champion = registry.stored(model_name, version)
    return {
        "champion_version": version,
        "champion_val_f1": val_f1,
        "champion_f1": run.compare_with(champion),
    }


def _finalize_cycle(run: TrainingRun, registry: Registry, cycle: Result) -> Result:
    version = run.register_if_good_enough(registry)
    f1 = cycle["f1_fraud"]
    margin = run.profile.promotion_margin
    if version is None:
        action = "not_staged"
    elif not cycle["passed"]:
        action = "benchmark_failed"
    elif cycle["champion_f1"] is not None and f1 < cycle["champion_f1"]:
        action = "regression"
    elif (
        cycle["champion_val_f1"] is not None and f1 - cycle["champion_val_f1"] < margin
    ):
        action = "keep"
    else:
        action = "promote"
        registry.promote(run.profile.model_name, version)
    return {"new_version": version, "action": action}


@job()
def score_registered_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile | None = None,
) -> DataFrame:
    """Train credit and chain models, or only ``profile``, on the old period, promote them and score the current one.

    No quality gates are applied. Profiles whose training split is missing a class produce no model or output rows.
    """
    out = resolve_output_dir(spark, out_dir)
    registry = Registry.within(out)
    profiles = [profile] if profile else [CREDIT, CHAIN]
    runs = [
        TrainingRun(
            Dataset.from_tables(spark, data_dir, p, "old"), p, out / p.name, out
        )
        for p in profiles
    ]

    def train(run: TrainingRun) -> int | None:
        run.validate()
        run.preprocess()
        n_classes = (
            run.splits().filter("split = 'train'").select(LABEL).distinct().count()
        )
        return run.train()["run_id"] if n_classes == 2 else None

    response_schema = "fraud_probability double, is_fraud boolean, threshold_used double, model_version string"
    results = [
        create_local_dataframe(
            spark, [], f"profile string, row_id bigint, {response_schema}"
        )
    ]
    for run_profile, run, run_id in zip(
        profiles, runs, run_concurrently(spark, *(partial(train, run) for run in runs))
    ):
        if run_id is not None:
            registry.promote(
                run_profile.model_name,
                registry.register(run_profile.model_name, run_id, run.bundle()),
            )
            scored = score_rows(
                read_feature_rows(spark, data_dir, run_profile, "current"),
                run_profile,
                registry,
                run.out / "scoring",
            )
            results.append(
                scored.selectExpr(
                    f"{string(run_profile.name)} AS profile",
                    f"{run_profile.id_column} AS row_id",
                    *RESPONSE_COLUMNS,
                )
            )
    return union_all(results)


@job(fails_when="passed IS NOT TRUE")
def train_from_card_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD_DELIVERY,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest and validate the card CSV files, train on the valid files, and apply the quality gate.

    One invalid value rejects the whole file. Rows are deduplicated, keeping the first, and keyed by source file and
    line number. With fewer than ``profile.min_rows`` combined rows, training is skipped and the model columns are null.
    """
    out = resolve_output_dir(spark, out_dir)
    profile = profile.changed(id_column="origin")
    acquire_card_files(spark, data_dir, out.path, profile, csv_dir)
    combined = _combine_valid_files(
        read_card_csv_lines(spark, data_dir, csv_dir), profile, out
    )
    if combined.count() < profile.min_rows:
        model_output_schema = "split string, score double, threshold double, flagged boolean, passed boolean"
        cleaned = clean_rows(combined, profile, out).select("origin.*", LABEL)
        return cleaned.unionByName(
            create_local_dataframe(spark, [], model_output_schema),
            allowMissingColumns=True,
        )
    source = (
        Location(spark, csv_dir)
        if csv_dir
        else table_location(spark, data_dir, "card_csv_lines")
    )
    run = TrainingRun(
        Dataset(combined, f"{source.fingerprint()}-{profile.positive_rate}"),
        profile,
        out,
    )
    run.preprocess()
    run.train()
    bundle = run.bundle()
    passed = run.evaluate()["passed"]
    scored = (
        bundle.for_scaled_rows()
        .score(run.splits())
        .select("origin.*", LABEL, "split", "score")
    )
    return extend(classify(scored, bundle.threshold), passed=str(passed))


def _combine_valid_files(
    source_lines: DataFrame, profile: Profile, out: Location
) -> DataFrame:
    """Validate the ingested CSV files and write the valid files' rows, with source file and line in ``origin``."""
    raw_lines = read_parts(out / "raw")
    headers = materialize(deliveries.parse_file_headers(raw_lines, profile))
    fields = deliveries.extract_declared_fields(raw_lines, headers, profile)
    reports = deliveries.validation_reports(fields, headers, profile)
    valid_files = (
        (out / "validation_reports")
        .write_report(reports, ["file_name"])
        .filter("passed")
        .select("file_name")
    )
    valid_file_rows = lookup_join(
        fields, valid_files, ["file_name"], spread_by="line_no"
    )
    with_lineage = valid_file_rows.join(
        get_output_positions(deliveries.data_lines(source_lines)),
        ["file_name", "part", "line_no"],
    )
    validated = materialize(
        deliveries.validate_lines(extend(with_lineage, line_no="delivered_no"), profile)
    )
    valid_rows = deliveries.select_valid_rows(
        validated, profile, keep=["struct(file_name, line_no) AS origin"]
    )
    return (out / "pooled").write_table(valid_rows)
